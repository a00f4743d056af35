"""Incrementally scan every version of every text for secrets, using a ledger to avoid scanning any content twice.

Texts are content-addressed by their SHA-256 hash (``blob``). The ledger records which rule versions each blob has been
scanned with and their findings: positions only, never the secrets. A run scans only the (blob, rule version) pairs
missing from the ledger, commits them, and joins the findings back to every path that holds each blob. Unchanged files
are therefore only hashed, and adding a rule runs only that rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillhouse.llm.arrays import SLICE_BYTES, rebatch_by_bytes
from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.secret_rules import DEFAULT_RULES, REDACTION_RULES, Rule
from tillhouse.operators.frames import select_columns, aggregate_by, unique_column_name
from tillhouse.operators.skew import lookup_join, prefilter_by_keys
from tillhouse.scratch import materialize
from tillhouse.sources.layer import Layer

SCANS_TABLE = "secret_scans"
REDACTED = "[REDACTED]"

_MAX_FOLDERS = 64
_SCAN_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule: bigint, start: bigint, end: bigint>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.int64(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    versions: DataFrame,
    ledger: Layer,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``path_columns`` of each row of ``versions`` and the ``spans`` of the secrets in its full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then by the
    order of ``rules``, and spans of different kinds may overlap. Null text is treated as empty and has no spans. Paths
    may be null or duplicated, other columns are ignored, and empty input gives empty output.
    """
    paths = materialize(
        select_columns(versions, path=struct(*path_columns), blob=_blob())
    )
    findings = _update_ledger(ledger, versions, paths, rules)
    joined = lookup_join(paths, findings, "blob", spread_by="path")
    return joined.select("path.*", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, ledger: Layer, rules: Sequence[Rule] = REDACTION_RULES
) -> DataFrame:
    """Replace each secret in ``text`` with ``[REDACTED]``, merging overlapping spans and keeping all rows and columns.

    Null text and text without secrets are unchanged. If ``n_chars`` is present, it is recomputed for redacted rows.
    """
    blob_col = unique_column_name(docs, "_blob")
    spans_col = unique_column_name(docs, "_spans")
    blob_hashes = materialize(select_columns(docs, blob=_blob()))
    findings = _update_ledger(ledger, docs, blob_hashes, rules).toDF(
        blob_col, spans_col
    )
    joined = lookup_join(
        docs.withColumn(blob_col, _blob()),
        findings,
        blob_col,
        spread_by="doc_id",
        keys_from=blob_hashes.toDF(blob_col),
    )
    has_secrets = col(spans_col).isNotNull()
    redacted_text = arrow_udf(_redact_spans, "string")(
        when(has_secrets, col("text")), spans_col
    )
    redacted = joined.withColumn("text", coalesce(redacted_text, "text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", when(has_secrets, length("text")).otherwise(col("n_chars"))
        )
    return redacted.drop(blob_col, spans_col)


def _blob() -> Column:
    return unhex(sha2(empty_if_null("text"), 256))


def _update_ledger(
    ledger: Layer, versions: DataFrame, blob_hashes: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Run and commit the missing scans, then return ``spans`` for each ``blob`` with findings from current rules."""
    rules = list(dict.fromkeys(rules))
    rule_versions = lit([rule.version for rule in rules]).cast("array<bigint>")
    with ledger.transaction() as txn:
        blobs = select_columns(versions, blob=_blob(), text=empty_if_null("text"))
        unscanned = _find_unscanned_blobs(
            blobs,
            blob_hashes,
            txn.read(SCANS_TABLE) if SCANS_TABLE in txn.tables else None,
            rule_versions,
        )
        txn.append(
            SCANS_TABLE, unscanned.mapInArrow(partial(_scan_blobs, rules), _SCAN_SCHEMA)
        )
        txn.compact(SCANS_TABLE, _MAX_FOLDERS)

    def with_rule_index(finding: Column) -> Column:
        rule_index = array_position(rule_versions, finding.rule).cast("int")
        return struct(
            finding.start.alias("start"),
            rule_index.alias("number"),
            finding.end.alias("end"),
        )

    def to_span(finding: Column) -> Column:
        kind = element_at(
            lit([rule.kind for rule in rules]).cast("array<string>"), finding.number
        )
        return struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    current_findings = select_columns(
        ledger.read(SCANS_TABLE),
        "blob",
        found=F.filter(transform("findings", with_rule_index), lambda f: f.number > 0),
    )
    spans = transform(sort_array(flatten(collect_list("found"))), to_span)
    return materialize(
        aggregate_by(current_findings.filter(size("found") > 0), "blob", spans=spans)
    )


def _find_unscanned_blobs(
    blobs: DataFrame,
    blob_hashes: DataFrame,
    scans: DataFrame | None,
    rule_versions: Column,
) -> DataFrame:
    """Return one row per ``blob`` that needs scanning, with its ``text`` and its pending rule versions in ``rules``.

    Blobs are deduplicated map-side, so even a hot blob found at a third of all paths is shuffled only once per task.
    """
    if scans is None:
        return blobs.dropDuplicates(["blob"]).withColumn("rules", rule_versions)
    scanned = aggregate_by(scans, "blob", done=flatten(collect_list("rules")))
    pending = blob_hashes.select("blob").distinct().join(scanned, "blob", "left")
    pending = select_columns(
        pending,
        "blob",
        rules=coalesce(array_except(rule_versions, "done"), rule_versions),
    )
    pending = materialize(pending.filter(size("rules") > 0))
    return (
        prefilter_by_keys(blobs, pending, ["blob"])
        .dropDuplicates(["blob"])
        .join(pending, "blob")
    )


def _scan_blobs(
    rules: Sequence[Rule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each blob with the rule versions listed in its ``rules`` column."""
    for batch in rebatch_by_bytes(batches, "text", 4 * SLICE_BYTES):
        findings = [[] for _ in range(len(batch))]
        pending_versions = batch["rules"].flatten()
        parent_indices = pc.list_parent_indices(batch["rules"])
        for rule, version in ((rule, rule.version) for rule in rules):
            row_indices = parent_indices.filter(pc.equal(pending_versions, version))
            for idx, start, end in rule.find(batch["text"].take(row_indices)):
                findings[row_indices[idx].as_py()].append((version, start, end))
        yield batch.select(["blob", "rules"]).append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], REDACTED]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            redact_text(text, text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.string(),
    )
