"""Detect near-duplicate texts using SimHash fingerprints and an inverted index on their bytes.

``d`` differing bits affect at most ``d`` of a fingerprint's eight bytes, so a pair within Hamming distance ``d``
matches in at least ``8 - d`` byte positions. The index has a posting list of fingerprints for each (position, byte).
Pairs within a list that reach this minimum number of matching bytes become candidates, and their Hamming distance is
then verified.

By the same argument, such a pair matches in ``k`` of its first ``d + k`` bytes. So only ``d + 1`` positions need
indexing, and a corpus too large for 256 posting lists per position is indexed by the intersections of ``k`` lists.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.tiles import partition_into_tiles, read_tiles
from tillhouse.operators.frames import select_columns, aggregate_by, unique_column_name
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more
    than half the shingles. A text with fewer than ``shingle_words`` words is one shingle; null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` by transitively linking fingerprints within ``max_distance`` bits.

    Returns, for every input row, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its connected
    component) and ``component_fingerprint`` (the fingerprint of the row with that id). Null and blank texts have
    fingerprint zero and so share a component. A row with a null or duplicate id is clustered by its own text, and a
    component with only null ids has a null ``component_id``. Other columns are ignored; empty input gives empty output.

    Texts are read once and never shuffled. Fingerprints are deduplicated before indexing.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, or no byte is sure to be shared"
        )
    fingerprints = materialize(
        select_columns(
            docs,
            "doc_id",
            fingerprint=fingerprint(empty_if_null("text"), shingle_words),
        )
    )
    distinct = materialize(
        aggregate_by(fingerprints, "fingerprint", first_id=F.min("doc_id"))
    )

    masks = index_masks(distinct.count(), max_distance, block_rows)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    tiles = partition_into_tiles(
        select_columns(distinct, "fingerprint", bucket=explode(array(*bucket_keys))),
        "fingerprint",
        block_rows,
    )
    edges = tiles.mapInArrow(
        partial(_count_and_verify, max_distance), "fingerprint bigint, root bigint"
    )

    components = distinct.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    first_fingerprint = min_by(
        "fingerprint", struct(isnull("first_id"), "first_id", "fingerprint")
    )
    representatives = aggregate_by(
        components,
        "root",
        component_id=F.min("first_id"),
        component_fingerprint=first_fingerprint,
    )
    components = lookup_join(
        components, representatives, "root", "inner", spread_by="fingerprint"
    )
    clustered = lookup_join(
        fingerprints, components, "fingerprint", "inner", spread_by="doc_id"
    )
    return clustered.select(
        "doc_id", "fingerprint", "component_id", "component_fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_texts`` component, the one with the smallest id, with all columns.

    Ties on the id, including null ids, are broken by the smallest fingerprint and then the smallest text.
    """
    key_col, fingerprint_col, rank_col = (
        unique_column_name(docs, name) for name in ("_id", "_fingerprint", "_place")
    )
    is_representative = expr(
        "doc_id <=> component_id AND fingerprint = component_fingerprint"
    )
    components = near_duplicate_texts(docs, shingle_words, max_distance)
    components = materialize(
        components.select(
            struct("doc_id").alias(key_col),
            col("fingerprint").alias(fingerprint_col),
            is_representative.alias("leads"),
        )
    )
    id_flags = aggregate_by(
        components, key_col, repeated=count("*") > 1, leads=bool_or("leads")
    )
    ids_to_deduplicate = materialize(id_flags.filter("repeated OR NOT leads"))

    keyed_docs = docs.withColumn(key_col, struct("doc_id"))
    unique_docs = keyed_docs.join(
        ids_to_deduplicate.select(key_col), key_col, "left_anti"
    )
    ambiguous_ids = ids_to_deduplicate.filter("leads").select(key_col)
    if ambiguous_ids.isEmpty():
        return unique_docs.drop(key_col)
    candidates = keyed_docs.join(ambiguous_ids, key_col, "left_semi").withColumn(
        fingerprint_col, fingerprint(empty_if_null("text"), shingle_words)
    )
    candidates = candidates.join(
        components.filter("leads").select(key_col, fingerprint_col).distinct(),
        [key_col, fingerprint_col],
        "left_semi",
    )
    return unique_docs.union(
        top_n_per_group(candidates, [fingerprint_col], ["text"], 1, rank_col).drop(
            fingerprint_col, rank_col
        )
    ).drop(key_col)


def index_masks(num_fingerprints: int, max_distance: int, block_rows: int) -> list[int]:
    """Return signed bit masks that select the byte positions of each index key.

    Keys are widened until the average posting list fits in a quarter of a tile, leaving headroom for skewed bytes.
    """
    key_bytes = 1
    while (
        key_bytes < _FINGERPRINT_BYTES - max_distance
        and 4 * num_fingerprints > block_rows * 256**key_bytes
    ):
        key_bytes += 1
    return [
        int.from_bytes(
            bytes(
                0xFF * (position in key_positions)
                for position in range(_FINGERPRINT_BYTES)
            ),
            "little",
            signed=True,
        )
        for key_positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, len(bit_counts))
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "big", signed=True
    )


def _count_and_verify(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in read_tiles(batches):
        fingerprints = tile.rows["fingerprint"].to_numpy()
        bytes_by_position = (
            fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
        )
        for left, right, pair_mask in tile.strips():
            match_counts = np.zeros((len(left), len(right)), np.uint8)
            for byte_values in bytes_by_position:
                match_counts += byte_values[left, None] == byte_values[right]
            rows, columns = np.divmod(
                np.flatnonzero(
                    (match_counts >= _FINGERPRINT_BYTES - max_distance) & pair_mask
                ),
                len(right),
            )
            left_idx, right_idx = left[rows], right[columns]
            is_near_duplicate = (
                np.bitwise_count(
                    (fingerprints[left_idx] ^ fingerprints[right_idx]).view(np.uint64)
                )
                <= max_distance
            )
            tile.link(left_idx[is_near_duplicate], right_idx[is_near_duplicate])
        members, roots = tile.forest()
        if len(members):
            yield pa.record_batch(
                {"fingerprint": fingerprints[members], "root": fingerprints[roots]}
            )
