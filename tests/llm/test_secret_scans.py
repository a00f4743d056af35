"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, write_corpus
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.secret_scans import SCANS_TABLE, find_secrets, redact_secrets
from tillhouse.operators.frames import create_literal_frame

FRAGMENTS = [
    *"=: \"'\n🙂é",
    "PassWord",
    "api_key",
    "APIKEY",
    "toKen",
    "token=",
    "abc",
    "AKIA",
    "0123456789",
    "X" * 8,
]


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_versions_df(spark, *versions: tuple):
    return create_literal_frame(
        spark, versions, "file string, revision int, text string"
    )


def scanned_pairs(layer) -> list[tuple]:
    return collect_sorted_rows(
        layer.read(SCANS_TABLE).selectExpr("hex(blob)", "explode(rules)")
    )


def test_findings_match_row_by_row_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, [1] * (len(FRAGMENTS) - 2) + [6, 2], k=60))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} secret: abcdef",
        *["token=" + "0" * 24] * 200,
    ]
    docs = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    expected = Counter()
    for doc_id, text in docs:
        spans = reference_spans(text or "")
        rule_counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[
            doc_id,
            rule_counts["assign"],
            rule_counts["access"],
            rule_counts["hex"],
            digest,
            serialized_spans,
        ] += 1
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    with settings(spark, LARGE_DATA_CONF):
        assert (
            Counter(
                collect_sorted_rows(
                    jobs.secret_findings(spark, write_corpus(tmp_path, documents=docs))
                )
            )
            == expected
        )


def test_assignment_span_starts_at_key_name_even_when_value_span_is_cached(
    spark, tmp_path, layer
):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, f"🙂 Token = '{'a' * 24}'"), (2, "password=short")]
    )
    redact_secrets(read_table(spark, corpus_dir, "documents"), layer)
    serialized_spans = "assign:2:35,hex:11:35"
    assert collect_sorted_rows(jobs.secret_findings(spark, corpus_dir, layer.path)) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_redacts_all_secret_types_and_preserves_other_data(spark, tmp_path, layer):
    cases = {
        None: None,
        "": "",
        "a token of thanks": "a token of thanks",
        f"🙂 token = \"{'ab12' * 8}\" é": '🙂 token = "[REDACTED]" é',
        f"AKIA{'Z' * 16} and ghp_{'x' * 36}.": "[REDACTED] and [REDACTED].",
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----\n": "[REDACTED]\n",
        f"Authorization: Bearer {'z' * 20}": "Authorization: Bearer [REDACTED]",
        "see db://ann:madeup123@db.example.com:5432/x": "see db://ann:[REDACTED]@db.example.com:5432/x",
    }
    texts = [*cases, *[list(cases)[3]] * 100]
    docs_df = read_table(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts))), "documents"
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    with settings(spark, LARGE_DATA_CONF):
        redacted_df = redact_secrets(docs_df, layer)
        assert redacted_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(
            redacted_df, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS
        ) == [
            (
                i,
                cases[text],
                None if text is None else len(cases[text]),
                *["extra"] * len(CONFLICTING_COLUMNS),
            )
            for i, text in enumerate(texts)
        ]
