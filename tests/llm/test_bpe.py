from __future__ import annotations

import hashlib
import random
from collections import Counter

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from tests.support import collect_sorted_rows, sample_shop_path
from tillhouse.errors import TillhouseError
from tillhouse.llm import jobs
from tillhouse.llm.bpe import Tokenizer
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.frames import create_literal_frame

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.<|=-0é漢🙂՘",
    "  ",
    "'s",
    "'ll",
    "a",
    "the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return Vocabulary(tokenizer_file.read_text(encoding="utf-8"))


def assert_same_ids(vocabulary, reference_tokenizer, texts: list[str]) -> None:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert vocabulary.decode(ids, offsets).to_pylist() == texts


def test_encode_matches_tokenizers_library(vocabulary, library):
    text_strategy = strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=12
    ).map("".join)

    @hypothesis.given(strategies.lists(text_strategy, max_size=6))
    @hypothesis.settings(
        max_examples=500, deadline=None, database=None, derandomize=True
    )
    def check_ids_match(texts):
        assert_same_ids(vocabulary, library, texts)

    check_ids_match()


def test_merges_match_reference_for_words_requiring_backtracking(vocabulary, library):
    rng = random.Random(0)
    repeated_texts = [
        unit * count
        for unit in ("a", "ab", "=", "-", "0", " ", "\n", "ÃÂ")
        for count in (*range(1, 70), 20_001)
    ]
    random_texts = [
        "".join(rng.choices(chars, k=300))
        for chars in ("ab", "etaoins", "01", "=-*")
        for _ in range(50)
    ]
    sample_texts = pq.read_table(f"{sample_shop_path('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    assert_same_ids(vocabulary, library, repeated_texts + random_texts + sample_texts)


def test_decode_matches_tokenizers_library(spark, tokenizer, library):
    rng = random.Random(1)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(i % 9)]
        for i in range(500)
    ]
    rows = [*enumerate(sequences), (500, None), (501, [None, 64])]
    encoded_df = create_literal_frame(spark, rows, "doc_id int, token_ids array<int>")
    expected = [
        *enumerate(library.decode_batch(sequences, skip_special_tokens=False)),
        (500, ""),
        (501, "a"),
    ]
    assert collect_sorted_rows(tokenizer.decode(encoded_df)) == expected


def test_encode_decode_round_trip_preserves_text(spark, tokenizer):
    docs_df = create_literal_frame(
        spark, enumerate(EDGE_CASE_TEXTS), "doc_id int, text string"
    )
    assert collect_sorted_rows(tokenizer.decode(tokenizer.encode(docs_df))) == [
        (i, text or "") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_round_trip_job_computes_digests_for_edge_case_rows(spark, tmp_path, library):
    docs = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    expected = Counter()
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), (text or "").encode())
        )
        expected[(doc_id, len(ids), *digests)] += 1
    assert (
        Counter(
            collect_sorted_rows(
                jobs.token_round_trip(spark, write_corpus(tmp_path, documents=docs))
            )
        )
        == expected
    )


def test_rejects_unsupported_tokenizer_type(spark, tokenizer_file):
    with pytest.raises(TillhouseError, match="not a plain byte-level BPE"):
        Tokenizer(spark, str(tokenizer_file.with_name("word_bpe_49k.json")))
