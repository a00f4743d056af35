from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, write_corpus
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.llm import jobs, packing
from tillhouse.llm.corpus import read_table
from tillhouse.llm.round_robin import CREDIT_SCALE, DeficitRoundRobin, compute_quanta


def reference_round_robin(
    lengths: np.ndarray, weights: np.ndarray, window: int
) -> list[tuple]:
    """Return (queue, token index) pairs in the order that sequential deficit round robin emits them."""
    sent = np.zeros_like(lengths)
    deficits = np.zeros_like(lengths)
    stream = []
    while (active := sent < lengths).any():
        for queue, quantum in enumerate(
            compute_quanta(
                active * (weights if weights[active].any() else lengths), window
            )
        ):
            deficits[queue] += quantum
            while deficits[queue] >= CREDIT_SCALE and sent[queue] < lengths[queue]:
                stream.append((queue, sent[queue]))
                sent[queue] += 1
                deficits[queue] -= CREDIT_SCALE
    return stream


def write_mixed_corpus(output_dir, num_files: int = 3) -> str:
    rng = random.Random(0)
    docs = [
        (
            i,
            random_text(rng, rng.randrange(120)),
            rng.choice(["web", "web", "web", "books", "code"]),
        )
        for i in range(200)
    ]
    return write_corpus(output_dir, num_files, documents=docs)


def tokens_by_sequence(segments) -> list[Counter]:
    token_counts = defaultdict(Counter)
    for segment in segments:
        token_counts[segment.sequence_id][segment.source] += segment.length
    return [token_counts[sequence_id] for sequence_id in range(len(token_counts))]


@pytest.mark.parametrize("seed", range(25))
def test_schedule_resumed_at_any_offset_matches_sequential_reference(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 150, 5)
    weights = rng.choice([0, 0.01, 1, 2.5, 7], 5)
    window = int(rng.integers(1, 30))
    queues, starts = np.array(
        [(queue, start) for queue in range(5) for start in range(0, lengths[queue], 11)]
    ).T
    stops = np.minimum(starts + 11, lengths[queues])
    schedule = DeficitRoundRobin.plan(lengths, weights, window).serve(
        queues, starts, stops
    )
    stream = [
        (position + n, (queues[i], starts[i] + offset + n))
        for i, offset, size, position in zip(*schedule)
        for n in range(size)
    ]
    assert sorted(stream) == list(
        enumerate(reference_round_robin(lengths, weights, window))
    )


def test_packs_each_token_of_edge_case_documents_exactly_once_without_gaps(
    spark, tmp_path, library
):
    docs = [
        (i, text, ["a", None, ""][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(3, "one", "a"), (None, "no id")]
    segments = jobs.packed_sequences(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    token_ids = {
        doc[0]: [*library.encode(doc[1] or "", add_special_tokens=False).ids, 1]
        for doc in docs
    }
    coverage, position = Counter(), 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 2048
        ) and segment.offset + segment.length <= 2048
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
        coverage.update(
            (segment.doc_id, segment.start + n) for n in range(segment.length)
        )
        position += segment.length
    assert coverage == Counter(
        (doc[0], n) for doc in docs for n in range(len(token_ids[doc[0]]))
    )


def test_sequences_match_corpus_source_proportions_regardless_of_partitioning(
    spark, tmp_path, tokenizer
):
    single_file_df, multi_file_df = (
        read_table(
            spark, write_mixed_corpus(tmp_path / str(num_files), num_files), "documents"
        )
        for num_files in (1, 7)
    )
    segments_df = packing.pack_documents(single_file_df, tokenizer, 128, max_queues=2)
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            packing.pack_documents(multi_file_df, tokenizer, 128, max_queues=2)
        ) == collect_sorted_rows(segments_df)
    mixtures = tokens_by_sequence(segments_df.collect())
    corpus_counts = sum(mixtures, Counter())
    assert all(
        abs(mix[source] - 128 * corpus_counts[source] / corpus_counts.total()) < 3
        for mix in mixtures[:-1]
        for source in corpus_counts
    )


def test_explicit_weights_apply_until_sources_are_exhausted(spark, tmp_path, tokenizer):
    docs_df = read_table(spark, write_mixed_corpus(tmp_path), "documents")
    mixtures = tokens_by_sequence(
        packing.pack_documents(
            docs_df, tokenizer, 128, weights={"web": 1, "books": 3}
        ).collect()
    )
    assert mixtures[:20] == [{"web": 32, "books": 96}] * 20
    assert {"web": 128} in mixtures and mixtures[-2] == {"code": 128}
    assert {mix.total() for mix in mixtures[:-1]} == {128}


def test_assembled_sequences_are_padded_and_record_document_boundaries(
    spark, tmp_path, tokenizer, library
):
    docs_df = read_table(
        spark, write_corpus(tmp_path, documents=[(7, "a b c d e f")]), "documents"
    )
    first, second = sorted(
        packing.assemble_sequences(
            packing.pack_documents(docs_df, tokenizer, 5), 5
        ).collect()
    )
    assert first.token_ids + second.token_ids == [
        *library.encode("a b c d e f").ids,
        1,
        0,
        0,
        0,
    ]
    assert (first.pieces, second.pieces) == ([(7, None, 0, 5, 0)], [(7, None, 5, 2, 0)])
