from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, write_corpus
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)


def expected_slots(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted((row % num_shards, row // num_shards) for row in range(num_rows))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([4, 0, 3, 5])
    sample_counts = Counter(
        tuple(sample_hypergeometric(rng, population, 5)) for _ in range(10_000)
    )
    for sample, count in sample_counts.items():
        assert count / 10_000 == pytest.approx(
            math.prod(map(math.comb, population, sample)) / math.comb(12, 5), abs=0.015
        )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_matrix_rows_preserve_marginal_totals(scale):
    source_sizes = np.array([7, 0, 30, 1, 12]) * scale
    target_sizes = np.array([20, 0, 17, 13]) * scale
    matrix = np.array(
        [
            CommunicationMatrix(source_sizes, target_sizes, seed=3).row(source)
            for source in range(5)
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_shuffle_is_reproducible_and_uncorrelated_with_input_order(spark):
    df = spark.range(0, 8003, numPartitions=5)
    with settings(spark, LARGE_DATA_CONF):
        first_run, same_seed_run, other_seed_run = (
            collect_sorted_rows(shuffle_into_shards(df, 4, seed), "shard", "slot", "id")
            for seed in (1, 1, 2)
        )
    assert first_run == same_seed_run != other_seed_run
    assert [row[:2] for row in first_run] == expected_slots(8003, 4)
    ids = np.array([row[2] for row in first_run])
    assert sorted(ids) == list(range(8003))
    for pairs in ((np.arange(8003), ids), (ids[:-1], ids[1:])):
        counts = np.histogram2d(*pairs, bins=10)[0]
        assert 45 < ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 130


def test_assigns_edge_case_rows_to_shards(spark, tmp_path):
    docs = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    result = jobs.document_shards(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    expected = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(row[:4] for row in result) == Counter(
        (i, len(t) + 1, zlib.crc32(t), "rows") for i, t in expected
    )
    assert sorted((row.shard, row.slot) for row in result) == expected_slots(
        len(docs), 8
    )
    assert {row.grown_shard for row in result} == {None}


def test_write_shards_preserves_columns_with_fewer_rows_than_shards(spark, tmp_path):
    docs_df = read_table(
        spark,
        write_corpus(tmp_path, documents=[(1, "a"), (2, "b"), (3, None)]),
        "documents",
    )
    write_shards(shuffle_into_shards(docs_df, 8), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    preserved_columns = [
        "doc_id",
        "text",
        *sorted(set(CONFLICTING_COLUMNS) - {"shard", "slot"}),
    ]
    assert collect_sorted_rows(written_df, *preserved_columns) == collect_sorted_rows(
        docs_df, *preserved_columns
    )
    assert collect_sorted_rows(written_df, "shard", "slot") == expected_slots(3, 8)
