from __future__ import annotations

import math
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, udf

from tests.llm.corpora import write_corpus
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    read_job_sql,
    collect_sorted_rows,
    sample_shop_path,
    settings,
)
from tillhouse.llm import cover_tree, jobs, search
from tillhouse.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from tillhouse.llm.search import top_inner_products
from tillhouse.operators.frames import create_literal_frame


def brute_force_top_k(
    queries: list[tuple], data: list[tuple], k: int = 5
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def test_cover_tree_satisfies_covering_and_separation_invariants():
    vectors = np.random.default_rng(0).integers(-50, 50, (500, 3))
    tree = CoverTree(np.arange(500), vectors, leaf_size=4)
    assert sorted(tree.ids) == list(range(500))
    for node in range(len(tree.start)):
        points = tree.points[tree.start[node] :][: tree.size[node]]
        assert np.linalg.norm(points - points[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        centres, radii = tree.balls(tree.below([node]))
        assert (radii <= tree.radius[node] / 1.3).all()
        assert all(
            np.linalg.norm(a - b) > tree.radius[node] / 1.3
            for a, b in combinations(centres, 2)
        )


@pytest.mark.parametrize(
    ("dimensions", "spread", "most_scored"), [(3, 1000, 0.2), (2, 2, 1), (40, 100, 1)]
)
def test_dual_tree_search_is_exact_and_prunes_when_possible(
    dimensions, spread, most_scored
):
    vectors = np.random.default_rng(1).integers(-spread, spread, (8000, dimensions))
    ids = np.arange(len(vectors))
    query_tree = CoverTree(ids[:400], vectors[:400], leaf_size=8)
    top_k = DualTreeSearch(
        query_tree,
        CoverTree(ids, vectors),
        5,
        np.full(400, NO_SCORE),
        skip_own_id=False,
    )
    assert (
        top_k.ids
        == np.argsort(-(query_tree.vectors @ vectors.T), axis=1, kind="stable")[:, :5]
    ).all()
    assert top_k.scored <= most_scored * 400 * 8000


def test_singleton_query_leaves_share_bound_computations():
    vectors = np.random.default_rng(4).choice([-20, 20], (1000, 512))
    ids = np.arange(len(vectors))
    query_tree = CoverTree(ids[:500], vectors[:500])
    data_tree = CoverTree(ids, vectors)
    assert query_tree.children[0] > 400
    with mock.patch.object(
        cover_tree, "score_ceilings", wraps=cover_tree.score_ceilings
    ) as bounds_spy:
        top_k = DualTreeSearch(
            query_tree, data_tree, 5, np.full(500, NO_SCORE), skip_own_id=False
        )
    assert (
        top_k.ids
        == np.argsort(-(query_tree.vectors @ vectors.T), axis=1, kind="stable")[:, :5]
    ).all()
    assert bounds_spy.call_count < 20


@pytest.mark.parametrize("bits", [22, 24, 51, 53])
def test_large_scores_keep_integer_precision(bits):
    data_tree = CoverTree(np.arange(4), 2**bits + np.arange(4)[:, None])
    top_k = DualTreeSearch(
        CoverTree(np.array([3]), np.array([[1]])),
        data_tree,
        2,
        np.full(1, NO_SCORE),
        skip_own_id=True,
    )
    assert top_k.scores.tolist() == [[2**bits + 2, 2**bits + 1]]


def test_overflowing_scores_saturate_and_tie_at_int64_bounds():
    vectors = 2**48 + np.random.default_rng(6).integers(0, 1000, (200, 2))
    query_tree = CoverTree(
        np.array([-1, -2]), np.array([[2**30, 2**30], [-(2**30), -(2**30)]])
    )
    top_k = DualTreeSearch(
        query_tree,
        CoverTree(np.arange(200), vectors),
        2,
        np.full(2, NO_SCORE),
        skip_own_id=True,
    )
    assert top_k.scores.tolist() == [2 * [2**63 - 1], 2 * [1 - 2**63]]
    assert top_k.ids.tolist() == [[0, 1], [0, 1]]


def test_vector_udf_is_evaluated_roughly_once_per_row(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("array<bigint>")
    def make_vector(vec_id):
        udf_calls.add(1)
        return [vec_id, -vec_id % 7]

    data_df = spark.range(1000, numPartitions=2).select(
        col("id").alias("vec_id"), make_vector("id").alias("vector")
    )
    queries_df = create_literal_frame(
        spark, [(-1, [1, 0])], "vec_id bigint, vector array<bigint>"
    )
    assert collect_sorted_rows(top_inner_products(queries_df, data_df, 1)) == [
        (-1, 1, 999, 999)
    ]
    assert udf_calls.value < 1200


def test_search_handles_mixed_dimensions_nulls_and_duplicate_ids(spark):
    rng = np.random.default_rng(5)
    valid_rows = [(n % 90, rng.integers(-9, 9, n % 4).tolist()) for n in range(100)] + [
        (100, 8 * [9])
    ]
    invalid_rows = [(None, [9]), (101, None), (102, [9, None])]
    queries = [*valid_rows[:8], (200, [*7 * [0], 1, 5])]
    queries_df, data_df, invalid_df = (
        create_literal_frame(spark, rows, "vec_id bigint, vector array<bigint>")
        for rows in (queries + invalid_rows, valid_rows + invalid_rows, invalid_rows)
    )
    assert collect_sorted_rows(
        top_inner_products(queries_df, data_df, block_rows=30)
    ) == brute_force_top_k(queries, valid_rows)
    for input_dfs in (
        (queries_df, invalid_df),
        (invalid_df, data_df),
        (queries_df, data_df.limit(0)),
    ):
        assert top_inner_products(*input_dfs).isEmpty()


@pytest.mark.parametrize("dimensions", [2, 16])
def test_search_matches_brute_force_across_cells_blocks_and_query_groups(
    spark, dimensions
):
    vectors = np.random.default_rng(2).integers(-30, 30, (300, dimensions))
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist(), -20))
    queries = [*data[::4], (1000, [0] * dimensions)]
    input_dfs = [
        create_literal_frame(spark, rows, "vec_id bigint, vector array<bigint>")
        for rows in (queries, data)
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            top_inner_products(*input_dfs, block_rows=30)
        ) == brute_force_top_k(queries, data)


def test_data_is_shuffled_only_for_queries_that_probe_it(spark):
    vectors = np.tile(1000 * np.eye(10, dtype=int), (30, 1)) + np.random.default_rng(
        3
    ).integers(-5, 5, (300, 10))
    data = list(enumerate(vectors.tolist()))
    queries = [row for row in data if row[0] % 10 < 5]
    input_dfs = [
        create_literal_frame(spark, rows, "vec_id bigint, vector array<bigint>")
        for rows in (queries, data)
    ]
    with mock.patch.object(search, "gathered", wraps=search.gathered) as shuffle_spy:
        assert collect_sorted_rows(
            top_inner_products(*input_dfs, block_rows=30)
        ) == brute_force_top_k(queries, data)
    assert [
        call.args[0].filter("NOT asks").count() for call in shuffle_spy.call_args_list
    ] == [150, 150]


def test_nearest_embeddings_matches_sql_on_sample_data(spark):
    sample_dir = sample_shop_path("sf0.1")
    assert_matches_sql(
        jobs.nearest_embeddings(spark, sample_dir),
        read_job_sql("nearest_embeddings"),
        sample_dir,
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (7, [3.0]),
        (8, [2.0**40, 1.0]),
        (-50, [-1.0, 2.0]),
        (9, []),
    ]
    invalid_rows = [
        (50, None),
        (100, [1, None]),
        (150, [math.nan, 1]),
        (3, [math.inf, 1]),
        (None, [9, 9]),
    ]
    result_df = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=valid_rows + invalid_rows)
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        [quantized_rows[0], quantized_rows[4]], quantized_rows
    )
