from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import min_reachable_nodes, write_corpus
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.embedding_dedup import HyperplaneLsh, near_duplicate_vectors


def vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return one random unit vector per input vector, with the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = min_reachable_nodes(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_edges_and_components_match_brute_force_when_skewed_buckets_are_tiled(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 24))
    chain = [base[:1]]
    for _ in range(6):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.96))
    cluster = vectors_at_cosine(rng, np.repeat(base[1:2], 90, axis=0), 0.975)
    duplicates = np.repeat(base[1:2], 70, axis=0)
    near_threshold = [
        vectors_at_cosine(rng, base[2:20], 0.9501),
        vectors_at_cosine(rng, base[20:40], 0.9499),
    ]
    vectors = rng.permutation(
        np.vstack([base, *chain, cluster, duplicates, *near_threshold])
    ).astype(np.float32)
    embeddings_df = read_table(
        spark,
        write_corpus(tmp_path, embeddings=list(enumerate(vectors.tolist()))),
        "embeddings",
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert collect_sorted_rows(
            near_duplicate_vectors(embeddings_df, miss_rate=1e-6, block_rows=25)
        ) == brute_force_duplicates(vectors)


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [math.inf, 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1, 1]),
        (20, [1, 1]),
        (21, [3e38, 3e38]),
        (22, [1, 1, 0]),
        (None, [1, 1]),
    ]
    result_df = jobs.embedding_duplicates(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
    ]


@pytest.mark.parametrize("corpus_size", [100, 10**6, 10**10])
def test_lsh_maintains_recall_at_threshold_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(2)
    lsh = HyperplaneLsh.sized_for(corpus_size, 0.95, 0.001, seed=0)
    vectors = rng.standard_normal((5000, 64))
    neighbors = vectors_at_cosine(rng, vectors, 0.95)
    shares_bucket = (lsh.signatures(vectors) == lsh.signatures(neighbors)).any(axis=1)
    within_hamming_limit = (
        np.bitwise_count(lsh.sketches(vectors) ^ lsh.sketches(neighbors)).sum(axis=1)
        <= lsh.slack
    )
    assert (shares_bucket & within_hamming_limit).mean() >= 0.997
