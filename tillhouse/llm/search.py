"""Exact top-k inner product search, using a dual-tree search whose top level is distributed across the cluster.

Queries and data are assigned to cells around the same top-level centres. Each cell has a covering radius, computed
over all of its data rows, and is hash-partitioned into blocks that fit in a task. A query first searches one block of
its own cell, which gives a lower bound (``floor``) on its kth score. It is then routed only to cells whose radius
allows a score that reaches this bound. For each pair of query group and data block, both sides are built into cover
trees and pruned against each other.

Queries are grouped per cell, so a block is replicated only once per query group, and not at all if there are none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import to_list_array, to_matrix, sizes_to_offsets, runs
from tillhouse.llm.columns import gathered, is_finite_vector
from tillhouse.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    build_covering_net,
    norms,
    score_ceilings,
)
from tillhouse.operators.frames import (
    create_literal_frame,
    select_columns,
    aggregate_by,
    union_all,
)
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.scratch import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_SAMPLE_ROWS_PER_CELL = 8
_ROW_BATCH_SIZE = 1024


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    *,
    skip_own_id: bool = True,
    block_rows: int = 4096,
    max_cells: int = 1024,
) -> DataFrame:
    """Find the top ``k`` data rows by inner product for each query. Both inputs have ``vec_id`` and integer ``vector``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a query with
    fewer than ``k`` candidates gets them all. ``skip_own_id`` excludes rows with the query's own id. Centres come from
    a sample of at most ``8 * max_cells`` rows, which affects performance but never the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores saturate on 64-bit
    overflow. Duplicate data rows are separate candidates; queries are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = aggregate_by(
        _filter_valid_vectors(queries), "vec_id", vector=F.max("vector")
    )
    data = _cast_vector_columns(data)
    centres = _select_centres(data, block_rows, max_cells)
    if centres is None:
        return create_literal_frame(data.sparkSession, [], _RESULT_SCHEMA)

    # Invalid rows are dropped during cell assignment. A filter would evaluate a derived vector column twice.
    data = data.withColumn("vector", when(forall("vector", isnotnull), col("vector")))
    points = union_all(
        [queries.withColumn("asks", lit(True)), data.withColumn("asks", lit(False))]
    )
    schema = "vec_id bigint, vector array<bigint>, asks boolean, cell bigint, distance double"
    points = materialize(points.mapInArrow(partial(_place, centres), schema))
    radius = F.max(when(~col("asks"), col("distance")).otherwise(0))
    radii, data_counts, query_counts = _aggregate_per_cell(
        points, len(centres), radius, expr("count_if(NOT asks)"), count_if("asks")
    )
    if not query_counts.any():
        return create_literal_frame(data.sparkSession, [], _RESULT_SCHEMA)

    block_counts = np.maximum(np.ceil(data_counts / block_rows), 1)
    # A row's position in the materialized table is stable and, unlike its id, spreads duplicate rows across blocks.
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    points = select_columns(
        points,
        "vec_id",
        "vector",
        "asks",
        "cell",
        block=pmod(row_hash, _lookup_by_cell(block_counts)),
    )
    queries, data = points.filter("asks"), points.filter("NOT asks")

    def search_blocks(
        routed_queries: DataFrame, queries_per_block: np.ndarray
    ) -> DataFrame:
        search_groups = _build_search_groups(
            routed_queries, data, np.ceil(queries_per_block / block_rows)
        )
        return search_groups.mapInArrow(
            partial(_search_partition, k, skip_own_id),
            "query_id bigint, vec_id bigint, score bigint",
        )

    initial_matches = materialize(
        search_blocks(
            queries.withColumn("floor", lit(NO_SCORE)), query_counts / block_counts
        )
    )
    lower_bounds = aggregate_by(
        initial_matches,
        col("query_id").alias("vec_id"),
        floor=when(count("*") == k, F.min("score")),
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    bounded_queries = bounded_queries.withColumnsRenamed(
        {"cell": "home_cell", "block": "home_block"}
    )
    routes = materialize(
        bounded_queries.withColumn(
            "cell", _candidate_cells(centres, radii, data_counts > 0)
        )
    )
    cell_probes = routes.withColumn("cell", explode("cell"))
    (probe_counts,) = _aggregate_per_cell(cell_probes, len(centres), count("*"))
    block_probes = (
        cell_probes.withColumn(
            "block", explode(sequence(lit(0), _lookup_by_cell(block_counts) - 1))
        )
        .filter("cell != home_cell OR block != home_block")
        .drop("home_cell", "home_block")
    )
    candidates = initial_matches.union(search_blocks(block_probes, probe_counts))
    top_k = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _aggregate_per_cell(
    df: DataFrame, num_cells: int, *aggregates: Column
) -> np.ndarray:
    """Collect a matrix with one row per aggregate and one column per cell. Empty cells get zeros."""
    result = np.zeros((len(aggregates), num_cells))
    for cell, *values in df.groupBy("cell").agg(*aggregates).collect():
        result[:, cell] = values
    return result


def _lookup_by_cell(counts: np.ndarray) -> Column:
    return lit(counts.astype(np.int64).tolist())[col("cell").cast("int")]


def _build_search_groups(
    visitors: DataFrame, data: DataFrame, groups_per_cell: np.ndarray
) -> DataFrame:
    """Hash-partition the queries routed to each block (``visitors``) into groups, and replicate the block per group."""
    num_groups = _lookup_by_cell(groups_per_cell)
    grouped_queries = visitors.withColumn("group", pmod(xxhash64("vec_id"), num_groups))
    replicated_data = data.filter(num_groups > 0).withColumn(
        "group", explode(sequence(lit(0), num_groups - 1))
    )
    return gathered(
        union_all([grouped_queries, replicated_data]),
        ["cell", "block", "group"],
        "asks",
    )


def _cast_vector_columns(df: DataFrame) -> DataFrame:
    return select_columns(
        df,
        vec_id=col("vec_id").cast("bigint"),
        vector=col("vector").cast("array<bigint>"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return _cast_vector_columns(df).filter(
        col("vec_id").isNotNull() & forall("vector", isnotnull)
    )


def _pad_vectors(
    vectors: pa.Array, width: int = 0, dtype: type = np.float64
) -> np.ndarray:
    """Return the vectors as the rows of a zero-padded matrix with at least ``width`` columns."""
    sizes = vectors.value_lengths().to_numpy()
    width = max(width, sizes.max())
    if sizes.min() == width:
        return to_matrix(vectors, dtype)
    points = np.zeros((len(sizes), width), dtype)
    points[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return points


def _align_dimensions(
    vectors: pa.Array, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and the centres as matrices zero-padded to the same width."""
    points = _pad_vectors(vectors, centres.shape[1])
    return points, np.pad(centres, [(0, 0), (0, points.shape[1] - centres.shape[1])])


def _select_centres(
    data: DataFrame, block_rows: int, max_cells: int
) -> np.ndarray | None:
    """Select about one centre per block from the valid rows with the lowest id hashes, or None if no row is valid."""
    num_rows = max(data.count(), 1)
    num_cells = min(max_cells, -(-num_rows // block_rows))
    sample_size = _SAMPLE_ROWS_PER_CELL * num_cells
    id_hash = pmod(xxhash64("vec_id"), lit(num_rows))

    def collect_sample(df: DataFrame) -> list[list[int]]:
        return [
            row.vector
            for row in _filter_valid_vectors(df)
            .orderBy(id_hash)
            .limit(sample_size)
            .collect()
        ]

    # Filter on the id hash first to avoid evaluating the vectors of all other rows.
    sample = collect_sample(data.filter(id_hash < 2 * sample_size)) or collect_sample(
        data
    )
    if not sample:
        return None
    points = _pad_vectors(pa.array(sample, pa.list_(pa.int64())))
    return points[build_covering_net(points, 0, num_cells)[0]]


def _place(
    centres: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop rows with nulls, then add the ``cell`` of each row's nearest centre and its ``distance`` to that centre."""
    for batch in batches:
        valid_rows = batch.drop_null()
        for start in range(0, len(valid_rows), _ROW_BATCH_SIZE):
            rows = valid_rows[start : start + _ROW_BATCH_SIZE]
            points, padded_centres = _align_dimensions(rows["vector"], centres)
            cells = (norms(padded_centres) ** 2 - 2 * points @ padded_centres.T).argmin(
                axis=1
            )
            distances = norms(points - padded_centres[cells])
            yield rows.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )


def _candidate_cells(
    centres: np.ndarray, radii: np.ndarray, has_data: np.ndarray
) -> Column:
    """Return the cells that may contain a row scoring at least ``floor`` against a query's ``vector``."""

    def prune_cells(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            points, padded_centres = _align_dimensions(vectors[rows], centres)
            upper_bounds = score_ceilings(
                points, np.zeros(len(points)), padded_centres, radii
            )
            is_candidate = (
                upper_bounds >= lower_bounds[rows].to_numpy()[:, None]
            ) & has_data
            chunks.append(
                to_list_array(
                    np.nonzero(is_candidate)[1],
                    sizes_to_offsets(is_candidate.sum(axis=1)),
                )
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(prune_cells, "array<bigint>")("vector", "floor")


def _search_partition(
    k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, ["cell", "block", "group"]):
        data_rows, query_rows = (
            group[: group["asks"].false_count],
            group[group["asks"].false_count :],
        )
        if not (len(data_rows) and len(query_rows)):
            continue
        width = group["vector"].value_lengths().to_numpy().max()
        data_tree, query_tree = (
            CoverTree(
                side["vec_id"].to_numpy(), _pad_vectors(side["vector"], width, np.int64)
            )
            for side in (data_rows, query_rows)
        )
        top_k = DualTreeSearch(
            query_tree, data_tree, k, query_rows["floor"].to_numpy(), skip_own_id
        )
        has_match = top_k.scores != NO_SCORE
        query_ids = np.repeat(query_tree.ids, has_match.sum(axis=1))
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": top_k.ids[has_match],
                "score": top_k.scores[has_match],
            }
        )
