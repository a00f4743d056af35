"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric communication matrix.

Based on Gustedt, "Efficient Sampling of Random Permutations" (2008): every source partition permutes its rows and
sends an exactly sampled number of them to each target partition, and every target permutes the rows it receives. If
those counts are distributed as under a random permutation, the overall result is a random permutation. This needs
neither range-boundary sampling nor a global sort.

Each target is one task that fills a contiguous range of slots in a shard, so rows are balanced across tasks and no task
has to handle a whole shard. The full matrix is never materialized: each partition samples its own row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    rand,
    shiftright,
    xxhash64,
)

from tillhouse.llm.columns import get_shuffle_partitions
from tillhouse.operators.frames import unique_column_name
from tillhouse.scratch import materialize

# monotonically_increasing_id() stores the row position in this many low bits, with the partition id above them.
_POSITION_BITS = 33


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement from the ``population`` counts, returning counts per category.

    Items are added to or removed from the sample by independent Bernoulli trials until its size is right. Every step
    treats all items alike, so the distribution is exact. NumPy's own sampler is limited to a billion items.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - int(sampled.sum()):
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / int(pool.sum())
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix whose row sums are the partition sizes in ``sources`` and column sums those in ``targets``."""

    sources: np.ndarray
    targets: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that a source partition sends to each target.

        The targets' capacity is split recursively between two halves of the sources. Each split has its own seed, so
        all tasks, including retries, compute the same split without coordination.
        """
        low = 0
        high = len(self.sources)
        capacity = self.targets
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_capacity = sample_hypergeometric(
                rng, capacity, int(self.sources[low:middle].sum())
            )
            low, high, capacity = (
                (low, middle, left_capacity)
                if source < middle
                else (middle, high, capacity - left_capacity)
            )
        return capacity


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, consecutive from 0, with all permutations equally likely.

    Shard sizes differ by at most one row, with the larger shards first. The result is deterministic for a given input,
    partitioning and ``seed``. Column values are never inspected, so nulls, duplicates and hot keys need no special
    handling. Empty input gives empty output. All columns are kept, but an existing ``shard`` or ``slot`` is replaced.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError("shards must be positive, and seed not negative")
    row_id_col = unique_column_name(df, "_origin")
    target_col = unique_column_name(df, "_target")
    # Materialize the order within each partition, because the counts must still hold when a lost task is retried.
    permuted = materialize(
        df.sortWithinPartitions(rand(seed)).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    counts = dict(
        permuted.groupBy(shiftright(row_id_col, _POSITION_BITS)).count().collect()
    )
    source_sizes = np.array(
        [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    )

    num_rows = int(source_sizes.sum())
    tasks_per_shard = -(
        -max(get_shuffle_partitions(df), len(source_sizes)) // num_shards
    )
    target_sizes = np.concatenate(
        [
            _split_evenly(size, tasks_per_shard)
            for size in _split_evenly(num_rows, num_shards)
        ]
    )
    routed = permuted.withColumn(
        target_col,
        _target(CommunicationMatrix(source_sizes, target_sizes, seed), row_id_col),
    )

    shard = expr(f"int({target_col} DIV {tasks_per_shard})")
    task_idx = col(target_col) % tasks_per_shard
    shard_size = lit(num_rows // num_shards) + (shard < num_rows % num_shards).cast(
        "bigint"
    )
    first_slot = task_idx * floor(shard_size / tasks_per_shard) + least(
        task_idx, shard_size % tasks_per_shard
    )
    row_number = F.row_number().over(
        Window.partitionBy(target_col).orderBy(
            xxhash64(lit(seed), row_id_col), row_id_col
        )
    )
    repartitioned = routed.repartitionById(len(target_sizes), target_col)
    return repartitioned.withColumns(
        {"shard": shard, "slot": first_slot + row_number - 1}
    ).drop(row_id_col, target_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Each file holds a contiguous range of slots, in order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _target(matrix: CommunicationMatrix, row_id_col: str) -> Column:
    """Return each row's target partition, based on its position in the permuted source partition."""

    def assign_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_boundaries = lru_cache(maxsize=2)(
            lambda source: np.cumsum(matrix.row(source))
        )
        for row_ids in batches:
            sources, positions = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
            targets = np.empty(len(positions), np.int32)
            for source in np.unique(sources).tolist():
                targets[sources == source] = np.searchsorted(
                    get_boundaries(source), positions[sources == source], side="right"
                )
            yield pa.array(targets)

    return arrow_udf(assign_targets, "int")(row_id_col)
