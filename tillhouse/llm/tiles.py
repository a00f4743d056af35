"""Pairwise comparison within index buckets, using bounded tiles instead of materializing a row per pair.

A bucket with at most ``block_rows`` members forms one tile. Larger buckets are hashed into blocks of about that size,
with one tile per pair of blocks, so a skewed bucket is distributed across the cluster without missing any pair. Each
tile emits a spanning forest of its matches, which has fewer edges than the tile has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.arrays import runs
from tillhouse.llm.columns import gathered
from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

_PAIR_BATCH_SIZE = 1 << 17


def partition_into_tiles(
    postings: DataFrame, id_col: str, block_rows: int
) -> DataFrame:
    """Partition each ``bucket`` of postings into tiles for ``read_tiles``. ``id_col`` must be unique per bucket."""
    block_counts = aggregate_by(
        postings, "bucket", blocks=ceil(count("*") / block_rows)
    )
    with_counts = lookup_join(
        postings,
        materialize(block_counts.filter("blocks > 1")),
        "bucket",
        spread_by=id_col,
    ).fillna({"blocks": 1})
    with_block = with_counts.withColumn(
        "own", pmod(xxhash64(id_col, "bucket"), col("blocks"))
    )
    tiled = with_block.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        *postings.columns,
        expr("least(own, other) * blocks + greatest(own, other)").alias("tile"),
        expr("tinyint(sign(own - other))").alias("side"),
    )
    return gathered(tiled, ["bucket", "tile"], id_col)


def read_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield the tiles with at least two rows from one partition of ``partition_into_tiles`` output."""
    return (Tile(rows) for rows in runs(batches, ["bucket", "tile"]) if len(rows) > 1)


class Tile:
    """The ``rows`` of one tile, with a union-find structure tracking matches. Members are identified by row index."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self._roots = np.arange(len(rows))

    def strips(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | bool]]:
        """Yield (left indices, right indices, pair mask) batches that cover each candidate pair exactly once."""
        side = self.rows["side"].to_numpy()
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        batch_size = max(1, _PAIR_BATCH_SIZE // max(1, len(right)))
        for start in range(0, len(left), batch_size):
            batch = left[start : start + batch_size]
            yield (
                (batch, right, True)
                if side[0]
                else (batch, right[start:], batch[:, None] < right[start:])
            )

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair: attach the larger root to the smaller and compress paths until every pair shares a root."""
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the linked members and their roots. A root is the lowest row index in its component."""
        members = np.flatnonzero(np.bincount(self._roots)[self._roots] > 1)
        return members, self._roots[members]
