"""Column expressions and DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def empty_if_null(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, preserving the column name."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is not null and has no null, infinite or NaN components."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return coalesce(all_finite, lit(False))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def gathered(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, and sort each by ``keys`` and ``order``.

    Adaptive query execution would otherwise coalesce these small partitions, although their comparisons are expensive.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys).sortWithinPartitions(
        *keys, order
    )
