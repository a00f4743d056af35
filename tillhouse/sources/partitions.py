"""Partition labels for stored tables, so that an update reads and rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, pmod, shiftright

from tillhouse.functions.times import period_start
from tillhouse.sources.layer import UNPARTITIONED, Transaction

_ID_BLOCK_BITS = 20
_NUM_ID_BUCKETS = 1024


def period_partition(time_col: Column | str, grain: str) -> Column:
    """Return the period's start date as a label, such as '2024-07-01'. Labels sort chronologically, 'undated' last."""
    return coalesce(period_start(time_col, grain).cast("string"), lit("undated"))


def id_bucket_partition(key: str) -> Column:
    """Assign each ID to one of 1,024 buckets.

    Blocks of about a million consecutive IDs share a bucket, so rows that arrive together touch few buckets.
    """
    bucket = pmod(shiftright(col(key), _ID_BLOCK_BITS), lit(_NUM_ID_BUCKETS))
    return coalesce(bucket.cast("string"), lit("none"))


def collect_partition_labels(df: DataFrame, *partition_exprs: Column) -> set[str]:
    """Collect the distinct partition labels of ``df``. The result is bounded by the number of periods or buckets."""
    return {
        row.label
        for row in df.select(explode(array(*partition_exprs)).alias("label"))
        .distinct()
        .collect()
    }


def get_affected_partitions(
    txn: Transaction, table: str, df: DataFrame, *partition_exprs: Column
) -> set[str]:
    """Return the partition labels of ``df``, or an empty set if the target table has no rows yet."""
    return (
        collect_partition_labels(df, *partition_exprs) if txn.labels(table) else set()
    )


def get_candidate_buckets(
    txn: Transaction, table: str, df: DataFrame, key: str
) -> set[str]:
    """Return the partitions that may contain the IDs in ``df``: their buckets, plus any unpartitioned appends."""
    return get_affected_partitions(txn, table, df, id_bucket_partition(key)) | {
        UNPARTITIONED
    }
