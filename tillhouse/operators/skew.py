"""Joins and group splitting for skewed data, where one key may account for a large share of all rows.

Sampling is used only to choose an execution strategy for each key. Every row is handled by one strategy, and all
strategies produce the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import unique_column_name
from tillhouse.scratch import materialize

SALT = "_salt"

_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_COUNT = 20
_MAX_SALTED_KEYS = 128
# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
# Expected sample count for a group at the size limit, high enough to reliably detect a group twice that size.
_SAMPLE_COUNT_AT_LIMIT = 200


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for stored data and is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is under ``spark.sql.autoBroadcastJoinThreshold``, and so fits any single task."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


@dataclass(frozen=True)
class Salting:
    """Salting for a skewed join. ``ways`` is the number of salts per join key: many for a hot key, otherwise one."""

    ways: Column
    needed: bool
    column: str = SALT

    @classmethod
    def of_hot_keys(cls, df: DataFrame, keys: Sequence[str]) -> Salting:
        """Build a salting for keys, including null, with more than half the rows of an average shuffle partition."""
        return cls.for_each(df, [keys])[0]

    @classmethod
    def for_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list[Salting]:
        """Compute ``of_hot_keys`` for each set of join keys in a single pass over ``df``."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hashes = [
            xxhash64(
                *(
                    col(key).try_cast(df.schema[key].dataType.simpleString())
                    for key in keys
                )
            )
            for keys in key_sets
        ]
        return [
            cls(
                when(
                    key_hash.isin(hot_hashes), _SALTS_PER_TASK * num_partitions
                ).otherwise(1),
                needed=bool(hot_hashes),
            )
            for key_hash, hot_hashes in zip(
                hashes, _find_hot_keys(df, hashes, 0.5 / num_partitions)
            )
        ]

    def spread(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``spread_by``, which keeps task retries deterministic."""
        return df.withColumn(
            self.column, pmod(xxhash64(spread_by), self.ways).cast("int")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every salt of its key."""
        return df.withColumn(self.column, explode(sequence(lit(0), self.ways - 1)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, without sending a hot key to a single task.

    A lookup table under the broadcast threshold is broadcast. Otherwise the hot keys of ``df`` are salted by
    ``spread_by``, a column that varies within a key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. ``keys_from`` is a cheaper DataFrame with the same keys to
    sample instead of ``df``, such as the first table in a chain of lookup joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return lookup_join_all(
        df, [(lookup_df, keys)], how, spread_by=spread_by, keys_from=keys_from
    )


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    how: str = "left",
    *,
    spread_by: Column | str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``lookup_join`` for each (table, join keys) pair in ``lookups``, detecting all hot keys from one sample."""
    probe = df if keys_from is None else keys_from
    large_lookup_keys = {
        index: keys
        for index, (lookup_df, keys) in enumerate(lookups)
        if not is_broadcastable(lookup_df)
    }
    needs_shuffle = large_lookup_keys and not is_broadcastable(probe)
    saltings = (
        dict(
            zip(
                large_lookup_keys,
                Salting.for_each(probe, list(large_lookup_keys.values())),
            )
        )
        if needs_shuffle
        else {}
    )
    for index, (lookup_df, keys) in enumerate(lookups):
        if index not in large_lookup_keys:
            df = df.join(broadcast(lookup_df), keys, how)
        elif not needs_shuffle:
            df = df.join(prefilter_by_keys(lookup_df, probe, keys), keys, how)
        elif not saltings[index].needed:
            df = df.join(lookup_df, keys, how)
        else:
            salt_col = unique_column_name(df, SALT)
            salting = replace(saltings[index], column=salt_col)
            df = (
                salting.spread(df, spread_by)
                .join(salting.repeat(lookup_df), [*keys, salt_col], how)
                .drop(salt_col)
            )
    return df


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join two DataFrames that may both have hot keys. ``spread_by`` names a unique column on each side."""
    for larger, smaller in ((left, right), (right, left)):
        if is_broadcastable(smaller):
            return larger.join(broadcast(smaller), list(keys))
    left_salting = Salting.of_hot_keys(left, keys)
    right_salting = replace(Salting.of_hot_keys(right, keys), column=f"{SALT}_right")
    left = right_salting.repeat(left_salting.spread(left, spread_by[0]))
    right = left_salting.repeat(right_salting.spread(right, spread_by[1]))
    return left.join(right, [*keys, left_salting.column, right_salting.column]).drop(
        left_salting.column, right_salting.column
    )


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``lookup_df`` to the keys in ``df`` if only ``df`` is broadcastable; otherwise return it unchanged.

    Spark cannot broadcast the left side of an outer or anti join, and would shuffle the whole table for a few rows.
    """
    if is_broadcastable(lookup_df) or not is_broadcastable(df):
        return lookup_df
    return lookup_df.join(broadcast(df.select(*keys)), list(keys), "left_semi")


def split_large_groups(
    df: DataFrame, group_cols: Sequence[str], limit: int, *, spread_by: Column | str
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of up to about ``limit`` rows and larger groups (None if there are none).

    Rows in large groups get an estimated ``group_size`` column. Null keys are grouped like any other value.
    """
    fraction = min(1.0, _SAMPLE_COUNT_AT_LIMIT / limit)
    sizes = (
        df.sample(fraction, seed=0)
        .groupBy(*group_cols)
        .agg((F.count("*") / fraction).alias("group_size"))
    )
    sizes = materialize(
        sizes.filter(col("group_size") > limit).select(
            group_key(group_cols).alias("_group"), "group_size"
        )
    )
    if sizes.isEmpty():
        return df, None
    if not group_cols:
        return df.limit(0), df.withColumn(
            "group_size", sizes.select("group_size").scalar()
        )
    with_sizes = lookup_join(
        df.withColumn("_group", group_key(group_cols)),
        sizes,
        "_group",
        spread_by=spread_by,
    ).drop("_group")
    is_large = col("group_size").isNotNull()
    return with_sizes.filter(~is_large).drop("group_size"), with_sizes.filter(is_large)


def group_key(group_cols: Sequence[str]) -> Column:
    """Combine ``group_cols`` into one null-safe join key. With no columns, all rows share a constant key."""
    return struct(*group_cols) if group_cols else struct(lit(0).alias("everything"))


def join_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames with few rows per group on ``group_cols``, using null-safe equality."""
    keyed = right.withColumn("_group", group_key(group_cols)).drop(*group_cols)
    return left.join(keyed, group_key(group_cols) == col("_group"), how).drop("_group")


def _find_hot_keys(
    df: DataFrame, columns: Sequence[Column], min_share: float
) -> list[list[int]]:
    """Return each column's most frequent values with at least ``min_share`` of a sample. AQE handles remaining skew."""
    values = df.select(
        *(column.alias(f"value_{index}") for index, column in enumerate(columns))
    )
    sample_bytes = _SAMPLE_BYTES * len(columns)
    fraction = min(
        1.0,
        max(_MIN_SAMPLE_FRACTION, sample_bytes / max(estimate_size_bytes(values), 1)),
    )
    sample = values.sample(fraction, seed=0).select(posexplode(array(*values.columns)))
    counts = sample.select(struct("pos", "col").alias("value")).rollup("value").count()
    top_counts = dict(
        counts.orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS * len(columns) + 1)
        .collect()
    )
    min_count = max(
        top_counts.pop(None, 0) / len(columns) * min_share, _MIN_SAMPLE_COUNT
    )
    frequent = [value for value, count in top_counts.items() if count >= min_count]
    return [
        [value for column, value in frequent if column == index]
        for index in range(len(columns))
    ]
