"""Exact quantiles of a few very large groups, without sorting them."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.skew import group_key, is_broadcastable, lookup_join
from tillhouse.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 4096


def order_statistics(
    df: DataFrame, group_cols: Sequence[str], value: str, **positions: Column
) -> DataFrame:
    """Return each group's non-null count ``n`` and its values at ``positions`` (0-based expressions over ``n``).

    Spark's ``percentile`` holds all distinct values of a group in one task. Here, a first pass builds a histogram with
    narrow logarithmic buckets, and a second examines only the buckets containing a requested position. ``df`` is read
    twice, so it should be stored or materialized. ``value`` must be a finite number.
    """
    values = select_columns(df, *group_cols, value=value).filter("value IS NOT NULL")
    weighted_values = (
        values.withColumn("weight", lit(1))
        if is_broadcastable(df)
        else _compress_buckets(values, group_cols, positions)
    )
    aggregates = {
        name: F.max(when(_covers_position(position), col("value")))
        for name, position in positions.items()
    }
    return aggregate_by(
        _with_running_weight(weighted_values, group_cols),
        *group_cols,
        "n",
        **aggregates,
    )


def nearest_rank(probability: Fraction) -> Column:
    """Return the 0-based position of the nearest-rank quantile, ``ceil(n * probability) - 1``."""
    return expr(
        f"(n * {probability.numerator} + {probability.denominator - 1}) div {probability.denominator} - 1"
    )


def interpolated_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, **probabilities: Fraction
) -> DataFrame:
    """Compute quantiles per group, interpolating linearly at position ``probability * (n - 1)``."""
    positions, quantiles = {}, {}
    for name, probability in probabilities.items():
        scaled = f"(n - 1) * {probability.numerator}"
        positions[f"{name}_low"] = expr(f"{scaled} div {probability.denominator}")
        positions[f"{name}_high"] = expr(
            f"({scaled} + {probability.denominator - 1}) div {probability.denominator}"
        )
        fractional_part = (
            f"double({scaled} % {probability.denominator}) / {probability.denominator}"
        )
        quantiles[name] = expr(
            f"{name}_low + ({name}_high - {name}_low) * {fractional_part}"
        )
    return select_columns(
        order_statistics(df, group_cols, value, **positions), *group_cols, **quantiles
    )


def _compress_buckets(
    values: DataFrame, group_cols: Sequence[str], positions: dict[str, Column]
) -> DataFrame:
    """Return weighted values, keeping buckets that cover ``positions`` exact and reducing others to their minimum."""
    bucket = signum("value") * floor(
        log1p(F.abs(col("value").cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = values.withColumn("bucket", bucket.cast("int"))
    histogram = aggregate_by(
        bucketed, *group_cols, "bucket", value=F.min("value"), weight=count("*")
    )
    covers_any_position = array_contains(
        array(*map(_covers_position, positions.values())), True
    )
    histogram = materialize(
        _with_running_weight(histogram, group_cols).withColumn(
            "wanted", covers_any_position
        )
    )

    key = group_key([*group_cols, "bucket"])
    exact_values = lookup_join(
        bucketed.withColumn("key", key),
        select_columns(histogram.filter("wanted"), key=key),
        "key",
        "left_semi",
        spread_by="value",
    )
    collapsed_buckets = histogram.filter("NOT wanted").select(
        *group_cols, "value", "weight"
    )
    return union_all(
        [
            aggregate_by(exact_values, *group_cols, "value", weight=count("*")),
            collapsed_buckets,
        ]
    )


def _with_running_weight(
    weighted_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return weighted_values.withColumns(
        {
            "through": F.sum("weight").over(running_window),
            "n": F.sum("weight").over(full_window),
        }
    )


def _covers_position(position: Column) -> Column:
    return position.between(col("through") - col("weight"), col("through") - 1)
