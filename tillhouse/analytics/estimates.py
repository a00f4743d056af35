"""Approximate aggregations computed in a single pass with fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
)

from tillhouse.functions import retail
from tillhouse.functions.times import MICROS_PER_HOUR, day_of, elapsed_micros, month_of
from tillhouse.operators.frames import (
    select_columns,
    aggregate_by,
    aggregate_with_subtotals,
)
from tillhouse.operators.skew import lookup_join

_DISTINCT_COUNT_COLUMNS = {
    "visits": "session_id",
    "visitors": "user_id",
    "addresses": "ip_address",
}
# 2^14 registers give a standard error of 0.8% in about 8 KB.
_HLL_PRECISION_BITS = 14

_DELIVERY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of percentile_approx is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build daily event counts and HyperLogLog sketches of visits, visitors and IP addresses."""
    # Hash values first so that the sketch counts empty strings, which it would otherwise skip.
    sketches = {
        name: hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_PRECISION_BITS
        )
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    dated_events = events.filter("created_at IS NOT NULL")
    return aggregate_by(
        dated_events,
        day_of("created_at").alias("day"),
        event_count=count("*"),
        **sketches,
    )


def estimate_audience(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct visits, visitors and IP addresses per day, per month and overall."""
    totals = aggregate_with_subtotals(
        daily_sketches.withColumn("month", month_of("day")),
        {"day": ["day"], "month": ["month"], "total": []},
        event_count=F.sum("event_count"),
        **{
            name: hll_sketch_estimate(hll_union_agg(name))
            for name in _DISTINCT_COUNT_COLUMNS
        },
    )
    period_start = coalesce("day", "month").alias("period_start")
    return totals.filter("event_count > 0").select(
        "grain", period_start, "event_count", *_DISTINCT_COUNT_COLUMNS
    )


def delivery_quantiles(items: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery hours per customer country."""
    delivered = items.filter("delivered_at >= created_at")
    with_country = lookup_join(
        delivered,
        select_columns(users, "country", user_id="id"),
        "user_id",
        spread_by="id",
    )
    hours = elapsed_micros("created_at", "delivered_at") / MICROS_PER_HOUR
    estimates = percentile_approx(
        hours, list(_DELIVERY_QUANTILES.values()), _RANK_ACCURACY
    )
    per_country = aggregate_by(
        with_country, "country", item_count=count("*"), hours=estimates
    )
    quantiles = {
        name: col("hours")[index] for index, name in enumerate(_DELIVERY_QUANTILES)
    }
    return select_columns(per_country, "country", "item_count", **quantiles)


def popular_pages(events: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: every page with at least ``share`` of all views, and none with less than ``share / 2``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. The sketch is sized to keep
    that error below ``share / 4``, so the threshold can be set at ``0.75 * share``.
    """
    views = select_columns(events.filter("uri IS NOT NULL"), page=retail.page())
    top_k = expr(f"approx_top_k(page, {math.ceil(2 / share)}, {math.ceil(20 / share)})")
    pages = aggregate_by(views, leaders=top_k, total_events=count("*")).select(
        inline("leaders"), "total_events"
    )
    heavy_hitters = pages.filter(col("count") >= 0.75 * share * col("total_events"))
    return heavy_hitters.toDF("page", "estimated_events", "total_events")
