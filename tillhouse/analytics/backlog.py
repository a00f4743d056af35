"""Daily backlog of unfulfilled order items per warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import to_amount, sum_counts, sum_money
from tillhouse.functions.times import day_of
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.skew import join_groups
from tillhouse.scratch import materialize
from tillhouse.warehouse.silver import with_warehouse


def order_backlog(items_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Return waiting and in-transit item counts, open value and the longest wait per warehouse and day.

    The report runs through the latest order date. A non-cancelled item is open from its order date through the day
    before its delivery or return. Each item contributes three deltas (ordered, shipped, closed), so only the totals,
    whose size is bounded by the date range, are exploded into daily rows.
    """
    ordered_items_df = with_warehouse(
        items_df.filter(isnotnull("created_at") & retail.not_cancelled()), units_df
    )
    closed_at = least("delivered_at", "returned_at")
    milestones = {
        "opens": col("created_at"),
        "leaves": least("shipped_at", closed_at),
        "closes": closed_at,
    }
    dated_df = ordered_items_df.withColumns(
        {name: unix_date(day_of(ts)) for name, ts in milestones.items()}
    )
    cohorts_df = materialize(
        aggregate_by(
            dated_df,
            "warehouse_id",
            *milestones,
            items=count("*"),
            value=F.sum("sale_price"),
        )
    )
    cutoff_day = lit((cohorts_df.agg(F.max("opens")).first()[0] or 0) + 1)
    cohorts_df = cohorts_df.withColumns(
        {
            end_col: greatest("opens", least(end_col, cutoff_day))
            for end_col in ("leaves", "closes")
        }
    )
    return select_columns(
        join_groups(
            _daily_open_items(cohorts_df),
            _longest_waits(cohorts_df),
            ["warehouse_id", "day"],
            "left",
        ),
        "warehouse_id",
        backlog_date=date_from_unix_date("day"),
        waiting_items="waiting",
        in_transit_items="in_transit",
        open_value=to_amount("value"),
        oldest_wait_days="waited",
    )


def _daily_open_items(cohorts_df: DataFrame) -> DataFrame:
    stack_args = "opens, items, 0L, value, leaves, -items, items, NULL, closes, 0L, -items, -value"
    deltas_df = aggregate_by(
        cohorts_df.selectExpr(
            "warehouse_id",
            f"stack(3, {stack_args}) AS (day, waiting, in_transit, value)",
        ),
        "warehouse_id",
        "day",
        waiting=sum_counts("waiting"),
        in_transit=sum_counts("in_transit"),
        value=sum_money("value"),
    )
    window = Window.partitionBy("warehouse_id").orderBy("day")
    running_totals = {
        measure: F.sum(measure).over(window)
        for measure in ("waiting", "in_transit", "value")
    }
    backlog_df = deltas_df.withColumns(
        {**running_totals, "next_change": lead("day").over(window)}
    )
    return backlog_df.filter("waiting + in_transit > 0").withColumn(
        "day", _explode_days("day", "next_change")
    )


def _longest_waits(cohorts_df: DataFrame) -> DataFrame:
    """Return the age in days of the oldest waiting item per warehouse and day.

    An order date becomes the oldest once no earlier items are waiting, and remains so until none of its own are.
    """
    order_days_df = aggregate_by(
        cohorts_df, "warehouse_id", "opens", leaves=F.max("leaves")
    )
    preceding_window = (
        Window.partitionBy("warehouse_id")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = order_days_df.withColumn(
        "oldest_from", greatest("opens", F.max("leaves").over(preceding_window))
    )
    oldest_df = intervals_df.filter("oldest_from < leaves").withColumn(
        "day", _explode_days("oldest_from", "leaves")
    )
    return select_columns(
        oldest_df, "warehouse_id", "day", waited=col("day") - col("opens")
    )


def _explode_days(start_col: str, stop_col: str) -> Column:
    return explode(sequence(start_col, col(stop_col) - 1))
