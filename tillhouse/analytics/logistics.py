"""Warehouse performance and order fulfillment analytics."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import to_amount, zero_if_null, safe_divide
from tillhouse.functions.times import MICROS_PER_HOUR, elapsed_micros, month_of
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.quantiles import interpolated_quantiles
from tillhouse.operators.skew import join_groups
from tillhouse.scratch import materialize
from tillhouse.warehouse.silver import with_warehouse


class Stage(NamedTuple):
    """A fulfillment stage: its start and end timestamp columns and its target maximum duration in hours."""

    start: str
    end: str
    target_hours: int


STAGES = {
    "ship": Stage("created_at", "shipped_at", 48),
    "deliver": Stage("shipped_at", "delivered_at", 96),
    "return": Stage("delivered_at", "returned_at", 168),
    "fulfil": Stage("created_at", "delivered_at", 144),
}
# Stages that can be a bottleneck, in tie-break order. 'fulfil' is excluded because it spans two of them.
_SINGLE_STAGES = ["ship", "deliver", "return"]


def warehouse_performance(
    warehouses: DataFrame, units: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute units received, sold and on hand, sell-through, share of total stock, and revenue per warehouse."""
    warehouse_id = col("product_distribution_center_id").alias("warehouse_id")
    stock = aggregate_by(
        units, warehouse_id, received=count("*"), sold=count("sold_at")
    )
    warehouse_stock = select_columns(warehouses, "name", warehouse_id="id").join(
        stock, "warehouse_id", "left"
    )
    sales = aggregate_by(
        with_warehouse(items.filter(retail.is_sale()), units),
        "warehouse_id",
        takings=F.sum("sale_price"),
    )
    units_on_hand = zero_if_null(col("received") - col("sold"))
    return select_columns(
        warehouse_stock.join(sales, "warehouse_id", "left"),
        "warehouse_id",
        "name",
        units_received=zero_if_null("received"),
        units_sold=zero_if_null("sold"),
        units_on_hand=units_on_hand,
        sell_through=safe_divide("sold", "received"),
        stock_share=safe_divide(
            units_on_hand, warehouse_stock.agg(F.sum(units_on_hand)).scalar()
        ),
        revenue=to_amount("takings"),
    )


def warehouse_customers(
    items: DataFrame, units: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the customers served by each warehouse, by customer country."""
    valid_items = with_warehouse(items.filter(retail.not_cancelled()), units).dropna(
        subset=["warehouse_id", "user_id"]
    )
    per_customer = aggregate_by(
        valid_items, "warehouse_id", "user_id", items=count("*")
    )
    with_country = per_customer.join(
        select_columns(users, "country", user_id="id"), "user_id"
    )
    per_country = aggregate_by(
        with_country,
        "warehouse_id",
        "country",
        customers=count("*"),
        item_count=F.sum("items"),
    )
    # Each customer has one country, so summing a warehouse's few country rows gives its distinct customer count.
    total_customers = F.sum("customers").over(Window.partitionBy("warehouse_id"))
    return per_country.withColumn(
        "customer_share", safe_divide("customers", total_customers)
    )


def fulfillment_times(items: DataFrame, units: DataFrame) -> DataFrame:
    """Compute mean, exact median and p90 hours per warehouse and stage, and flag each warehouse's slowest stage."""
    duration_exprs = {
        name: elapsed_micros(stage.start, stage.end) for name, stage in STAGES.items()
    }
    per_item = materialize(
        select_columns(with_warehouse(items, units), "warehouse_id", **duration_exprs)
    )
    durations = per_item.unpivot(
        "warehouse_id", list(STAGES), "stage", "micros"
    ).filter("micros >= 0")

    group_keys = ["warehouse_id", "stage"]
    target_micros = coalesce(
        *(
            when(col("stage") == name, stage.target_hours * MICROS_PER_HOUR)
            for name, stage in STAGES.items()
        )
    )
    totals = aggregate_by(
        durations,
        *group_keys,
        item_count=count("*"),
        mean=avg("micros"),
        on_time=count_if(col("micros") <= target_micros),
    )
    quantiles = interpolated_quantiles(
        durations, group_keys, "micros", median=Fraction(1, 2), p90=Fraction(9, 10)
    )

    stage_order = array_position(lit(_SINGLE_STAGES), col("stage"))
    slowest_stage = max_by(
        "stage", when(stage_order > 0, struct("median", -stage_order))
    ).over(Window.partitionBy("warehouse_id"))
    return select_columns(
        join_groups(totals, quantiles, group_keys),
        *group_keys,
        "item_count",
        mean_hours=col("mean") / MICROS_PER_HOUR,
        median_hours=col("median") / MICROS_PER_HOUR,
        p90_hours=col("p90") / MICROS_PER_HOUR,
        within_target=safe_divide("on_time", "item_count"),
        bottleneck=slowest_stage.eqNullSafe(col("stage")),
    )


def completion_rates(orders: DataFrame) -> DataFrame:
    """Compute delivery success and completion rates per order month.

    Delivery success is the share of shipped orders that were delivered. Completion rate is the share of all orders
    that were delivered and not returned.
    """
    monthly = aggregate_by(
        orders,
        month_of("created_at").alias("month_start"),
        order_count=count("*"),
        shipped=count("shipped_at"),
        shipped_and_delivered=count_if(
            expr("shipped_at IS NOT NULL AND delivered_at IS NOT NULL")
        ),
        completed=count_if(expr("delivered_at IS NOT NULL AND returned_at IS NULL")),
    )
    return select_columns(
        monthly,
        "*",
        delivery_success=safe_divide("shipped_and_delivered", "shipped"),
        completion_rate=safe_divide("completed", "order_count"),
    )
