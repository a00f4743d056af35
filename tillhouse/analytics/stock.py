"""Inventory level, aging and turnover analytics."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.measures import to_amount, safe_divide, sum_counts, sum_money
from tillhouse.functions.retail import on_hand
from tillhouse.functions.times import is_before, calendar_days, month_of, month_range
from tillhouse.operators.frames import (
    select_columns,
    aggregate_by,
    union_all,
    aggregate_with_subtotals,
)
from tillhouse.operators.quantiles import nearest_rank, order_statistics
from tillhouse.scratch import materialize

# Inclusive upper bound in days for each age bucket except the last, which is open-ended.
_AGE_BUCKETS = {"0-30": 30, "31-90": 90, "91-180": 180}
_OLDEST_BUCKET = "181+"


def stock_on_hand(units: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate units on hand and their cost by warehouse and product, by warehouse, and overall."""
    warehouse_id = col("product_distribution_center_id").alias("warehouse_id")
    stock = aggregate_by(
        units.filter(on_hand(as_of)),
        warehouse_id,
        "product_id",
        held=count("*"),
        cost=F.sum("cost"),
    )
    grains = {
        "product": ["warehouse_id", "product_id"],
        "warehouse": ["warehouse_id"],
        "total": [],
    }
    return aggregate_with_subtotals(
        stock, grains, units=sum_counts("held"), stock_cost=sum_money("cost")
    )


def inventory_aging(units: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate stock on hand by category and age bucket, measured in calendar days since receipt."""
    age = calendar_days("created_at", as_of)
    bucket = coalesce(
        *(when(age <= days, name) for name, days in _AGE_BUCKETS.items()),
        lit(_OLDEST_BUCKET),
    )
    return aggregate_by(
        units.filter(on_hand(as_of)),
        col("product_category").alias("category"),
        bucket.alias("age_bucket"),
        units=count("*"),
        stock_cost=sum_money("cost"),
        mean_age_days=avg(age),
    )


def inventory_turnover(units: DataFrame) -> DataFrame:
    """Compute monthly turnover per category: cost of goods sold divided by the mean of opening and closing stock cost.

    Months without stock movements are included. A unit whose receipt is recorded after its sale is treated as sold
    on receipt.
    """
    dated_units = select_columns(
        units.filter("created_at IS NOT NULL"),
        "cost",
        category="product_category",
        enters=month_of("created_at"),
        leaves=when(
            col("sold_at").isNotNull(), month_of(greatest("sold_at", "created_at"))
        ),
    )
    stock_intervals = aggregate_by(
        dated_units, "category", "enters", "leaves", cost=F.sum("cost")
    )
    movements = stock_intervals.selectExpr(
        "category",
        "stack(2, enters, cost, NULL, leaves, NULL, cost) AS (month_start, inflow, outflow)",
    )
    movements = materialize(movements.filter("month_start IS NOT NULL"))

    first_month, last_month = (
        movements.agg(agg_func("month_start")).scalar() for agg_func in (F.min, F.max)
    )
    categories = select_columns(
        movements.select("category").distinct(),
        "category",
        first=first_month,
        last=last_month,
    )
    calendar = select_columns(
        categories, "category", month_start=explode(month_range("first", "last"))
    )
    agg_exprs = {"received": sum_money("inflow"), "sold": sum_money("outflow")}
    monthly = aggregate_by(
        union_all([movements, calendar]), "category", "month_start", **agg_exprs
    )
    net_change = col("received") - col("sold")
    closing_cost = F.sum(net_change).over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return select_columns(
        monthly,
        "category",
        "month_start",
        opening_cost=to_amount(closing_cost - net_change),
        received_cost="received",
        sold_cost="sold",
        closing_cost=to_amount(closing_cost),
        turnover=safe_divide(col("sold") * 2, closing_cost * 2 - net_change),
    )


def selling_speed(units: DataFrame) -> DataFrame:
    """Compute mean calendar days from receipt to sale per product.

    Products in the lowest quartile are labeled 'fast', those in the highest 'slow', and the rest 'normal'.
    """
    sold_units = units.filter("product_id IS NOT NULL AND sold_at >= created_at")
    days_to_sell = calendar_days("created_at", "sold_at")
    products = materialize(
        aggregate_by(
            sold_units,
            "product_id",
            units_sold=count("*"),
            mean_days=safe_divide(F.sum(days_to_sell), count("*")),
        )
    )
    quartiles = order_statistics(
        products,
        [],
        "mean_days",
        lower=nearest_rank(Fraction(1, 4)),
        upper=nearest_rank(Fraction(3, 4)),
    )
    with_quartiles = products.withColumn(
        "quartiles", quartiles.select(struct("lower", "upper")).scalar()
    )
    speed = expr(
        "CASE WHEN mean_days <= quartiles.lower THEN 'fast' WHEN mean_days > quartiles.upper THEN 'slow' "
        "ELSE 'normal' END"
    )
    return select_columns(with_quartiles, *products.columns, speed=speed)


def dead_stock(units: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return products with units on hand for more than ``days`` days and no sales in that period."""
    cutoff = as_of - timedelta(days=days)
    is_on_hand = on_hand(as_of)
    products = aggregate_by(
        units.filter("product_id IS NOT NULL"),
        "product_id",
        units_on_hand=count_if(is_on_hand),
        old_units=count_if(is_on_hand & is_before("created_at", cutoff)),
        stock_cost=sum_money(when(is_on_hand, col("cost"))),
        oldest_received_at=F.min(when(is_on_hand, col("created_at"))),
        last_sold_at=F.max(when(is_before("sold_at", as_of), col("sold_at"))),
    )
    return products.filter(
        (col("old_units") > 0)
        & (isnull("last_sold_at") | is_before("last_sold_at", cutoff))
    )
