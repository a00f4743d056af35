"""Sales forecasts, demand forecasts and inventory reorder points.

Periods without sales count as zero. Since they do not affect sums, statistics are computed from observed periods only.
Products and categories are expanded to a dense calendar only when the output requires it.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import zero_if_null, safe_divide, sum_money
from tillhouse.functions.times import (
    is_before,
    calendar_months,
    day_of,
    month_of,
    month_range,
)
from tillhouse.operators.frames import select_columns, aggregate_by


def sales_trend(
    items: DataFrame, products: DataFrame, as_of: datetime, months: int
) -> DataFrame:
    """Forecast units and revenue per category for ``months`` months, starting with the month of ``as_of``.

    A least-squares trend is fitted to all completed months since the shop's first sale. Forecasts are floored at zero.
    """
    forecast_start = datetime(as_of.year, as_of.month, 1)
    sales = items.filter(retail.is_sale() & is_before("created_at", forecast_start))
    # Index months relative to the first forecast month, so history runs from -n to -1.
    sales = sales.withColumn(
        "x", -calendar_months(day_of("created_at"), forecast_start.date())
    )
    monthly = aggregate_by(
        sales, "product_id", "x", units=count("*"), revenue=sum_money("sale_price")
    )
    with_category = monthly.join(
        select_columns(products, "category", product_id="id"), "product_id", "left"
    )
    metrics = ("units", "revenue")
    category_sums = aggregate_by(
        with_category,
        "category",
        **{f"{y}_sum": F.sum(y).cast("double") for y in metrics},
        **{f"{y}_moment": F.sum(col("x") * col(y)).cast("double") for y in metrics},
    )
    category_sums = category_sums.withColumn(
        "history_months", sales.agg(-F.min("x")).scalar()
    )
    forecast_grid = category_sums.withColumn(
        "x", explode(sequence(lit(0), lit(months - 1)))
    )

    n = col("history_months").cast("double")
    x_mean = -(n + 1) / 2
    forecasts = {}
    for y in metrics:
        slope = zero_if_null(
            safe_divide(
                col(f"{y}_moment") - x_mean * col(f"{y}_sum"), n * (n * n - 1) / 12
            )
        )
        forecasts[f"forecast_{y}"] = greatest(
            col(f"{y}_sum") / n + slope * (col("x") - x_mean), lit(0.0)
        )
    month_start = add_months(lit(forecast_start.date()), col("x"))
    return select_columns(
        forecast_grid,
        "category",
        month_start=month_start,
        history_months="history_months",
        **forecasts,
    )


def trailing_demand(
    products: DataFrame, items: DataFrame, end_date: date, window_months: int
) -> DataFrame:
    """Return each product's monthly demand and trailing-average forecast, from its first month through ``end_date``."""
    ordered_items = items.filter(retail.not_cancelled()).dropna(
        subset=["product_id", "created_at"]
    )
    monthly = aggregate_by(
        ordered_items,
        "product_id",
        month_of("created_at").alias("month"),
        units=count("*"),
    )
    # Each product's map has at most one entry per month, which bounds its size.
    demand_by_month = map_from_entries(collect_list(struct("month", "units")))
    histories = aggregate_by(
        monthly, "product_id", first=F.min("month"), demand=demand_by_month
    )
    matched_histories = histories.join(
        select_columns(products, product_id="id"), "product_id", "left_semi"
    )
    product_months = matched_histories.withColumn(
        "month_start", explode(month_range("first", end_date))
    )
    units_by_lag = [
        zero_if_null(col("demand")[add_months("month_start", -lag)])
        for lag in range(window_months + 1)
    ]
    forecast = sum(units_by_lag[1:]) / window_months
    return select_columns(
        product_months,
        "product_id",
        "month_start",
        forecast_units=forecast,
        actual_units=units_by_lag[0],
    )


def reorder_points(
    products: DataFrame,
    items: DataFrame,
    units: DataFrame,
    as_of: datetime,
    history_days: int = 180,
    lead_days: int = 14,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute each product's reorder point as expected lead time demand plus safety stock.

    The default ``safety_factor`` gives a 95% cycle service level, assuming normally distributed demand.
    """
    in_window = is_before("created_at", as_of) & ~is_before(
        "created_at", as_of - timedelta(days=history_days)
    )
    ordered_items = items.filter(in_window & retail.not_cancelled())
    daily = aggregate_by(
        ordered_items,
        "product_id",
        day_of("created_at"),
        n=count("*").cast("decimal(14,0)"),
    )
    demand = aggregate_by(
        daily, "product_id", total=F.sum("n"), squares=expr("sum(n * n)")
    )
    stock = aggregate_by(
        units.filter(retail.on_hand(as_of)), "product_id", held=count("*")
    )

    mean = safe_divide(zero_if_null("total"), lit(history_days))
    variance_numerator = zero_if_null(expr(f"{history_days} * squares - total * total"))
    stddev = sqrt(
        safe_divide(variance_numerator, lit(history_days * (history_days - 1)))
    )
    reorder_point = lead_days * mean + safety_factor * stddev * math.sqrt(lead_days)
    return select_columns(
        select_columns(products, product_id="id")
        .join(demand, "product_id", "left")
        .join(stock, "product_id", "left"),
        "product_id",
        mean_daily=mean,
        stddev_daily=stddev,
        reorder_point=reorder_point,
        units_on_hand=zero_if_null("held"),
        needs_reorder=zero_if_null("held") < reorder_point,
    )
