"""Revenue, order and return analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    min_by,
    struct,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import (
    to_amount,
    zero_if_null,
    safe_divide,
    sum_counts,
    sum_money,
)
from tillhouse.functions.times import day_of, month_of, month_range, period_start
from tillhouse.operators.frames import (
    select_columns,
    aggregate_by,
    aggregate_with_subtotals,
)
from tillhouse.operators.ordering import with_rank
from tillhouse.scratch import materialize
from tillhouse.warehouse.silver import with_product, with_warehouse


def revenue_by_period(items: DataFrame) -> DataFrame:
    """Aggregate units and revenue by day, week, month, year and overall. Undated sales count only in the total."""
    sales = items.filter(retail.is_sale())
    daily = aggregate_by(
        sales,
        day_of("created_at").alias("date"),
        sold=count("*"),
        takings=F.sum("sale_price"),
    )
    periods = ("day", "week", "month", "year")
    totals = aggregate_with_subtotals(
        daily.withColumns({period: period_start("date", period) for period in periods}),
        {**{period: [period] for period in periods}, "total": []},
        units=sum_counts("sold"),
        revenue=sum_money("takings"),
    )
    report = totals.select(
        "grain", coalesce(*periods).alias("period_start"), "units", "revenue"
    )
    return report.filter("period_start IS NOT NULL OR grain = 'total'")


def revenue_growth(items: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth, filling missing months with zero revenue."""
    sales = items.filter(retail.is_sale() & col("created_at").isNotNull())
    monthly = aggregate_by(
        sales, month_of("created_at").alias("month"), takings=F.sum("sale_price")
    )
    # These unpartitioned windows hold only one row per month. Each month is exploded to fill the gap after it.
    fill_end = coalesce(
        add_months(lead("month").over(Window.orderBy("month")), -1), col("month")
    )
    calendar = monthly.withColumn("until", fill_end).withColumn(
        "month_start", explode(month_range("month", "until"))
    )
    gap_filled = select_columns(
        calendar,
        "month_start",
        revenue=to_amount(expr("IF(month = month_start, takings, 0)")),
    )

    previous_month, previous_year = (
        lag("revenue", offset).over(Window.orderBy("month_start")) for offset in (1, 12)
    )
    return select_columns(
        gap_filled,
        "*",
        previous_month_revenue=previous_month,
        previous_year_revenue=previous_year,
        month_growth=safe_divide(col("revenue") - previous_month, previous_month),
        year_growth=safe_divide(col("revenue") - previous_year, previous_year),
    )


def category_brand_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories and brands by revenue. Sales are pre-aggregated per product before the catalog join."""
    per_product = aggregate_by(
        items.filter(retail.is_sale()),
        "product_id",
        sold=count("*"),
        priced=count("sale_price"),
        takings=F.sum("sale_price"),
    )
    enriched = per_product.join(
        select_columns(products, "category", "brand", "cost", product_id="id"),
        "product_id",
        "left",
    )
    metrics = aggregate_by(
        enriched.unpivot(
            ["sold", "priced", "takings", "cost"],
            ["category", "brand"],
            "dimension",
            "label",
        ),
        "dimension",
        "label",
        units=F.sum("sold"),
        revenue=sum_money("takings"),
        margin=sum_money(expr("takings - priced * cost")),
    )
    metrics = materialize(metrics)
    total_revenue = (
        metrics.filter("dimension = 'category'").agg(F.sum("revenue")).scalar()
    )
    ranked = with_rank(metrics, ["dimension"], "revenue", "label", "rank")
    return select_columns(
        ranked,
        *metrics.columns,
        revenue_share=safe_divide("revenue", total_revenue),
        revenue_rank="rank",
    )


def order_summary(items: DataFrame) -> DataFrame:
    """Summarize orders with positive revenue: count, mean value, mean item count, and the largest and smallest."""
    sales = items.filter(retail.is_sale() & col("order_id").isNotNull())
    orders = aggregate_by(
        sales, "order_id", value=sum_money("sale_price"), size=count("*")
    ).filter("value > 0")
    return aggregate_by(
        orders,
        order_count=count("*"),
        mean_value=safe_divide(F.sum("value"), count("*")),
        mean_items=avg("size"),
        largest_order_id=min_by("order_id", struct(-col("value"), "order_id")),
        largest_value=F.max("value"),
        smallest_order_id=min_by("order_id", struct("value", "order_id")),
        smallest_value=F.min("value"),
    )


def rarely_sold(products: DataFrame, items: DataFrame, max_units: int) -> DataFrame:
    """Return products with lifetime sales of at most ``max_units`` units."""
    sales = aggregate_by(
        items.filter(retail.is_sale()),
        "product_id",
        sold=count("*"),
        latest=F.max("created_at"),
    )
    catalog = select_columns(products, "name", "category", product_id="id").join(
        sales, "product_id", "left"
    )
    return select_columns(
        catalog.filter(zero_if_null("sold") <= max_units),
        *("product_id", "name", "category"),
        units=zero_if_null("sold"),
        never_sold=isnull("sold"),
        last_sale_at="latest",
    )


def return_rates(items: DataFrame, products: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the return rate of non-cancelled items, overall and by product, category, customer and warehouse."""
    valid_items = items.filter(retail.not_cancelled())
    enriched = with_warehouse(
        with_product(valid_items, products, "category"), units, keys_from=valid_items
    )
    dimensions = {
        "product": "product_id",
        "category": "category",
        "customer": "user_id",
        "warehouse": "warehouse_id",
    }
    counts = aggregate_with_subtotals(
        enriched,
        {
            **{dimension: [column] for dimension, column in dimensions.items()},
            "overall": [],
        },
        item_count=count("id"),
        returned_items=count("returned_at"),
    )
    return select_columns(
        counts,
        dimension="grain",
        label=coalesce(*(col(column).cast("string") for column in dimensions.values())),
        item_count="item_count",
        returned_items="returned_items",
        return_rate=safe_divide("returned_items", "item_count"),
    )
