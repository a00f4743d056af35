"""Customer demographics, acquisition and retention analytics.

Window functions here run over pre-aggregated calendar periods, so their size is bounded by the number of periods.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    max_by,
    when,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import safe_divide, sum_money
from tillhouse.functions.text import match_key
from tillhouse.functions.times import (
    is_before,
    calendar_days,
    calendar_months,
    day_of,
    month_of,
    explode_periods,
)
from tillhouse.operators.frames import (
    select_columns,
    aggregate_by,
    aggregate_with_subtotals,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.ordering import top_n, top_n_per_group, with_rank
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize
from tillhouse.warehouse.silver import margin, with_product


def signup_trend(users: DataFrame) -> DataFrame:
    """Count signups per day, week and month, with the running total and period-over-period change."""
    daily = aggregate_by(
        users.filter("created_at IS NOT NULL"),
        day_of("created_at").alias("day"),
        signups=count("*"),
    )
    periods = daily.select("signups", explode_periods("day", "day", "week", "month"))
    periods = aggregate_by(periods, "grain", "period_start", new_users=F.sum("signups"))

    window = Window.partitionBy("grain").orderBy("period_start")
    previous_start = expr(
        "CASE grain WHEN 'day' THEN period_start - 1 WHEN 'week' THEN period_start - 7 "
        "ELSE add_months(period_start, -1) END"
    )
    is_consecutive = lag("period_start").over(window) == previous_start
    previous_count = when(is_consecutive, lag("new_users").over(window)).when(
        ~is_consecutive, 0
    )
    return select_columns(
        periods,
        "*",
        running_total=F.sum("new_users").over(window),
        user_change=col("new_users") - previous_count,
    )


def signup_by_source(users: DataFrame) -> DataFrame:
    """Count customers per traffic source, with share and rank. Ties share a rank."""
    sources = aggregate_by(users, "traffic_source", user_count=count("*"))
    ranked = with_rank(sources, [], "user_count", "traffic_source", "source_rank")
    share = safe_divide("user_count", users.agg(count("*")).scalar())
    return select_columns(
        ranked,
        "traffic_source",
        "user_count",
        user_share=share,
        source_rank="source_rank",
    )


def signup_by_geography(users: DataFrame) -> DataFrame:
    """Compute customer count and share by city, state, country and overall."""
    grains = {
        "city": ["country", "state", "city"],
        "state": ["country", "state"],
        "country": ["country"],
        "total": [],
    }
    geo_counts = aggregate_with_subtotals(users, grains, user_count=count("id"))
    return geo_counts.withColumn(
        "user_share", safe_divide("user_count", users.agg(count("*")).scalar())
    )


def demographics(users: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and revenue by ten-year age band, gender, both and overall.

    Ages outside 0-120 get a null band.
    """
    user_spend = aggregate_by(
        items.filter(retail.is_sale()), "user_id", spend=sum_money("sale_price")
    )
    age_band = expr("CASE WHEN age BETWEEN 0 AND 120 THEN int(age div 10 * 10) END")
    return aggregate_with_subtotals(
        select_columns(users, "gender", user_id="id", age_band=age_band).join(
            user_spend, "user_id", "left"
        ),
        {
            "both": ["age_band", "gender"],
            "age": ["age_band"],
            "gender": ["gender"],
            "total": [],
        },
        user_count=count("user_id"),
        buyers=count("spend"),
        revenue=sum_money("spend"),
    )


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Return customers with two or more orders, and the calendar days between their first and second order."""
    valid_orders = _filter_valid_orders(orders)
    first_two_orders = top_n_per_group(
        valid_orders, ["user_id"], ["created_at", "order_id"], 2, "nth"
    )
    order_times = aggregate_by(
        first_two_orders,
        "user_id",
        first_order_at=F.min("created_at"),
        second_order_at=F.max("created_at"),
        second_order_id=max_by("order_id", "nth"),
    )
    repeat_customers = aggregate_by(
        valid_orders, "user_id", order_count=count("*")
    ).filter("order_count > 1")
    days = calendar_days("first_order_at", "second_order_at")
    return repeat_customers.join(order_times, "user_id").withColumn(
        "days_to_second", days
    )


def inactive_customers(orders: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return past buyers whose last order before ``as_of`` is more than ``days`` days old."""
    valid_orders = _filter_valid_orders(orders).filter(is_before("created_at", as_of))
    buyers = aggregate_by(
        valid_orders,
        "user_id",
        order_count=count("*"),
        last_order_at=F.max("created_at"),
    )
    inactive = buyers.filter(is_before("last_order_at", as_of - timedelta(days=days)))
    return inactive.withColumn("days_inactive", calendar_days("last_order_at", as_of))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly retention rates for buyer cohorts defined by first-order month."""
    activity = select_columns(
        _months_with_orders(orders),
        cohort_month=array_min("months"),
        month=explode("months"),
    )
    months_since = calendar_months("cohort_month", "month").alias("months_since")
    cohort_counts = aggregate_by(
        activity, "cohort_month", months_since, active=count("*")
    )
    size = F.max("active").over(Window.partitionBy("cohort_month"))
    return select_columns(
        cohort_counts,
        "cohort_month",
        "months_since",
        cohort_size=size,
        active_users="active",
        retention=safe_divide("active", size),
    )


def churn_rate(orders: DataFrame) -> DataFrame:
    """Compute the share of each month's buyers who do not order in the following month.

    The latest month is excluded because its churn is not yet known.
    """
    activity = select_columns(
        _months_with_orders(orders), "months", month_start=explode("months")
    )
    is_retained = array_contains("months", add_months("month_start", 1))
    monthly = aggregate_by(
        activity, "month_start", buyers=count("*"), churned=count_if(~is_retained)
    )
    prior_months = monthly.withColumn(
        "latest", F.max("month_start").over(Window.partitionBy())
    ).filter("month_start < latest")
    return select_columns(
        prior_months,
        "month_start",
        "buyers",
        "churned",
        churn_rate=safe_divide("churned", "buyers"),
    )


def customer_value(items: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` customers by lifetime revenue.

    Only those customers are broadcast and enriched with margin and order count.
    """
    sales = items.filter(retail.is_sale())
    customers = aggregate_by(
        sales.filter("user_id IS NOT NULL"), "user_id", revenue=sum_money("sale_price")
    )
    top_customers = top_n(customers, [desc("revenue"), "user_id"], limit, "value_rank")
    top_customer_sales = with_product(
        sales.join(broadcast(top_customers), "user_id"), products, "cost"
    )
    metrics = aggregate_by(
        top_customer_sales,
        *("user_id", "value_rank", "revenue"),
        margin=sum_money(margin()),
        order_count=count_distinct("order_id"),
    )
    return metrics.withColumn(
        "revenue_share", safe_divide("revenue", sales.agg(F.sum("sale_price")).scalar())
    )


def linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts linked, directly or transitively, by a shared email or street address and postal code.

    Each account is linked only to the lowest account ID with the same match key, so the edge count grows linearly
    rather than quadratically with the number of accounts sharing a key.
    """
    email, street, postal_code = (
        match_key(column) for column in ("email", "street_address", "postal_code")
    )
    normalized = select_columns(
        users, "id", email=email, street=street, postal_code=postal_code
    )
    match_keys = normalized.selectExpr(
        "id", "stack(2, email, '', street, postal_code) AS (text, area)"
    ).dropna()
    shared_keys = aggregate_by(
        match_keys, "text", "area", lowest=F.min("id"), holders=count("*")
    ).filter("holders > 1")
    edges = lookup_join(
        match_keys, materialize(shared_keys), ["text", "area"], "inner", spread_by="id"
    ).select("id", "lowest")

    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = aggregate_by(components, "group_id", group_size=count("*") + 1)
    linked = lookup_join(
        components, group_sizes, "group_id", spread_by="user_id"
    ).unionByName(select_columns(group_sizes, "*", user_id="group_id"))
    return select_columns(
        select_columns(users, user_id="id").join(linked, "user_id", "left"),
        "user_id",
        group_id=coalesce("group_id", "user_id"),
        group_size=coalesce("group_size", lit(1)),
    )


def _filter_valid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(
        expr("user_id IS NOT NULL AND created_at IS NOT NULL") & retail.not_cancelled()
    )


def _months_with_orders(orders: DataFrame) -> DataFrame:
    """Collect each buyer's distinct order months. Array size is bounded by the number of months, not orders."""
    return aggregate_by(
        _filter_valid_orders(orders),
        "user_id",
        months=collect_set(month_of("created_at")),
    )
