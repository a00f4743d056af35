"""Unsupervised fraud detection. Both methods identify anomalous orders, which are not necessarily fraudulent."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    try_element_at,
    when,
)

from tillhouse.functions.measures import (
    to_amount,
    damped,
    zero_if_null,
    safe_divide,
    sum_money,
)
from tillhouse.functions.text import match_key
from tillhouse.functions.times import calendar_days, day_of
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.ordering import OrderedGroups
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop

# Non-negative risk signals; higher values indicate higher risk.
SIGNALS = (
    "order_value",
    "value_over_usual",
    "returned_percent",
    "account_newness",
    "accounts_on_email",
    "orders_that_day",
    "addresses_that_day",
    "no_browsing",
)
_LEVELS_PER_LOG_UNIT = 8


def find_order_value_outliers(
    orders: DataFrame, items: DataFrame, min_orders: int, mad_threshold: int
) -> DataFrame:
    """Return orders more than ``mad_threshold`` median absolute deviations (MAD) from their customer's median value.

    Medians are exact and use decimal arithmetic, even for customers with too many orders to sort in a single task.
    """
    order_totals = aggregate_by(items, "order_id", order_value=sum_money("sale_price"))
    customer_orders = (
        orders.filter("user_id IS NOT NULL")
        .select("order_id", "user_id")
        .join(order_totals, "order_id")
    )
    with_median = _with_median(
        materialize(customer_orders), "order_value", "median"
    ).filter(col("orders") >= min_orders)
    with_deviation = select_columns(
        with_median,
        *customer_orders.columns,
        "median",
        distance=F.abs(col("order_value") - col("median")),
    )
    with_mad = _with_median(materialize(with_deviation), "distance", "usual")
    return select_columns(
        with_mad.filter(f"usual > 0 AND distance > {mad_threshold} * usual"),
        *customer_orders.columns,
        median_value=col("median").cast("double"),
        median_deviation=col("usual").cast("double"),
        score=safe_divide(col("order_value") - col("median"), "usual"),
    )


def score_order_risk(shop: Shop) -> DataFrame:
    """Return each order's signals, its ``risk_score`` from 0 to 1 and the top contributor as ``main_signal``.

    Uses each signal's empirical distribution, as in ECOD (Li et al., 2022): a value's surprisal is the negative log of
    its upper-tail probability across orders. Fisher's method converts the sum of surprisals into the score.
    """
    orders = materialize(order_signals(shop))
    surprisal_maps = _fit_surprisal_maps(orders)
    surprisals = {
        f"_{name}": try_element_at(surprisal_maps[name], _signal_level(name))
        for name in SIGNALS
    }
    scored = orders.withColumns(surprisals).withColumn(
        "total", expr(" + ".join(surprisals))
    )
    series_sql = " + ".join(
        f"pow(total, {power}) / {math.factorial(power)}"
        for power in range(len(SIGNALS))
    )
    top_signal = expr(
        f"""greatest({", ".join(f"struct(_{name} AS size, '{name}' AS name)" for name in SIGNALS)})"""
    )
    return select_columns(
        scored,
        *orders.columns,
        risk_score=expr(f"greatest(1 - exp(-total) * ({series_sql}), 0)"),
        main_signal=when(col("total") > 0, top_signal["name"]),
    )


def order_signals(shop: Shop) -> DataFrame:
    """Compute each order's risk signals from its value and the customer's returns, account and same-day browsing."""
    order_totals = aggregate_by(
        shop.items,
        "order_id",
        value=F.sum("sale_price"),
        items=F.count("*"),
        returns=F.count("returned_at"),
    )
    orders = select_columns(
        shop.orders, "order_id", "user_id", day=day_of("created_at")
    ).join(order_totals, "order_id", "left")
    orders = materialize(orders.withColumn("value", to_amount("value")))

    customer_totals = aggregate_by(
        orders,
        "user_id",
        all_orders=F.count("*"),
        all_value=F.sum("value"),
        all_items=F.sum("items"),
        all_returns=F.sum("returns"),
    )
    users = select_columns(
        shop.users, user_id="id", signed_up_at="created_at", email=match_key("email")
    )
    shared_emails = aggregate_by(
        users.filter("email IS NOT NULL"), "email", accounts=F.count("*")
    ).filter("accounts > 1")
    customers = customer_totals.join(
        lookup_join(users, shared_emails, "email", spread_by="user_id"),
        "user_id",
        "left",
    )
    daily_ip_counts = aggregate_by(
        shop.events.filter("user_id IS NOT NULL"),
        "user_id",
        day_of("created_at").alias("day"),
        addresses=count_distinct("ip_address"),
    )
    daily_activity = aggregate_by(orders, "user_id", "day", same_day=F.count("*")).join(
        daily_ip_counts, ["user_id", "day"], "left"
    )
    enriched = lookup_join(orders, customers, "user_id", spread_by="order_id")
    enriched = lookup_join(
        enriched,
        daily_activity,
        ["user_id", "day"],
        spread_by="order_id",
        keys_from=orders,
    )

    other_orders_mean = safe_divide(
        col("all_value") - col("value"), col("all_orders") - 1
    )
    account_age_days = greatest(calendar_days("signed_up_at", "day"), lit(0))
    return select_columns(
        enriched,
        "order_id",
        "user_id",
        order_value="value",
        value_over_usual=greatest(safe_divide("value", other_orders_mean), lit(1.0)),
        # Smooth with a pseudocount of two non-returned items so that a single return does not inflate the rate.
        returned_percent=zero_if_null(
            100 * safe_divide("all_returns", col("all_items") + 2)
        ),
        account_newness=floor(30 / (account_age_days + 1)),
        accounts_on_email=greatest("accounts", lit(1)),
        orders_that_day=greatest("same_day", lit(1)),
        addresses_that_day=greatest("addresses", lit(1)),
        no_browsing=isnull("addresses").cast("int"),
    )


def _with_median(orders: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the per-customer order count as ``orders`` and the per-customer median of ``value_col`` as ``output_col``."""
    customer_groups = OrderedGroups.of(
        orders, ["user_id"], [value_col, "order_id"]
    ).with_aggregates(orders=F.count("*"))
    median = expr(f"avg(IF(abs(2 * position + 1 - orders) <= 1, {value_col}, NULL))")
    return customer_groups.with_aggregates(**{output_col: median}).rows


def _signal_level(signal: str) -> Column:
    return floor(damped(signal) * _LEVELS_PER_LOG_UNIT).cast("int")


def _fit_surprisal_maps(orders: DataFrame) -> dict[str, Column]:
    """Build a level-to-surprisal map per signal. Levels are log-scale bins, so each map has a few hundred at most."""
    levels = select_columns(
        orders, **{name: _signal_level(name) for name in SIGNALS}
    ).unpivot([], None, "signal", "level")
    tail_counts: dict[str, dict[int, int]] = defaultdict(dict)
    totals: dict[str, int] = defaultdict(int)
    for signal, level, count in sorted(
        levels.groupBy("signal", "level").count().collect(), reverse=True
    ):
        totals[signal] += count
        tail_counts[signal][level] = totals[signal]
    map_entries = {
        name: ", ".join(
            f"{level}, {math.log(totals[name] / count)}D"
            for level, count in tail_counts[name].items()
        )
        for name in SIGNALS
    }
    return {
        name: expr(f"CAST(map({entries_sql}) AS map<int, double>)")
        for name, entries_sql in map_entries.items()
    }
