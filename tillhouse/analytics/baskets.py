"""Market basket analysis. A basket is the set of distinct products among an order's non-cancelled items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, desc, expr, size

from tillhouse.functions.measures import safe_divide
from tillhouse.functions.retail import not_cancelled
from tillhouse.operators.frames import select_columns
from tillhouse.operators.itemsets import frequent_itemsets, frequent_pairs
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.scratch import materialize


def bought_together(items_df: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with support, confidence and lift."""
    basket_items_df = _distinct_basket_items(items_df)
    total_baskets = _basket_count(basket_items_df)
    return select_columns(
        frequent_pairs(basket_items_df, min_orders),
        product_a="a",
        product_b="b",
        pair_orders="baskets",
        orders_a="baskets_a",
        orders_b="baskets_b",
        support=safe_divide("baskets", total_baskets),
        confidence_ab=safe_divide("baskets", "baskets_a"),
        confidence_ba=safe_divide("baskets", "baskets_b"),
        lift=safe_divide(
            expr("double(baskets)") * total_baskets,
            expr("double(baskets_a) * baskets_b"),
        ),
    )


def cross_sell(items_df: DataFrame, min_orders: int, limit: int) -> DataFrame:
    """Return the top ``limit`` cross-sell candidates per product, ranked by lift, co-occurrence count, then ID."""
    directed_pairs_df = bought_together(items_df, min_orders).selectExpr(
        "pair_orders",
        "lift",
        "stack(2, product_a, product_b, confidence_ab, orders_b, product_b, product_a, confidence_ba, orders_a) "
        "AS (product_id, companion_id, confidence, companion_orders)",
    )
    # For a given product, lift is proportional to pair_orders / companion_orders.
    # Sorting on that ratio to 36 decimal places gives the exact order.
    scaled_expr = "CAST(pair_orders AS decimal(19,0)) * 1e18BD"
    ratio_parts = [
        f"({scaled_expr}) div companion_orders",
        f"(({scaled_expr}) % companion_orders * 1e18BD) div companion_orders",
    ]
    sort_order = [
        *(expr(part).desc() for part in ratio_parts),
        desc("pair_orders"),
        "companion_id",
    ]
    top_pairs_df = top_n_per_group(
        directed_pairs_df, ["product_id"], sort_order, limit, "companion_rank"
    )
    return top_pairs_df.select(
        "product_id",
        "companion_rank",
        "companion_id",
        "pair_orders",
        "confidence",
        "lift",
    )


def frequent_baskets(items_df: DataFrame, min_orders: int) -> DataFrame:
    """Return all itemsets of two or more products that appear in at least ``min_orders`` baskets."""
    basket_items_df = _distinct_basket_items(items_df)
    return select_columns(
        frequent_itemsets(basket_items_df, min_orders),
        product_ids=array_join(col("items").cast("array<string>"), ","),
        set_size=size("items"),
        order_count="baskets",
        support=safe_divide("baskets", _basket_count(basket_items_df)),
    )


def _distinct_basket_items(items_df: DataFrame) -> DataFrame:
    return materialize(
        select_columns(
            items_df.filter(not_cancelled()), basket="order_id", item="product_id"
        )
        .dropna()
        .distinct()
    )


def _basket_count(basket_items_df: DataFrame) -> Column:
    return basket_items_df.agg(count_distinct("basket")).scalar()
