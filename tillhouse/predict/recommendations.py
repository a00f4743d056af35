"""Personalized product recommendations based on each buyer's category affinity.

The model assumes a buyer picks a category from their own category distribution, then a product by its popularity in
that category. These distributions have a Dirichlet prior centered on the global distribution. The prior strength is
estimated from how often two products purchased by the same buyer share a category. A product's score is::

    product buyer count * (buyer's products in the category / category purchases + prior strength / total purchases)

Within a category this ranks products by popularity, so a buyer's exact top N can be found among the most popular
products in their own categories and overall. This avoids scoring every buyer against the full catalog.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from tillhouse.functions.retail import not_cancelled
from tillhouse.functions.times import is_before
from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.ordering import OrderedGroups, top_n_per_group
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.silver import with_product

_GLOBAL_GROUP = "shop"
_PRIOR_STRENGTH_RANGE = (0.1, 1000.0)
_POSITIONS_PER_BLOCK = 1000


def recommend(
    items: DataFrame, products: DataFrame, as_of: datetime, limit: int
) -> DataFrame:
    """Return each buyer's top ``limit`` products among those that only other buyers purchased before ``as_of``."""
    purchases = items.filter(
        col("user_id").isNotNull() & is_before("created_at", as_of) & not_cancelled()
    )
    categorized = with_product(purchases, products, "category", how="inner")
    history = materialize(
        categorized.select("user_id", "product_id", "category").distinct()
    )

    # Count each purchase in two ranking groups (the "shelf" column): its category and the global group.
    category_group = concat_ws(":", lit("category"), "category")
    group_purchases = history.withColumn(
        "shelf", explode(array(category_group, lit(_GLOBAL_GROUP)))
    )
    user_counts, popularity = run_in_parallel(
        items.sparkSession,
        [
            lambda: materialize(
                aggregate_by(group_purchases, "user_id", "shelf", owned=F.count("*"))
            ),
            lambda: materialize(
                aggregate_by(
                    group_purchases, "shelf", "product_id", buyers=F.count("*")
                )
            ),
        ],
    )
    groups = OrderedGroups.of(popularity, ["shelf"], [desc("buyers"), "product_id"])
    ranked_products = groups.with_aggregates(purchases=F.sum("buyers")).rows

    positions = _explode_positions(user_counts, col("owned") + limit)
    candidates = lookup_join(
        positions, ranked_products, ["shelf", "position"], "inner", spread_by="user_id"
    )
    affinity = when(col("shelf") == _GLOBAL_GROUP, 0.0).otherwise(
        col("owned") / col("purchases")
    )
    score = col("buyers") * (affinity + _prior_weight(user_counts))
    unpurchased = candidates.join(history, ["user_id", "product_id"], "left_anti")
    scored = aggregate_by(unpurchased, "user_id", "product_id", score=F.max(score))
    top_products = top_n_per_group(
        scored, ["user_id"], [desc("score"), "product_id"], limit, "recommendation_rank"
    )
    return top_products.select("user_id", "recommendation_rank", "product_id", "score")


def _explode_positions(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row for every ``position`` below ``count``, in blocks to distribute large counts across tasks."""
    blocks = df.withColumn(
        "start", explode(sequence(lit(0), count - 1, lit(_POSITIONS_PER_BLOCK)))
    )
    end = least(col("start") + _POSITIONS_PER_BLOCK, count) - 1
    return blocks.repartition("user_id", "start").withColumn(
        "position", explode(sequence("start", end))
    )


def _prior_weight(user_counts: DataFrame) -> float:
    """Estimate the prior strength by the method of moments and divide it by the total purchase count."""
    category_counts = user_counts.filter(col("shelf") != _GLOBAL_GROUP).withColumn(
        "n", col("owned").cast("double")
    )
    pair_counts = aggregate_by(
        category_counts, "user_id", alike=expr("sum(n * (n - 1))"), n=F.sum("n")
    ).filter("n > 1")
    global_stats = aggregate_by(
        aggregate_by(category_counts, "shelf", n=F.sum("n")),
        total=F.sum("n"),
        chance=expr("sum(n * n) / pow(sum(n), 2)"),
    )
    total, expected, observed = global_stats.select(
        "*", pair_counts.agg(expr("avg(alike / (n * (n - 1)))")).scalar()
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    strength = (
        (1 - observed) / (observed - expected)
        if observed and observed > expected
        else max_strength
    )
    return min(max(strength, min_strength), max_strength) / (total or 1)
