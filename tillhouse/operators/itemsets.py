"""Exact frequent pair and itemset mining for baskets of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.skew import lookup_join, split_large_groups
from tillhouse.scratch import materialize

LARGE_BASKET_SETTING = "spark.tillhouse.largeBasketItems"
_LARGE_BASKET_ITEMS = 128


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return item pairs ``a`` < ``b`` found in at least ``min_support`` baskets, with pair and item support counts.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows and should be materialized.
    """
    items = materialize(_filter_by_support(basket_items, ["item"], min_support))
    pruned = lookup_join(
        basket_items, items.select("item"), "item", "left_semi", spread_by="basket"
    )
    pairs = materialize(
        _filter_by_support(
            _generate_candidate_pairs(pruned, [], min_support), ["a", "b"], min_support
        )
    )
    with_a = lookup_join(
        pairs,
        select_columns(items, a="item", baskets_a="baskets"),
        "a",
        "inner",
        spread_by="b",
    )
    return lookup_join(
        with_a,
        select_columns(items, b="item", baskets_b="baskets"),
        "b",
        "inner",
        spread_by="a",
        keys_from=pairs,
    )


def frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more items found in at least ``min_support`` baskets, as sorted ``items`` arrays.

    Itemsets grow one item at a time, as in Eclat (Zaki, 2000): two frequent itemsets that differ only in their last
    item and co-occur in enough baskets form a frequent itemset one item longer. Only occurrences of frequent itemsets
    reach the next iteration, so a basket's subsets are never enumerated.
    """
    items = materialize(
        _filter_by_support(basket_items, ["item"], min_support).select("item")
    )
    occurrences = lookup_join(
        basket_items, items, "item", "left_semi", spread_by="basket"
    )
    occurrences = occurrences.withColumn("stem", F.slice(array("item"), 1, 0))
    key = ["stem", "a", "b"]
    results = []
    while True:
        candidates = _generate_candidate_pairs(occurrences, ["stem"], min_support)
        itemsets = materialize(_filter_by_support(candidates, key, min_support))
        results.append(
            select_columns(
                itemsets, items=concat("stem", array("a", "b")), baskets="baskets"
            )
        )
        if _filter_by_support(itemsets, ["stem", "a"], 2).isEmpty():
            return union_all(results)
        pruned = lookup_join(
            candidates, itemsets.select(*key), key, "left_semi", spread_by="basket"
        )
        occurrences = materialize(
            select_columns(
                pruned, "basket", stem=array_append("stem", col("a")), item="b"
            )
        )


def _filter_by_support(
    df: DataFrame, key: Sequence[str], min_support: int
) -> DataFrame:
    return aggregate_by(df, *key, baskets=count("*")).filter(
        col("baskets") >= min_support
    )


def _generate_candidate_pairs(
    basket_items: DataFrame, group_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return every (``basket``, ``a``, ``b``) co-occurrence of each potentially frequent pair, per group.

    Only baskets of bounded size are expanded into pairs directly, which keeps that work linear in the input. Large
    baskets go through a prefix filter (Chaudhuri et al., 2006): a pair found in ``min_support`` baskets still co-occurs
    at least once after each item is removed from its ``min_support - 1`` largest baskets. The largest baskets therefore
    generate no candidates and are only probed for pairs found elsewhere.
    """
    limit = int(
        basket_items.sparkSession.conf.get(
            LARGE_BASKET_SETTING, str(_LARGE_BASKET_ITEMS)
        )
    )
    basket_key = [*group_cols, "basket"]
    ordinary, large = split_large_groups(
        basket_items, basket_key, limit, spread_by="item"
    )
    item_lists = aggregate_by(
        ordinary, *basket_key, items=sort_array(collect_list("item"))
    )
    exploded = item_lists.select(
        *basket_key, "items", posexplode("items").alias("index", "a")
    )
    pairs = select_columns(
        exploded,
        *basket_key,
        "a",
        b=explode(F.slice("items", col("index") + 2, size("items"))),
    )
    if large is None:
        return pairs

    large = materialize(large)
    largest_first = [desc("group_size"), "basket"]
    suffix = materialize(
        top_n_per_group(
            large, [*group_cols, "item"], largest_first, min_support - 1, "_"
        ).select(*basket_key, "item")
    )
    prefix = materialize(
        large.join(suffix, [*basket_key, "item"], "left_anti").select(
            *basket_key, "item"
        )
    )
    pairs = union_all([pairs, _generate_tiled_pairs(prefix, basket_key, limit)])
    candidates = materialize(pairs.select(*group_cols, "a", "b").distinct())
    matches = []
    for item_col, other_col in (("a", "b"), ("b", "a")):
        probes = lookup_join(
            candidates,
            suffix.withColumnRenamed("item", item_col),
            [*group_cols, item_col],
            "inner",
            spread_by=other_col,
        )
        other_items = select_columns(large, *basket_key, **{other_col: "item"})
        matches.append(
            lookup_join(
                probes,
                other_items,
                [*basket_key, other_col],
                "left_semi",
                spread_by=item_col,
            )
        )
    return union_all([pairs, union_all(matches).distinct()])


def _generate_tiled_pairs(
    basket_items: DataFrame, basket_key: Sequence[str], tile_size: int
) -> DataFrame:
    """Generate item pairs from prefix-filtered large baskets, tiling each basket to spread the work across tasks."""
    tile_counts = materialize(
        aggregate_by(basket_items, *basket_key, tiles=ceil(count("*") / tile_size))
    )
    basket_items = lookup_join(
        basket_items, tile_counts, basket_key, "inner", spread_by="item"
    )
    tiled = basket_items.withColumn("tile", pmod(xxhash64("item"), col("tiles")))
    item_lists = aggregate_by(tiled, *basket_key, "tile", items=collect_list("item"))
    replicated = select_columns(
        tiled,
        *basket_key,
        "item",
        home="tile",
        tile=explode(sequence(lit(0), col("tile"))),
    )
    pairs = replicated.join(item_lists, [*basket_key, "tile"]).withColumn(
        "other", explode("items")
    )
    unique_pairs = pairs.filter("tile < home OR item < other")
    return select_columns(
        unique_pairs, *basket_key, a=least("item", "other"), b=greatest("item", "other")
    )
