"""Test the large-data code paths of the skew-resistant operators against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    lead,
    row_number,
    spark_partition_id,
)

from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.operators import itemsets
from tillhouse.operators.frames import create_literal_frame, aggregate_with_subtotals
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.ordering import (
    OrderedGroups,
    top_n_per_group,
    with_row_index,
    with_running_count,
)
from tillhouse.operators.quantiles import interpolated_quantiles
from tillhouse.operators.skew import join_many_to_many, lookup_join, lookup_join_all


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where half the rows have key 7, a quarter have a null key, and the rest have rare keys."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id div 8 END AS key"
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 2000)
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", how, spread_by="id")
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark):
    df = make_skewed_df(spark, 20_000)
    lookup_df = spark.range(100).selectExpr("id AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
        assert (
            largest_partition_share(lookup_join(df, lookup_df, "key", spread_by="id"))
            < 0.1
        )


def test_lookup_join_all_samples_once_and_salts_hot_keys_of_each_join(spark):
    df = make_skewed_df(spark, 20_000).selectExpr(
        "*", "IF(id % 3 = 0, 11, id) AS other"
    )
    join_keys = ("id", "key", "other")
    lookups = [
        (spark.range(100).selectExpr(f"id AS {key}", f"-id AS {key}_value"), [key])
        for key in join_keys
    ]
    unsalted_df = df
    for lookup_df, on in lookups:
        unsalted_df = unsalted_df.join(lookup_df, on, "left")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        with mock.patch.object(
            type(df), "sample", autospec=True, side_effect=type(df).sample
        ) as sample_spy:
            salted_df = lookup_join_all(df, lookups, spread_by="id")
        assert sample_spy.call_count == 1
        assert (
            largest_partition_share(salted_df)
            < 0.1
            < largest_partition_share(unsalted_df)
        )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark):
    left = spark.range(200).selectExpr(
        "id AS a", "CASE WHEN id < 50 THEN -1 WHEN id < 100 THEN 150 ELSE id END AS key"
    )
    right = spark.range(200).selectExpr(
        "id AS b", "CASE WHEN id < 50 THEN -1 WHEN id < 99 THEN 160 ELSE id END AS key"
    )
    joined_df = join_many_to_many(left, right, ["key"], spread_by=("a", "b"))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert largest_partition_share(joined_df) < 0.4


def test_row_index_and_running_count_match_window_functions(spark):
    df = make_skewed_df(spark, 500)
    sort_order = [desc_nulls_last("key"), "id"]
    window = Window.orderBy(*sort_order)
    condition = col("id") % 3 == 0
    assert collect_sorted_rows(with_row_index(df, sort_order)) == collect_sorted_rows(
        df.withColumn("n", row_number().over(window) - 1)
    )
    expected_df = df.withColumn("n", count_if(condition).over(window))
    assert collect_sorted_rows(
        with_running_count(df, sort_order, condition, "n")
    ) == collect_sorted_rows(expected_df)


def test_ordered_groups_match_window_functions(spark):
    df = make_skewed_df(spark, 300)
    window = Window.partitionBy("key").orderBy("id")
    groups = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_next(after=col("id"))
        .with_aggregates(size=F.count("*"))
    )
    assert collect_sorted_rows(groups.large.select("key").distinct()) == [(None,), (7,)]
    group_size = F.count("*").over(Window.partitionBy("key"))
    expected_df = df.select(
        "id", row_number().over(window) - 1, lead("id").over(window), group_size
    )
    assert collect_sorted_rows(
        groups.rows, "id", "position", "after", "size"
    ) == collect_sorted_rows(expected_df)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = (
        top_n_per_group(make_skewed_df(spark, 10), ["key"], ["id"], 2, "nth")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        None: [rng.randrange(-(10**9), 10**9) for _ in range(401)],
        "crowded": [10**12 + rng.randrange(50) for _ in range(200)],
        "single": [0],
    }
    rows = [(name, value) for name in groups for value in [*groups[name], None]]
    df = create_literal_frame(spark, rows, "g string, v bigint")
    actual = interpolated_quantiles(
        df, ["g"], "v", median=Fraction(1, 2), p90=Fraction(9, 10)
    ).collect()
    expected = {
        name: pytest.approx(np.quantile(values, [0.5, 0.9]), abs=1e-3)
        for name, values in groups.items()
    }
    assert {row.g: [row.median, row.p90] for row in actual} == expected


def test_subtotals_distinguish_null_labels_and_always_include_grand_total(spark):
    def compute_totals(rows):
        df = create_literal_frame(spark, rows, "label string, id int")
        return collect_sorted_rows(
            aggregate_with_subtotals(
                df, {"label": ["label"], "total": []}, n=F.count("id")
            )
        )

    assert compute_totals([(None, 1), ("a", 2)]) == [
        ("label", None, 1),
        ("label", "a", 1),
        ("total", None, 2),
    ]
    assert compute_totals([("a", 2)]) == [("label", "a", 1), ("total", None, 1)]
    assert compute_totals([]) == [("total", None, 0)]


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = {node: 0 for node in range(1, 100)} | {
        node: 500 for node in [*range(501, 600), 999]
    }
    assert (
        dict(
            collect_sorted_rows(
                connected_components(
                    create_literal_frame(spark, edges, "a bigint, b bigint")
                )
            )
        )
        == expected
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_literal_frame(spark, rows, "basket bigint, item bigint")


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(-2, 9), rng.choice([1, 2, 3, 3, 5, 6])) for _ in range(70)
    ]
    counts = Counter(
        items
        for basket in baskets
        for n in range(2, 7)
        for items in combinations(sorted(basket), n)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 3
    )
    assert max(len(items) for items, _ in expected) > 2
    assert (
        collect_sorted_rows(
            itemsets.frequent_itemsets(make_basket_items_df(spark, baskets), 3)
        )
        == expected
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_baskets(spark):
    """Enumerating all item pairs in either large basket would produce over a billion rows."""
    baskets = [
        range(50_000),
        range(49_997, 100_000),
        [1, 2],
        [1, 99_999],
        [49_997, 49_998],
    ]
    pairs_df = itemsets.frequent_pairs(
        make_basket_items_df(spark, [*baskets, *([item] for item in range(100_000))]), 2
    )
    expected = [
        (1, 2, 2),
        (49_997, 49_998, 3),
        (49_997, 49_999, 2),
        (49_998, 49_999, 2),
    ]
    assert collect_sorted_rows(pairs_df, "a", "b", "baskets") == expected
