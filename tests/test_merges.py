"""Tests for appends, merges and their constraint checks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.support import at, make_df, collect_sorted_rows, write_shop
from tillhouse import schema
from tillhouse.errors import ConstraintError
from tillhouse.operators.frames import create_literal_frame
from tillhouse.plans import batches, inventory, jobs
from tillhouse.plans.append import append
from tillhouse.quality import constraints
from tillhouse.sources.shop import open_shop
from tillhouse.staging.jobs import stage_convert


def orders(spark, *rows):
    return create_literal_frame(spark, rows, "status string, user_id int, order_id int")


def test_append_matches_columns_by_name_and_resolves_foreign_keys_within_batch(
    spark, layer
):
    append(
        layer,
        {
            "shop_orders": orders(spark, ("New", 1, 10), ("", None, 11)),
            "shop_users": spark.range(2),
        },
    )
    append(layer, {"shop_orders": orders(spark)})
    stored_df = layer.read("shop_orders")
    assert stored_df.columns == schema.ORDERS.columns
    assert collect_sorted_rows(
        stored_df, "order_id", "user_id", "status", "gender"
    ) == [(10, 1, "New", None), (11, None, "", None)]


@pytest.mark.parametrize(
    "bad_row",
    [("", 1, 10), ("", 1, 20), ("", 1, None), ("", 9, 21), ("x" * 51, 1, 21)],
    ids=lambda row: str(row[1:]),
)
def test_append_rejects_entire_batch_on_invalid_row(spark, layer, bad_row):
    layer.publish("shop_orders", make_df(spark, schema.ORDERS, {"order_id": 10}))
    snapshot_before = layer.snapshot()
    with pytest.raises(ConstraintError):
        append(
            layer,
            {
                "shop_users": spark.range(2),
                "shop_orders": orders(spark, ("", 1, 20), bad_row),
            },
        )
    assert layer.snapshot() == snapshot_before


def test_append_rejects_unknown_column(spark, layer):
    with pytest.raises(ConstraintError, match="no column colour"):
        append(layer, {"products": spark.range(1).withColumn("colour", lit("red"))})


def test_insert_if_absent_is_idempotent(spark, awkward_shop, layer):
    first_df, second_df = (
        jobs.insert_if_absent(spark, awkward_shop, layer.path) for _ in range(2)
    )
    assert collect_sorted_rows(first_df.drop("inserted")) == collect_sorted_rows(
        second_df.filter("NOT inserted").drop("inserted")
    )
    assert second_df.filter("inserted").isEmpty()
    null_key_df = open_shop(spark, awkward_shop)["inventory_feed"].filter("id IS NULL")
    assert collect_sorted_rows(
        layer.read(inventory.KEYLESS_UNITS_TABLE)
    ) == collect_sorted_rows(null_key_df)


def test_mark_inventory_sold_is_idempotent_and_updates_only_sold_at(
    spark, awkward_shop, layer
):
    first_rows, second_rows = (
        collect_sorted_rows(jobs.mark_inventory_sold(spark, awkward_shop, layer.path))
        for _ in range(2)
    )
    assert first_rows == second_rows
    assert collect_sorted_rows(
        layer.read(inventory.STOCK_TABLE).drop("sold_at")
    ) == collect_sorted_rows(open_shop(spark, awkward_shop).units.drop("sold_at"))


def test_sold_at_is_not_overwritten_by_later_sale_or_empty_input(
    spark, tmp_path, layer
):
    for run, sale_times in enumerate([["2024-01-01"], ["2024-05-05"], []]):
        items = [
            {"id": run, "inventory_item_id": 1, "created_at": sale_time}
            for sale_time in sale_times
        ]
        raw_dir = write_shop(
            tmp_path / str(run),
            inventory_items=[{"id": 1}, {"id": 2}],
            order_items=items,
        )
        marked_df = jobs.mark_inventory_sold(spark, raw_dir, layer.path)
        assert collect_sorted_rows(marked_df, "id", "sold_at", "marked_by") == [
            (1, at("2024-01-01"), 0),
            (2, None, None),
        ]


def test_interleaved_inserts_and_updates_preserve_all_units(spark, awkward_shop, layer):
    steps = (jobs.insert_if_absent, jobs.mark_inventory_sold, jobs.insert_if_absent)
    first_ids, *later_ids = (
        collect_sorted_rows(step(spark, awkward_shop, layer.path), "id")
        for step in steps
    )
    assert (
        later_ids == [first_ids, first_ids]
        and len(first_ids) > open_shop(spark, awkward_shop).units.count()
    )


def test_conversion_quarantines_invalid_rows_with_raw_values(
    spark, awkward_shop, layer
):
    result_df = stage_convert(spark, awkward_shop, layer.path)
    landing_df = open_shop(spark, awkward_shop)["landing_users"]
    rejected_df = landing_df.join(
        result_df.filter("NOT accepted"), "line_id", "left_semi"
    )
    assert collect_sorted_rows(
        layer.read("rejected_shop_users"), "line_id", "original.*"
    ) == collect_sorted_rows(rejected_df)
    assert layer.read("shop_users").count() == landing_df.count() - rejected_df.count()


CONSTRAINT_CHECKS = {
    "types": lambda shop: constraints.require_types(
        shop["landing_users"], schema.USERS, "line_id"
    ),
    "primary key": lambda shop: constraints.require_new_keys(
        shop["order_feed"], shop.orders, schema.ORDERS
    ),
    "foreign keys": constraints.require_parents,
    "sold once": lambda shop: batches.require_sold_once(
        shop.items.withColumn("batch_number", lit(1))
    ),
}


@pytest.mark.parametrize("gate", CONSTRAINT_CHECKS)
def test_constraint_checks_raise_only_on_violations(
    spark, awkward_shop, empty_shop, gate
):
    CONSTRAINT_CHECKS[gate](open_shop(spark, empty_shop))
    with pytest.raises(ConstraintError, match="such as"):
        CONSTRAINT_CHECKS[gate](open_shop(spark, awkward_shop))
