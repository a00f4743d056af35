from __future__ import annotations

import os
import shutil
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tests.support import at, make_df, read_job_sql, collect_sorted_rows, write_shop
from tillhouse import schema
from tillhouse.errors import ConstraintError
from tillhouse.operators.frames import create_literal_frame
from tillhouse.operators.keys import fill_nulls_by_key
from tillhouse.plans import batches, incremental, inventory, jobs
from tillhouse.plans.incremental import IncrementalLoad, Progress
from tillhouse.sources import clustered
from tillhouse.sources.shop import open_shop

USERS = [
    {"id": 3, "created_at": "2024-01-02"},
    {"id": 1, "created_at": "2024-01-02"},
    {"id": 2},
    {"id": 4, "created_at": "2024-01-01"},
]
INVENTORY_COLUMNS = ("id", "product_id", "loaded_batch", "sold_at", "sold_batch")


def job_sql_with_batch_size(batch_size, job):
    return read_job_sql(job).replace("// 5000", f"// {batch_size}")


@pytest.mark.parametrize("shallow_rows", [100, 0])
def test_pages_follow_signup_order_with_nulls_last(spark, monkeypatch, shallow_rows):
    monkeypatch.setattr(batches, "_SHALLOW_PAGE_ROWS", shallow_rows)
    pages = [
        batches.get_user_page(make_df(spark, schema.USERS, *USERS), offset, 2)
        for offset in (0, 2, 4)
    ]
    assert [[user.id for user in page.collect()] for page in pages] == [
        [4, 1],
        [3, 2],
        [],
    ]
    assert pages[2].columns == schema.USERS.columns


@pytest.mark.parametrize(
    ("offset", "size", "users"), [(1, None, [1, 2, 3]), (0, 0, []), (1, 2, [1, 3])]
)
def test_extract_without_size_includes_all_remaining_users(
    spark, tmp_path, monkeypatch, offset, size, users
):
    monkeypatch.setattr(jobs, "DEFAULT_BATCH_SIZE", 1)
    raw_dir = write_shop(
        tmp_path,
        shop_users=USERS,
        shop_orders=[{"order_id": n, "user_id": n} for n in range(1, 5)],
    )
    assert collect_sorted_rows(
        jobs.orders_by_users(spark, raw_dir, offset, size), "user_id"
    ) == [(user,) for user in users]


@pytest.mark.parametrize(("keys", "expected"), [([1, 1, None], [12, 10]), ([], [])])
def test_extract_handles_duplicate_keys_null_keys_and_empty_key_set(
    spark, keys, expected
):
    orders = make_df(
        spark,
        schema.ORDERS,
        {"order_id": 10, "user_id": 1},
        {"order_id": 11},
        {"order_id": 12, "user_id": 1, "created_at": "2024-01-01"},
    )
    extract = batches.get_orders_for_users(
        orders, create_literal_frame(spark, [(key,) for key in keys], "key bigint")
    )
    assert [order.order_id for order in extract.collect()] == expected
    assert extract.columns == schema.ORDERS.columns


def test_queued_items_and_units_reuse_materialized_orders_items_and_ledger(
    spark, awkward_shop, layer
):
    with (
        mock.patch.object(
            batches, "batch_items", wraps=batches.batch_items
        ) as batch_items_spy,
        mock.patch.object(
            inventory, "units_due", wraps=inventory.units_due
        ) as units_due_spy,
    ):
        jobs.incremental_load(
            spark, awkward_shop, layer.path, batch_size=20, max_batches=1
        )
    (_, orders), (_, ledger, items) = (
        batch_items_spy.call_args.args,
        units_due_spy.call_args.args,
    )
    queue = clustered.ClusteredCopies(layer, "operational")
    for table, df in {
        "shop_orders": orders,
        "batch_ledger": ledger,
        "order_items": items,
    }.items():
        assert sorted(df.inputFiles()) == sorted(
            queue.between(table, 1, 9).inputFiles()
        )


def test_partially_rebuilt_queue_is_not_reused(spark, tmp_path, layer):
    raw_dir = write_shop(
        tmp_path / "raw", shop_users=USERS, shop_orders=[{"order_id": 1, "user_id": 3}]
    )
    jobs.incremental_load(spark, raw_dir, layer.path, batch_size=1, max_batches=1)
    with (
        mock.patch.object(inventory, "units_due", side_effect=RuntimeError),
        pytest.raises(RuntimeError),
    ):
        jobs.incremental_load(spark, raw_dir, layer.path, batch_size=3, max_batches=1)
    report = jobs.incremental_load(spark, raw_dir, layer.path, batch_size=1)
    assert collect_sorted_rows(report, "last_user_offset", "order_rows") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_resume_report_scans_each_directory_once_and_counts_nulls_and_duplicates(
    spark, tmp_path, layer
):
    raw_dir = write_shop(
        tmp_path / "raw",
        shop_users=USERS,
        shop_orders=[
            {"order_id": 1, "user_id": 4},
            {"order_id": 2, "user_id": 1},
            {"order_id": 3},
        ],
        inventory_items=[{"id": 1}],
        order_items=[
            {"id": 1, "order_id": 1, "inventory_item_id": 1},
            {"id": 2, "order_id": 2},
            {"id": 3},
        ],
        web_events=[
            {"id": 1, "user_id": 4},
            {"id": 1, "user_id": 4},
            {"id": 2, "user_id": 2},
            {"id": 3},
        ],
    )
    report = jobs.incremental_resume(spark, raw_dir, layer.path)
    counts = collect_sorted_rows(
        report, "stage", "user_rows", "order_rows", "item_rows", "event_rows"
    )
    assert [row[1:] for row in counts] == [(0, 0, 0, 0)] + 2 * [(1, 1, 1, 2)] + 3 * [
        (4, 2, 2, 3)
    ]

    scanned_tables = (
        "shop_users",
        "shop_orders",
        "order_items",
        "quarantined_items",
        "web_events",
    )
    plan = report._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == sum(
        len(layer.files(table).folders) for table in scanned_tables
    )


def test_resume_report_has_zero_counts_for_empty_input(spark, empty_shop):
    assert collect_sorted_rows(jobs.incremental_resume(spark, empty_shop)) == [
        (stage, 0, 0, None, None, 0, 0, 0, 0) for stage in range(1, 7)
    ]


def test_run_to_completion_picks_up_raw_rows_added_after_partial_load(
    spark, tmp_path, layer
):
    for max_batches, events in ((1, []), (None, [{"id": 1, "user_id": 3}])):
        raw_dir = write_shop(tmp_path / "raw", shop_users=USERS, web_events=events)
        report = jobs.incremental_load(
            spark, raw_dir, layer.path, batch_size=2, max_batches=max_batches
        )
    assert collect_sorted_rows(report, "batch_number", "user_rows", "event_rows") == [
        (1, 2, 0),
        (2, 2, 1),
    ]


def test_fill_nulls_by_key_sorts_output_and_handles_null_and_duplicate_keys(spark):
    units = create_literal_frame(
        spark,
        [(1, None), (1, None), (2, 5), (3, None), (None, None)],
        "id bigint, sold bigint",
    )
    sales = create_literal_frame(
        spark, [(1, 7), (2, 8), (4, 9), (None, 6)], "id bigint, sold bigint"
    )
    updated_units = fill_nulls_by_key(units, sales, "id", "sold", sort_by=col("id") % 2)
    assert [tuple(row) for row in updated_units.collect()] == [
        (None, None),
        (2, 5),
        (1, 7),
        (1, 7),
        (3, None),
    ]


def test_resumed_load_detects_new_raw_rows_and_batch_size_change(
    spark, tmp_path, layer
):
    for batch_size, events in (
        (1, []),
        (1, [{"id": 1, "user_id": 1}]),
        (2, [{"id": 1, "user_id": 1}]),
    ):
        raw_dir = write_shop(tmp_path / "raw", shop_users=USERS, web_events=events)
        report = jobs.incremental_load(
            spark, raw_dir, layer.path, batch_size=batch_size, max_batches=1
        )
    assert collect_sorted_rows(report, "batch_number", "user_rows", "event_rows") == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 2, 0),
    ]


def test_resumed_load_detects_modified_file_with_unchanged_size(spark, tmp_path, layer):
    source_path = tmp_path / "raw [1] 100%"
    file_sizes = set()
    for city in ("Rome", "Oslo"):
        raw_dir = write_shop(
            source_path,
            shop_users=USERS,
            web_events=[{"id": 1, "user_id": 1, "city": city}],
        )
        file_sizes.add((source_path / "web_events.parquet").stat().st_size)
        jobs.incremental_load(spark, raw_dir, layer.path, batch_size=1, max_batches=1)
    assert len(file_sizes) == 1
    assert collect_sorted_rows(layer.read("web_events"), "city") == [("Oslo",)]


def test_incremental_inventory_is_idempotent(spark, awkward_shop, layer):
    first, second = (
        collect_sorted_rows(
            jobs.incremental_inventory(spark, awkward_shop, layer.path, 8)
        )
        for _ in range(2)
    )
    assert first == second


def test_progress_is_tracked_per_load_name_and_reset_does_not_duplicate_rows(
    spark, tmp_path, layer
):
    raw_shop = open_shop(spark, write_shop(tmp_path / "raw", shop_users=USERS))
    load = IncrementalLoad(raw_shop, layer, "nightly", batch_size=3)
    other_load = IncrementalLoad(raw_shop, layer, "other")
    assert load.progress() == Progress()
    checkpoint = load.run(max_batches=1)
    assert (checkpoint.batch_min_created_at, checkpoint.batch_max_created_at) == (
        at("2024-01-01"),
        at("2024-01-02"),
    )
    assert checkpoint.last_run_at and checkpoint.updated_at

    load.initialize()
    other_load.initialize()
    other_load.reset()
    assert load.progress() == checkpoint

    load.reset()
    assert (load.progress().last_user_offset, load.progress().last_run_at) == (0, None)
    with pytest.raises(ConstraintError, match="already loaded"):
        load.run()
    assert layer.read("shop_users").count() == 3


def test_strict_load_stops_at_batch_with_constraint_violation(spark, tmp_path, layer):
    raw_dir = write_shop(
        tmp_path / "raw",
        shop_users=USERS,
        shop_orders=[{"order_id": 1, "user_id": 3}],
        inventory_items=[{"id": 1}],
        order_items=[
            {"id": item_id, "order_id": 1, "inventory_item_id": 1} for item_id in (1, 2)
        ],
    )
    load = IncrementalLoad(
        open_shop(spark, raw_dir), layer, "nightly", batch_size=2, strict=True
    )
    with pytest.raises(
        ConstraintError, match="batch 2 failed on item 2: unit_sold_twice"
    ):
        load.run()
    assert collect_sorted_rows(layer.read("shop_users"), "id") == [(1,), (4,)]
    assert layer.read("order_items").isEmpty()


def test_reconciliation_detects_missing_duplicate_unexpected_and_modified_rows(
    spark, tmp_path, layer
):
    raw_shop = open_shop(
        spark,
        write_shop(
            tmp_path / "raw",
            shop_users=[{"id": key, "city": "x"} for key in (1, 2, 3, 4)],
        ),
    )
    target_rows = [{"id": key, "city": "x"} for key in (1, 2, 2, 9)] + [
        {"id": 3, "country": "x"}
    ]
    layer.publish("shop_users", make_df(spark, schema.USERS, *target_rows))
    assert collect_sorted_rows(incremental.reconcile(raw_shop, layer)) == [
        ("shop_users", 4, 5, 0, 0, 1, 1, 1, 1)
    ]
