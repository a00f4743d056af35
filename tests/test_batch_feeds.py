"""Tests for applying multi-table batches to empty layers and to layers built by the loaders."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    make_arrow_table,
    at,
    crash_before_commit,
    make_df,
    collect_sorted_rows,
    sample_shop_path,
    settings,
    write_csv_delivery,
    write_shop,
)
from tillhouse import schema
from tillhouse.errors import ConstraintError
from tillhouse.plans import append, jobs
from tillhouse.sources.shop import open_shop

FEEDS = {
    schema.USERS: "batch_users",
    schema.ORDERS: "batch_orders",
    schema.ITEMS: "batch_items",
    schema.EVENTS: "batch_events",
}


def simulate_sequential_batches(
    data_dir: str, keeps_stock: bool
) -> tuple[list[tuple], list[tuple]]:
    """Apply batches sequentially in plain Python and return the expected batch report and final inventory."""

    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    existing_keys = {
        table.name: {row[table.key] for row in read_rows(table.name)}
        for table in schema.TABLES
    }
    inventory = {unit["id"]: unit for unit in read_rows("inventory_items")}
    sort_columns = ["created_at", *schema.UNITS.columns]
    sorted_feed_units = sorted(
        read_rows("inventory_feed"),
        key=lambda unit: [(unit[name] is None, unit[name]) for name in sort_columns],
    )
    feed_units_by_id = {
        unit["id"]: unit for unit in reversed(sorted_feed_units) if keeps_stock
    }
    feed = {table: read_rows(name) for table, name in FEEDS.items()}
    report = []
    for batch_no in sorted({row["batch_no"] for rows in feed.values() for row in rows}):
        batch = {
            table: [row for row in rows if row["batch_no"] == batch_no]
            for table, rows in feed.items()
        }
        merged_keys = existing_keys | {
            table.name: existing_keys[table.name]
            | {row[table.key] for row in batch[table]}
            for table in batch
        }
        merged_keys["inventory_items"] = {*inventory, *feed_units_by_id}
        violations = {}
        for table, rows in batch.items():
            key_counts = Counter(row[table.key] for row in rows)
            valid_fk_values = {
                fk.column: {None, *merged_keys[fk.parent]} for fk in table.foreign_keys
            }
            violations[table] = (
                key_counts.pop(None, 0),
                sum(count for count in key_counts.values() if count > 1),
                sum(
                    count
                    for key, count in key_counts.items()
                    if key in existing_keys[table.name]
                ),
                sum(
                    any(
                        row[column] not in valid_fk_values[column]
                        for column in valid_fk_values
                    )
                    for row in rows
                ),
            )
        sold_at_by_unit = {
            item["inventory_item_id"]: item["created_at"]
            for item in batch[schema.ITEMS]
        }
        has_invalid_sales = keeps_stock and (
            None in sold_at_by_unit or len(sold_at_by_unit) < len(batch[schema.ITEMS])
        )
        accepted = not (has_invalid_sales or any(map(any, violations.values())))
        existing_keys = merged_keys if accepted else existing_keys
        report += [
            (
                batch_no,
                t.name,
                len(batch[t]),
                *violations[t],
                accepted,
                len(existing_keys[t.name]),
            )
            for t in batch
        ]
        for unit_id, sold_at in (
            sold_at_by_unit.items() if accepted and keeps_stock else ()
        ):
            inventory[unit_id] = inventory.get(unit_id) or feed_units_by_id[unit_id] | {
                "loaded_batch": batch_no
            }
            if sold_at and not inventory[unit_id]["sold_at"]:
                inventory[unit_id] |= {"sold_at": sold_at, "sold_batch": batch_no}
    output_columns = (
        "id",
        "product_id",
        "created_at",
        "sold_at",
        "loaded_batch",
        "sold_batch",
    )
    return sorted(report), sorted(
        tuple(map(unit.get, output_columns)) for unit in inventory.values()
    )


def write_feeds(folder: Path) -> str:
    """Write feeds for a shop with user 1, order 1 and unit 1. Each feed's last batch violates a foreign key."""
    feeds = {
        "order_feed": (
            schema.ORDERS,
            [(1, {"order_id": 50, "user_id": 1}), (2, {"order_id": 51, "user_id": 7})],
        ),
        "batch_users": (schema.USERS, [(1, {"id": 20}), (2, {"id": 21})]),
        "batch_orders": (
            schema.ORDERS,
            [
                (1, {"order_id": 20, "user_id": 20}),
                (2, {"order_id": 21, "user_id": 21}),
            ],
        ),
        "batch_items": (
            schema.ITEMS,
            [
                (
                    1,
                    {
                        "id": 20,
                        "order_id": 20,
                        "inventory_item_id": 1,
                        "created_at": "2024-03-01",
                    },
                ),
                (2, {"id": 21, "order_id": 21, "inventory_item_id": 1}),
            ],
        ),
        "batch_events": (
            schema.EVENTS,
            [(1, {"id": 20, "user_id": 1}), (2, {"id": 21, "user_id": 7})],
        ),
    }
    feeds_dir = write_shop(
        folder,
        order_items=[{"id": 9, "inventory_item_id": 30, "created_at": "2024-04-01"}],
    )
    for name, (table, rows) in feeds.items():
        fields = [*table.fields, schema.Field("batch_no", "int")]
        pq.write_table(
            make_arrow_table(fields, [row | {"batch_no": n} for n, row in rows]),
            folder / f"{name}.parquet",
        )
    pq.write_table(
        make_arrow_table(schema.UNITS.fields, [{"id": 1}, {"id": 30}]),
        folder / "inventory_feed.parquet",
    )
    return feeds_dir


def load_from_files(spark, folder: Path, output: str) -> None:
    """Bootstrap a layer from two synthetic CSV deliveries. Only the ``other`` delivery contains user 7."""
    for delivery, user_id in (("ours", 1), ("other", 7)):
        keys = {schema.USERS: [user_id], schema.ORDERS: [1], schema.UNITS: [1]}
        records = {
            t.name: [f"{key}" + "," * (len(t.fields) - 1) for key in keys.get(t, [])]
            for t in schema.TABLES
        }
        write_csv_delivery(folder / delivery, **records)
    jobs.bootstrap_files(spark, str(folder), output)


def load_in_batches(spark, folder: Path, output: str) -> None:
    seed_rows = [{"id": 1, "order_id": 1, "user_id": 1, "created_at": "2024-01-01"}]
    jobs.incremental_load(
        spark,
        write_shop(
            folder,
            shop_users=seed_rows,
            shop_orders=seed_rows,
            inventory_items=seed_rows,
        ),
        output,
    )


def test_append_batch_matches_sequential_processing(spark, monkeypatch):
    monkeypatch.setattr(append, "_BATCHES_PER_PASS", 7)
    with settings(spark, LARGE_DATA_CONF):
        report = collect_sorted_rows(
            jobs.append_batch(spark, sample_shop_path("sf0.01"))
        )
    assert (
        report
        == simulate_sequential_batches(sample_shop_path("sf0.01"), keeps_stock=False)[0]
    )


def test_apply_batch_matches_sequential_processing(spark, layer):
    expected_report, expected_inventory = simulate_sequential_batches(
        sample_shop_path("sf0.01"), keeps_stock=True
    )
    assert (
        collect_sorted_rows(
            jobs.apply_batch(spark, sample_shop_path("sf0.01"), layer.path)
        )
        == expected_inventory
    )
    assert (
        collect_sorted_rows(layer.read(jobs.BATCH_REPORT_TABLE).drop("bad_sales"))
        == expected_report
    )


def test_batch_is_applied_atomically_and_exactly_once_after_crash(spark, layer):
    batch = {
        "shop_orders": make_df(spark, schema.ORDERS, {"order_id": 1}),
        "order_items": make_df(
            spark,
            schema.ITEMS,
            {"id": 1, "inventory_item_id": 5, "created_at": "2024-01-01"},
        ),
    }
    units_df = make_df(spark, schema.UNITS, {"id": 5}, {"id": 6})
    with crash_before_commit():
        append.append(layer, batch, units_df)
    assert not layer.snapshot().tables
    append.append(layer, batch, units_df)
    committed_snapshot = layer.snapshot()
    with pytest.raises(ConstraintError, match="existing_keys=1"):
        append.append(layer, batch, units_df)
    assert layer.snapshot() == committed_snapshot
    assert collect_sorted_rows(layer.read("inventory_items"), "id", "sold_at") == [
        (5, at("2024-01-01"))
    ]


@pytest.mark.parametrize("load", [load_from_files, load_in_batches])
def test_appends_and_merges_into_layers_built_by_loaders(spark, tmp_path, layer, load):
    load(spark, tmp_path / "raw", layer.path)
    original_columns = {
        name: layer.files(name).columns for name in schema.TABLES_BY_NAME
    }
    feeds_dir = write_feeds(tmp_path / "feeds")
    with settings(
        spark, {"spark.tillhouse.delivery": "ours"} if load is load_from_files else {}
    ):
        for job in (
            jobs.append_rows,
            jobs.insert_if_absent,
            jobs.apply_batch,
            jobs.mark_inventory_sold,
        ):
            job(spark, feeds_dir, layer.path)
        shop = open_shop(spark, layer.path)
    keys = [
        [key for (key,) in collect_sorted_rows(shop[table.name], table.key)]
        for table in FEEDS
    ]
    assert keys == [[1, 20], [1, 20, 50], [20], [20]]
    assert collect_sorted_rows(shop.units, "id", "sold_at") == [
        (1, at("2024-03-01")),
        (30, at("2024-04-01")),
    ]
    assert {
        name: layer.files(name).columns for name in original_columns
    } == original_columns
    if load is load_from_files:
        assert collect_sorted_rows(
            open_shop(spark, layer.path, "other").units, "id", "sold_at"
        ) == [(1, None)]
