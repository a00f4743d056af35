"""Tests for loading landing files into the raw, staging and export layers, using synthetic records."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    crash_before_commit,
    collect_sorted_rows,
    settings,
    write_csv_delivery,
)
from tillhouse import schema
from tillhouse.plans import jobs
from tillhouse.sources.landing import open_landing
from tillhouse.sources.layer import Layer
from tillhouse.staging import deliveries
from tillhouse.warehouse.flow import run_pipeline

VALID_RECORDS = {
    "distribution_centers": ["1,North,,"],
    "products": ['1,2.345,"Hats, Caps",,,5,,,1'],
    "inventory_items": ["1,1,2024-01-01,,,,,,,,,1"],
    "shop_users": ["1,Ann" + "," * 13, '2,"Two\nlines"' + "," * 13],
    "shop_orders": ["1,1,,,,,,,", "2,,,,,,,,"],
    "order_items": ["1,1,1,1,1,Complete,2024-02-03,,,,5"],
    "web_events": [],
}


def test_staging_accounts_for_every_record_and_is_idempotent(spark, tmp_path, layer):
    records = [
        "1,old,,",
        "2,kept,1,2",
        "1.0,  new   name ,,",
        "1,newer,north,",
        " ,keyless,,",
        "3,short",
    ]
    landing = open_landing(
        spark, write_csv_delivery(tmp_path / "in", distribution_centers=records)
    )
    for _ in range(2):
        deliveries.stage(landing, layer, [schema.WAREHOUSES])
    assert collect_sorted_rows(layer.read("distribution_centers"), "id", "name") == [
        (1, "new name"),
        (2, "kept"),
    ]
    assert collect_sorted_rows(
        layer.read("rejected_distribution_centers"),
        "reason",
        "record_text",
        "converted.name",
    ) == [
        ("invalid", "1,newer,north,", "newer"),
        ("malformed", "3,short", None),
        ("missing_key", " ,keyless,,", "keyless"),
        ("superseded", None, "old"),
    ]
    report = deliveries.staging_report(landing, layer, [schema.WAREHOUSES])
    assert collect_sorted_rows(report) == [
        ("in", "distribution_centers", 6, 1, 1, 1, 1, 2, 2)
    ]


def test_pipeline_isolates_deliveries_and_recovers_on_rerun(spark, tmp_path):
    items = [
        "1,1,,1,,,2024-02-03,,,,7",
        "2,9,,1,,,2024-02-03,,,,1",
        "3,1,,1,, CANCELLED ,2024-02-03,,,,1",
        "4,1,,1,,,,,,,1",
    ]
    write_csv_delivery(
        tmp_path / "in" / "a",
        **VALID_RECORDS | {"shop_orders": ["1,,,,,,,,", "9,,,,,,,,"]},
    )
    write_csv_delivery(
        tmp_path / "in" / "b",
        **VALID_RECORDS | {"products": ["1,,,,,,,,"], "order_items": items},
    )
    landing = open_landing(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    with crash_before_commit(after=1):
        run_pipeline(landing, output_dir)
    assert collect_sorted_rows(run_pipeline(landing, output_dir)) == [
        ("a", date(2024, 2, 1), "Hats, Caps", 1, Decimal("5.00")),
        ("b", date(2024, 2, 1), None, 1, Decimal("7.00")),
    ]
    orphans = Layer(spark, f"{output_dir}/validation").read("orphan_items")
    assert collect_sorted_rows(orphans, "delivery", "id", "failed_columns") == [
        ("b", 2, ["order_id"]),
        ("b", 4, ["created_at"]),
    ]
    assert Layer(spark, f"{output_dir}/silver").read("sales").count() == 3


def test_per_file_load_skips_malformed_files_and_is_idempotent(spark, tmp_path, layer):
    source_dir = write_csv_delivery(
        tmp_path / "in",
        distribution_centers=["1,North,,", "1,é,,"],
        products=["1,,,,,,,,", "x"],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.load_each_file(spark, source_dir, layer.path)
        ) == [
            ("in", "distribution_centers", "distribution_centers.csv", 2, 0, 2, 6),
            ("in", "products", "products.csv", 2, 1, 0, 0),
        ]
