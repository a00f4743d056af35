from __future__ import annotations

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    at,
    crash_before_commit,
    collect_sorted_rows,
    sample_shop_path,
    settings,
    write_shop,
)
from tillhouse.analytics import jobs as analytics
from tillhouse.errors import ConstraintError
from tillhouse.quality.jobs import check_foreign_keys, validation_report
from tillhouse.warehouse import jobs


def test_date_dimension_includes_every_day_and_unknown_member(spark, tmp_path, layer):
    items = [
        {"id": 1, "created_at": "2024-03-09 23:00"},
        {"id": 2, "created_at": "2024-03-11 01:00"},
    ]
    jobs.gold_star_schema(
        spark, write_shop(tmp_path / "raw", order_items=items), layer.path
    )
    days = collect_sorted_rows(layer.read("dim_date"), "date_key", "iso_weekday")
    assert days == [(-1, None), (20240309, 6), (20240310, 7), (20240311, 1)]
    assert collect_sorted_rows(
        layer.read("dim_customer"), "customer_key", "user_id"
    ) == [(-1, None)]


def test_star_schema_with_duplicate_dimension_key_is_not_published(
    spark, tmp_path, layer
):
    with pytest.raises(ConstraintError, match="dim_product"):
        jobs.gold_star_schema(
            spark,
            write_shop(tmp_path / "raw", products=[{"id": 1}, {"id": 1}]),
            layer.path,
        )
    assert not layer.snapshot().tables


def test_gold_refresh_applies_later_events_and_is_idempotent(spark, tmp_path, layer):
    item = {
        "id": 1,
        "user_id": 5,
        "created_at": "2024-01-05",
        "shipped_at": "2024-02-01",
    }
    raw_dir = write_shop(
        tmp_path / "raw",
        order_items=[item],
        shop_users=[{"id": 5, "created_at": "2024-02-10"}],
    )

    def run_refresh(cutoffs):
        return collect_sorted_rows(
            jobs.gold_refresh(spark, raw_dir, layer.path, cutoffs),
            "shipped_at",
            "user_id",
            "versions",
        )

    assert run_refresh("2024-02-01") == [(None, None, 1)]
    first_snapshot = layer.snapshot()
    with crash_before_commit():
        run_refresh("2024-03-01")
    assert layer.snapshot() == first_snapshot
    assert run_refresh("2024-03-01") == [(at("2024-02-01"), 5, 2)]
    second_snapshot = layer.snapshot()
    assert second_snapshot.tables["dim_date"] == first_snapshot.tables["dim_date"]
    run_refresh("2024-02-01,2024-03-01")
    assert layer.snapshot() == second_snapshot


def test_customer_features_are_stored_per_as_of_time(spark, tmp_path, layer):
    raw_dir = write_shop(
        tmp_path / "raw", shop_users=[{"id": 1, "created_at": "2024-01-01"}]
    )
    for as_of in ("2024-01-11", "2024-01-21", "2024-01-11"):
        jobs.customer_features(spark, raw_dir, layer.path, at(as_of))
    stored_rows = collect_sorted_rows(
        layer.read("customer_features"), "as_of", "tenure_days"
    )
    assert stored_rows == [(at("2024-01-11"), 10), (at("2024-01-21"), 20)]


@pytest.mark.parametrize("sizes", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_validation_report_writes_orphan_records(spark, awkward_shop, layer, sizes):
    with settings(spark, sizes):
        validation_report(spark, awkward_shop, layer.path)
    assert collect_sorted_rows(layer.read("orphan_records")) == collect_sorted_rows(
        check_foreign_keys(spark, awkward_shop)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, capsys):
    analytics.source_effectiveness(spark, sample_shop_path("sf0.001")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(session_id)]" in plan
    assert "uri" not in plan.partition("ReadSchema")[2].partition("\n")[0]
