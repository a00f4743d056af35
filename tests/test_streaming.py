"""Test that streaming jobs produce the same tables regardless of arrival order, batching or interruptions."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    make_arrow_table,
    assert_matches_sql,
    at,
    crash_before_commit,
    read_job_sql,
    collect_sorted_rows,
    settings,
)
from tillhouse import schema
from tillhouse.errors import TillhouseError
from tillhouse.sources import clustered
from tillhouse.sources.sql import run_sql
from tillhouse.streaming import jobs

STREAMED_TABLES = {
    "stream_customers": ["shop_users"],
    "stream_event_dedup": ["web_events"],
    "stream_traffic": ["web_events"],
    "stream_visit_outcomes": ["web_events"],
    "stream_daily_revenue": ["order_items"],
    "stream_stock_levels": ["inventory_items", "order_items"],
    "stream_checkout_match": ["shop_orders", "web_events"],
}
NUM_INPUT_BATCHES = 3


def write_stream_file(source_dir: Path, table: str, rows) -> None:
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_stream_events(source_dir: Path, *events: tuple[str, str]) -> None:
    rows = [
        {"id": n, "user_id": 1, "created_at": ts, "event_type": event_type}
        for n, (ts, event_type) in enumerate(events)
    ]
    write_stream_file(
        source_dir, "web_events", make_arrow_table(schema.EVENTS.fields, rows)
    )


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash between the layer commit and the checkpoint commit, so Spark replays the last micro-batch."""
    (commits_dir,) = output_dir.glob("_checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_input_matches_batch_sql_after_crash_and_replay(
    spark, awkward_shop, tmp_path, name
):
    source_dir = tmp_path / "live"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    for table in set(schema.TABLES_BY_NAME) - set(STREAMED_TABLES[name]):
        (source_dir / f"{table}.parquet").symlink_to(f"{awkward_shop}/{table}.parquet")

    def run_job():
        return getattr(jobs, name)(spark, str(source_dir), str(output_dir))

    for batch_idx in range(NUM_INPUT_BATCHES):
        for table in STREAMED_TABLES[name]:
            rows = pq.read_table(f"{awkward_shop}/{table}.parquet")
            write_stream_file(
                source_dir,
                table,
                rows.take(list(range(batch_idx, len(rows), NUM_INPUT_BATCHES))),
            )
        if batch_idx == 1:
            with crash_before_commit():
                run_job()
        if batch_idx == 2:
            remove_last_checkpoint_commit(output_dir)
        result_df = run_job()
    assert_matches_sql(result_df.drop("batch_number"), read_job_sql(name), awkward_shop)


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path, layer):
    write_stream_events(
        tmp_path,
        ("2024-01-31 23:20", "cart"),
        ("2024-02-01 00:20", "home"),
        ("2024-06-01 12:00", "home"),
    )
    assert jobs.stream_visit_outcomes(spark, str(tmp_path), layer.path).count() == 3
    settled_files = layer.files("sessions_settled")

    write_stream_events(tmp_path, ("2024-01-31 23:50", "home"))
    merged_session, _ = collect_sorted_rows(
        jobs.stream_visit_outcomes(spark, str(tmp_path), layer.path)
    )
    assert merged_session == (
        1,
        at("2024-01-31 23:20"),
        at("2024-02-01 00:20"),
        3,
        "abandoned",
    )
    assert layer.files("sessions_settled") == settled_files
    assert layer.read("sessions_recent").count() == 3


def test_restart_with_different_partitioning_is_rejected(spark, tmp_path, layer):
    assert jobs.stream_event_dedup(spark, str(tmp_path), layer.path).isEmpty()
    with pytest.raises(TillhouseError, match="was built with"):
        jobs.stream_event_dedup(spark, str(tmp_path), layer.path, period="day")


def test_unmatched_order_is_updated_when_late_event_arrives(spark, tmp_path, layer):
    order = {"order_id": 5, "user_id": 1, "created_at": "2024-01-31 23:58"}
    write_stream_file(
        tmp_path, "shop_orders", make_arrow_table(schema.ORDERS.fields, [order])
    )
    assert collect_sorted_rows(
        jobs.stream_checkout_match(spark, str(tmp_path), layer.path),
        "order_id",
        "event_id",
    ) == [(5, None)]
    write_stream_events(
        tmp_path,
        ("2024-02-01 00:03", "purchase"),
        ("2024-02-01 00:03:00.000001", "purchase"),
    )
    jobs.stream_checkout_match(spark, str(tmp_path), layer.path)
    assert collect_sorted_rows(
        run_sql(spark, layer.path, "SELECT order_id, event_id FROM checkout_matches")
    ) == [(5, 0)]


def test_later_batches_look_up_rows_in_copies_clustered_by_parent_key(
    spark, awkward_shop, tmp_path, layer, monkeypatch
):
    monkeypatch.setattr(clustered, "_BYTES_PER_RANGE", 1000)
    users = pq.read_table(f"{awkward_shop}/shop_users.parquet").sort_by("id")
    for start in range(0, len(users), 25):
        write_stream_file(tmp_path, "shop_users", users.slice(start, 25))
    with settings(spark, LARGE_DATA_CONF):
        result_df = jobs.stream_customers(
            spark, awkward_shop, layer.path, users_dir=str(tmp_path), max_files=1
        )
    assert_matches_sql(
        result_df.drop("batch_number"), read_job_sql("stream_customers"), awkward_shop
    )
    pruned_events_df = clustered.ClusteredCopies(layer, "arrival_ledger").around(
        "web_events", spark.range(40, 41)
    )
    assert 0 < pruned_events_df.count() < layer.read("web_events").count() / 4


def test_duplicate_user_file_adds_no_rows(spark, awkward_shop, tmp_path, layer):
    for _ in range(2):
        write_stream_file(
            tmp_path, "shop_users", pq.read_table(f"{awkward_shop}/shop_users.parquet")
        )
    result_df = jobs.stream_customers(
        spark, awkward_shop, layer.path, users_dir=str(tmp_path), max_files=1
    )
    assert_matches_sql(
        result_df.drop("batch_number"), read_job_sql("stream_customers"), awkward_shop
    )
    assert collect_sorted_rows(
        layer.read("arrival_ledger"), "batch_number", "user_rows"
    ) == [(1, result_df.count()), (2, 0)]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path, layer):
    write_stream_events(tmp_path, ("2024-01-01", "home"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_event_dedup, spark, str(tmp_path), layer.path, interval=1
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        was_running = not future.done()
        query.stop()
    assert was_running and future.result().count() == 1


def test_landing_files_are_ingested_exactly_once_regardless_of_age(
    spark, tmp_path, layer
):
    # Synthetic records, both valid and malformed.
    files = {
        "east/web_events/a.csv": [
            '1,,,,2024-01-02T03:00:00Z,,"two\nlines",,,,,,',
            "," * 12,
            "x" + "," * 12,
            "short",
        ],
        "west/events/a.csv": ["1,,,,2020-01-01,,,,,,,,"],
        "west/web_events.csv": ["2,,,,2021-01-01,,,,,,,,"],
    }
    for file_idx, (name, records) in enumerate(files.items()):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(["header", *records]))
        if file_idx == 1:
            os.utime(path, (0, 0))
            with crash_before_commit():
                jobs.stream_event_files(spark, str(tmp_path / "landing"), layer.path)
        result_df = jobs.stream_event_files(
            spark, str(tmp_path / "landing"), layer.path
        )
    assert collect_sorted_rows(result_df) == [
        ("east", "a.csv", 1, 1, 2, at("2024-01-02 03:00"), at("2024-01-02 03:00")),
        ("west", "a.csv", 1, 0, 0, at("2020-01-01"), at("2020-01-01")),
        ("west", "web_events.csv", 1, 0, 0, at("2021-01-01"), at("2021-01-01")),
    ]
