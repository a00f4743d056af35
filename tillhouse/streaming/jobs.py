"""Streaming jobs that update a stored table from the files available in ``data_dir`` and then stop.

When rerun with the same ``output``, a job processes only new files. If ``interval`` is set, the job keeps running and
polls for new files every ``interval`` seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schema
from tillhouse.sources.landing import open_landing
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import open_shop
from tillhouse.streaming import checkouts, clickstream, customers, sessions, totals
from tillhouse.streaming.runner import LayerStream, arriving


def stream_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    users_dir: str | None = None,
    max_files: int | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Incrementally load users, from ``users_dir`` if given, along with their orders, items and events."""
    users = arriving(spark, users_dir or data_dir, schema.USERS, max_files)
    stream = customers.load_customers(
        users, open_shop(spark, data_dir), Layer(spark, output)
    )
    return customers.count_rows_per_customer(stream.run(interval))


def stream_event_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    headerless: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Ingest each delivered CSV file of website events exactly once, quarantining bad records."""
    landing = open_landing(spark, source, headerless, growing=True)
    return clickstream.ingested_files(
        clickstream.ingest_files(landing, Layer(spark, output)).run(interval)
    )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: str = "month",
    interval: int | None = None,
) -> DataFrame:
    """Deduplicate and store website events, regardless of how late the duplicates arrive."""
    stream = clickstream.deduplicate_events(
        arriving(spark, data_dir, schema.EVENTS), Layer(spark, output), period
    )
    return _run_and_read_table(stream, interval, clickstream.EVENTS)


def stream_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Incrementally update hourly website traffic per source."""
    stream = totals.hourly_traffic(
        arriving(spark, data_dir, schema.EVENTS), Layer(spark, output)
    )
    return _run_and_read_table(stream, interval, totals.TRAFFIC_TABLE)


def stream_visit_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_minutes: int = 30,
    period: str = "day",
    interval: int | None = None,
) -> DataFrame:
    """Sessionize each customer's events by inactivity gap, and identify purchases and abandoned carts."""
    events = arriving(spark, data_dir, schema.EVENTS)
    stream = sessions.track_sessions(events, Layer(spark, output), gap_minutes, period)
    return _run_and_read_table(stream, interval, sessions.SESSIONS_TABLE)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Incrementally update daily revenue per category as order items arrive."""
    items = arriving(spark, data_dir, schema.ITEMS)
    stream = totals.daily_revenue(
        items, open_shop(spark, data_dir).products, Layer(spark, output)
    )
    return _run_and_read_table(stream, interval, totals.REVENUE_TABLE)


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: int | None = None,
) -> DataFrame:
    """Incrementally update stock per product and warehouse from the receipt and sales streams."""
    receipts, items = (
        arriving(spark, data_dir, table) for table in (schema.UNITS, schema.ITEMS)
    )
    return _run_and_read_table(
        totals.stock_levels(receipts, items, Layer(spark, output)),
        interval,
        totals.STOCK_LEVELS_TABLE,
    )


def stream_checkout_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    minutes: int = 5,
    period: str = "day",
    interval: int | None = None,
) -> DataFrame:
    """Match incoming orders to their purchase events to attribute them to visits and traffic sources."""
    orders, events = (
        arriving(spark, data_dir, table) for table in (schema.ORDERS, schema.EVENTS)
    )
    stream = checkouts.match_checkouts(
        orders, events, Layer(spark, output), minutes, period
    )
    return _run_and_read_table(stream, interval, checkouts.MATCHES_TABLE)


def _run_and_read_table(
    stream: LayerStream, interval: int | None, table: str
) -> DataFrame:
    layer = stream.run(interval)
    return open_shop(layer.spark, layer.path)[table]
