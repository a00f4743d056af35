"""Attribute orders to the web sessions in which they were placed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, sequence

from tillhouse.functions import retail
from tillhouse.functions.times import time_slot
from tillhouse.operators.frames import select_columns, union_all
from tillhouse.operators.skew import join_many_to_many
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.partitions import period_partition, collect_partition_labels
from tillhouse.sources.revised import MergeOnReadTable
from tillhouse.streaming.runner import LayerStream

MATCHES_TABLE = "checkout_matches"
PURCHASES_TABLE = "purchase_events"

_ORDER_COLUMNS = ("order_id", "user_id", "ordered_at")
_EVENT_COLUMNS = ("event_id", "user_id", "event_at", "session_id", "traffic_source")
_MATCH_COLUMNS = (
    "order_id",
    "event_id",
    "user_id",
    "ordered_at",
    "event_at",
    "session_id",
    "traffic_source",
)


def match_checkouts(
    orders_df: DataFrame,
    events_df: DataFrame,
    layer: Layer,
    minutes: int = 5,
    period: str = "day",
) -> LayerStream:
    """Join two streams, matching each order to the same customer's purchase events within ``minutes`` of it.

    An unmatched order gets one row with null event columns, which is replaced when a matching event arrives.
    """
    purchases_df = events_df.filter(retail.is_event(retail.PURCHASE)).dropna(
        subset=["user_id", "created_at"]
    )
    streams = [
        select_columns(orders_df, "order_id", "user_id", ordered_at="created_at"),
        select_columns(
            purchases_df,
            "user_id",
            "session_id",
            "traffic_source",
            event_id="id",
            event_at="created_at",
        ),
    ]

    def process_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        _match_batch(txn, batch_id, materialize(batch_df, layer.spark), minutes, period)

    return LayerStream(
        MATCHES_TABLE,
        union_all(streams).select(*_MATCH_COLUMNS),
        layer,
        process_batch,
        {"minutes": minutes, "period": period},
    )


def _match_batch(
    txn: Transaction, batch_id: int, batch_df: DataFrame, minutes: int, period: str
) -> None:
    """Join new orders to all events, and existing orders to new events, so that no match is duplicated."""
    matches_table = MergeOnReadTable(
        MATCHES_TABLE,
        ["order_id", "event_id", "ordered_at"],
        period_partition("ordered_at", period),
    )
    timestamp = coalesce("ordered_at", "event_at")
    tolerance = expr(f"INTERVAL {minutes} MINUTES")
    partition_exprs = [
        period_partition(ts, period)
        for ts in (timestamp - tolerance, timestamp, timestamp + tolerance)
    ]
    affected_labels = (
        collect_partition_labels(batch_df, *partition_exprs)
        if PURCHASES_TABLE in txn.tables
        else set()
    )

    new_orders_df = batch_df.filter("order_id IS NOT NULL")
    new_events_df = batch_df.filter("event_id IS NOT NULL").select(*_EVENT_COLUMNS)
    existing_df = matches_table.read(txn, affected_labels, like=batch_df)
    all_events_df = txn.read(
        PURCHASES_TABLE, affected_labels, like=new_events_df
    ).unionByName(new_events_df)
    new_order_matches_df = _join_within_interval(
        new_orders_df.select(*_ORDER_COLUMNS), all_events_df, minutes
    )
    existing_order_matches_df = _join_within_interval(
        existing_df.select(*_ORDER_COLUMNS).distinct(), new_events_df, minutes
    )
    new_matches_df = materialize(
        new_order_matches_df.unionByName(existing_order_matches_df)
    )

    matched_ids_df = new_matches_df.select("order_id").distinct()
    upserts_df = new_orders_df.join(
        matched_ids_df, "order_id", "left_anti"
    ).unionByName(new_matches_df)
    stale_placeholders_df = existing_df.filter("event_id IS NULL").join(
        matched_ids_df, "order_id", "left_semi"
    )
    writes = [
        partial(matches_table.revise, txn, batch_id, upserts_df, stale_placeholders_df),
        partial(
            txn.append,
            PURCHASES_TABLE,
            new_events_df,
            period_partition("event_at", period),
        ),
    ]
    run_in_parallel(txn.layer.spark, writes)


def _join_within_interval(
    orders_df: DataFrame, events_df: DataFrame, minutes: int
) -> DataFrame:
    """Run a range join as an equi-join on customer and time bucket.

    Buckets are ``minutes`` wide, so each order only needs to check its own bucket and the two adjacent ones.
    """
    order_bucket = time_slot("ordered_at", minutes)
    exploded_orders_df = orders_df.dropna().withColumn(
        "slot", explode(sequence(order_bucket - 1, order_bucket + 1))
    )
    bucketed_events_df = events_df.withColumn("slot", time_slot("event_at", minutes))
    candidates_df = join_many_to_many(
        exploded_orders_df,
        bucketed_events_df,
        ["user_id", "slot"],
        spread_by=("order_id", "event_id"),
    )
    return candidates_df.filter(
        f"abs(event_at - ordered_at) <= INTERVAL {minutes} MINUTES"
    ).drop("slot")
