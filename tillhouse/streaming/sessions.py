"""Sessionize each customer's events by inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit, when

from tillhouse.functions import retail
from tillhouse.functions.times import time_slot
from tillhouse.operators.frames import aggregate_by, union_all
from tillhouse.scratch import materialize
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.partitions import period_partition, collect_partition_labels
from tillhouse.sources.revised import MergeOnReadTable
from tillhouse.streaming.runner import LayerStream

SESSIONS_TABLE = "sessions"


def track_sessions(
    events: DataFrame, layer: Layer, gap_minutes: int = 30, period: str = "day"
) -> LayerStream:
    """Incrementally update each customer's sessions. Only a gap longer than ``gap_minutes`` starts a new session.

    The outcome is 'purchased' with a purchase event, 'abandoned' with a cart event but no purchase, else 'browsed'.
    """

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        fragments = materialize(
            _build_session_fragments(batch, gap_minutes), layer.spark
        )
        _merge_into_stored(
            txn, batch_id, fragments, expr(f"INTERVAL {gap_minutes} MINUTES"), period
        )

    valid_events = events.dropna(subset=["user_id", "created_at"]).select(
        "user_id", "created_at", "event_type"
    )
    return LayerStream(
        SESSIONS_TABLE,
        valid_events,
        layer,
        process_batch,
        {"gap_minutes": gap_minutes, "period": period},
    )


def _build_session_fragments(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of ``gap_minutes``, which cannot span two sessions.

    This limits skew: downstream row counts per user are bounded by the time range rather than by event volume.
    """
    fragments = aggregate_by(
        events,
        "user_id",
        time_slot("created_at", gap_minutes).alias("slot"),
        started_at=F.min("created_at"),
        ended_at=F.max("created_at"),
        event_count=count("*"),
        outcome=_session_outcome(
            retail.is_event(retail.PURCHASE), retail.is_event(retail.CART)
        ),
    )
    return fragments.drop("slot")


def _merge_into_stored(
    txn: Transaction, batch_id: int, fragments: DataFrame, gap: Column, period: str
) -> None:
    """Merge new fragments into the stored sessions.

    Partitioning by end time allows pruning: a fragment cannot extend a session that ended more than ``gap`` before it.
    """
    sessions = MergeOnReadTable(
        SESSIONS_TABLE, ["user_id", "ended_at"], period_partition("ended_at", period)
    )
    stored_partitions = sessions.labels(txn)
    start_partitions = (
        collect_partition_labels(
            fragments, period_partition(col("started_at") - gap, period)
        )
        if stored_partitions
        else set()
    )
    candidate_partitions = [
        label
        for label in stored_partitions
        if start_partitions and label >= min(start_partitions)
    ]
    stored_sessions = sessions.read(txn, candidate_partitions, like=fragments).join(
        fragments, "user_id", "left_semi"
    )
    sessionized = _assign_changed_sessions(
        union_all([fragments, stored_sessions.withColumn("stored", lit(True))]), gap
    )
    sessionized = materialize(sessionized) if candidate_partitions else sessionized
    merged = aggregate_by(
        sessionized,
        "user_id",
        "session",
        started_at=F.min("started_at"),
        ended_at=F.max("ended_at"),
        event_count=F.sum("event_count"),
        outcome=_session_outcome(
            col("outcome") == "purchased", col("outcome") == "abandoned"
        ),
    )
    sessions.revise(
        txn,
        batch_id,
        merged.drop("session"),
        sessionized.filter("stored").select(*fragments.columns),
    )


def _assign_changed_sessions(fragments: DataFrame, gap: Column) -> DataFrame:
    """Assign one ``session`` number to a user's fragments within ``gap`` of each other, and drop unchanged sessions."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = fragments.withColumn(
        "opens", col("started_at") > active_until + gap
    )
    sessionized = with_start_flag.withColumn(
        "session", count_if("opens").over(user_window)
    )
    has_new_fragment = bool_or(isnull("stored")).over(
        Window.partitionBy("user_id", "session")
    )
    return sessionized.withColumn("changed", has_new_fragment).filter("changed")


def _session_outcome(is_purchase: Column, is_cart: Column) -> Column:
    return (
        when(bool_or(is_purchase), "purchased")
        .when(bool_or(is_cart), "abandoned")
        .otherwise("browsed")
    )
