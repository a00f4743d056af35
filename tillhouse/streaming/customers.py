"""Incrementally load customers and their related records as user files arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse import schema
from tillhouse.functions.measures import to_amount, zero_if_null
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.keys import select_new_rows
from tillhouse.operators.skew import is_broadcastable
from tillhouse.plans import batches
from tillhouse.session import run_in_parallel
from tillhouse.sources.clustered import ClusteredCopies, fingerprint_tables
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.shop import Shop
from tillhouse.streaming.runner import LayerStream

ARRIVALS_TABLE = "arrival_ledger"

_PARENT_KEYS = {
    schema.ORDERS.name: "user_id",
    schema.ITEMS.name: "order_id",
    schema.EVENTS.name: "user_id",
}


def load_customers(users: DataFrame, raw: Shop, layer: Layer) -> LayerStream:
    """Append new users with their orders, order items and events, in one commit per micro-batch.

    The related rows must already be in ``raw`` when a user arrives. Previously loaded users are skipped.
    """

    def process_batch(txn: Transaction, batch: DataFrame, batch_id: int) -> None:
        existing_users = txn.read(schema.USERS.name, like=batch).select(*batch.columns)
        batch_number = lit(batch_id).cast("bigint")
        users_to_insert = select_new_rows(existing_users, batch, "id").withColumn(
            "batch_number", batch_number
        )
        new_users = txn.append(schema.USERS.name, users_to_insert)
        batch_stats = aggregate_by(
            new_users,
            batch_number=batch_number,
            user_rows=count("*"),
            batch_min_created_at=F.min("created_at"),
            batch_max_created_at=F.max("created_at"),
        )
        read_children = _make_child_reader(txn, raw)

        def append_sales() -> None:
            orders = batches.batch_orders(
                read_children(schema.ORDERS.name, new_users.select("id")), new_users
            )
            orders = txn.append(schema.ORDERS.name, orders)
            items = read_children(schema.ITEMS.name, orders.select("order_id"))
            txn.append(schema.ITEMS.name, batches.batch_items(items, orders))

        def append_events() -> None:
            txn.append(
                schema.EVENTS.name,
                batches.batch_events(
                    read_children(schema.EVENTS.name, new_users.select("id")), new_users
                ),
            )

        run_in_parallel(
            layer.spark,
            [
                append_sales,
                append_events,
                partial(txn.append, ARRIVALS_TABLE, batch_stats),
            ],
        )

    return LayerStream("customer_arrivals", users, layer, process_batch)


def count_rows_per_customer(layer: Layer) -> DataFrame:
    """Return each loaded user's order, item and event counts, total item value and batch number."""
    order_totals = aggregate_by(
        layer.read(schema.ITEMS.name),
        "order_id",
        items=count("*"),
        value=F.sum("sale_price"),
    )
    orders = layer.read(schema.ORDERS.name).join(order_totals, "order_id", "left")
    sales = aggregate_by(
        orders, "user_id", orders=count("*"), items=F.sum("items"), value=F.sum("value")
    )
    event_counts = aggregate_by(
        layer.read(schema.EVENTS.name), "user_id", events=count("*")
    )
    users = select_columns(
        layer.read(schema.USERS.name), "created_at", "batch_number", user_id="id"
    )
    return select_columns(
        users.join(sales, "user_id", "left").join(event_counts, "user_id", "left"),
        "user_id",
        "created_at",
        order_rows=zero_if_null("orders"),
        item_rows=zero_if_null("items"),
        event_rows=zero_if_null("events"),
        item_value=to_amount("value"),
        batch_number="batch_number",
    )


def _make_child_reader(
    txn: Transaction, raw: Shop
) -> Callable[[str, DataFrame], DataFrame]:
    """Return a function that reads a superset of a raw table's child rows for the given parent keys.

    Once large raw tables are unchanged across two consecutive batches, copies clustered by parent key are written, so
    that each batch can skip files outside its key ranges.
    """
    tables = {name: (raw[name], key) for name, key in _PARENT_KEYS.items()}
    state = {"raw_version": fingerprint_tables([raw[name] for name in tables])}
    unchanged, txn.progress["raw_tables"] = (
        txn.progress.get("raw_tables") == state,
        state,
    )
    if not unchanged or all(is_broadcastable(raw[name]) for name in tables):
        return lambda name, _: raw[name]
    copies = ClusteredCopies(txn.layer, ARRIVALS_TABLE)
    if copies.made_from() != state:
        copies.store(tables, state)
    return copies.around
