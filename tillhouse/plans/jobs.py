"""Jobs for ingesting, batching and transferring the shop's tables.

A job reads either the layer or directory of Parquet tables at ``data_dir``, or the CSV files at ``source`` (a single
delivery or a directory of deliveries). Jobs that persist tables write to the ``output`` layer, which defaults to a new
directory under ``spark.checkpoint.dir``. Appends and merges update existing tables in ``output`` and seed missing ones
from ``data_dir``. ``headerless`` is a file name pattern matching CSV files that have no header row.
"""

from __future__ import annotations

import json
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import schema
from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators.frames import create_literal_frame, select_columns, union_all
from tillhouse.plans import (
    append,
    batches,
    bootstrap,
    incremental,
    inventory,
    single_files,
)
from tillhouse.plans.batches import DEFAULT_BATCH_SIZE
from tillhouse.plans.target import TargetTables
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.database import Database
from tillhouse.sources.landing import open_landing
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import Shop, open_shop
from tillhouse.sources.sql import run_sql

BATCH_REPORT_TABLE = "batch_report"

_BATCH_FEED = {
    schema.USERS: "batch_users",
    schema.ORDERS: "batch_orders",
    schema.ITEMS: "batch_items",
    schema.EVENTS: "batch_events",
}
_BATCH_TARGETS = [schema.PRODUCTS, schema.UNITS, *_BATCH_FEED]

ORDERS_BY_COUNTRY_AND_STATUS = """
    WITH per_user AS (
        SELECT user_id, status, count(*) AS orders, count_if(created_at <= :cutoff) AS early_orders
        FROM shop_orders
        GROUP BY user_id, status
    )
    SELECT u.country, o.status,
           sum(o.orders) AS order_count,
           sum(o.early_orders) AS orders_until_cutoff,
           sum(IF(contains(u.last_name, :mark), o.orders, 0)) AS marked_orders
    FROM per_user o LEFT JOIN shop_users u ON u.id = o.user_id
    GROUP BY u.country, o.status
"""


def audit_files(
    spark: SparkSession,
    source: str,
    strict: bool = False,
    headerless: str | None = None,
) -> DataFrame:
    """Audit the files delivered for each required table. With ``strict``, raise an error listing any missing tables."""
    landing = open_landing(spark, source, headerless)
    if strict:
        bootstrap.require_complete(landing)
    return bootstrap.audit_deliveries(landing)


def bootstrap_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = True,
    headerless: str | None = None,
) -> DataFrame:
    """Atomically load all seven tables into an empty raw layer."""
    return bootstrap.bootstrap(
        open_landing(spark, source, headerless), Layer(spark, output), strict=strict
    )


def load_files(
    spark: SparkSession,
    source: str,
    tables: str,
    output: str | None = None,
    headerless: str | None = None,
) -> DataFrame:
    """Append a table group ('master' or 'transaction') or a comma-separated list of tables to a raw layer."""
    selection = tables.split(",") if "," in tables else tables
    findings = bootstrap.load_tables(
        open_landing(spark, source, headerless), Layer(spark, output), selection
    )
    return create_literal_frame(
        spark, map(astuple, findings), bootstrap.FINDING_COLUMNS
    )


def load_each_file(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    headerless: str | None = None,
) -> DataFrame:
    """Load each new file that passes schema validation and return a per-file report. Keys are not validated."""
    return single_files.load_each_file(
        open_landing(spark, source, headerless), Layer(spark, output)
    )


def user_batches(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Assign each user an offset and a batch number in signup order."""
    return batches.assign_user_batches(
        open_shop(spark, data_dir).users.select("id", "created_at", "email"), batch_size
    )


def batch_ledger(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the size, end offset and signup time range of each user batch."""
    return batches.build_ledger(
        batches.assign_user_batches(
            open_shop(spark, data_dir).users.select("id", "created_at"), batch_size
        )
    )


def batch_extract(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """List the orders, items and events in each user batch, in deterministic order."""
    return batches.extract_positions(open_shop(spark, data_dir), batch_size)


def orders_by_users(
    spark: SparkSession, data_dir: str, offset: int = 0, size: int | None = None
) -> DataFrame:
    """Return full order records for all known users, or one page of users, in chronological order."""
    shop = open_shop(spark, data_dir)
    return batches.get_orders_for_users(shop.orders, _user_ids(shop, offset, size))


def order_items_by_orders(
    spark: SparkSession, data_dir: str, offset: int = 0, size: int | None = None
) -> DataFrame:
    """Return full item records for the orders of all known users, or one page of users, sorted by order."""
    shop = open_shop(spark, data_dir)
    orders = batches.get_orders_for_users(shop.orders, _user_ids(shop, offset, size))
    return batches.get_items_for_orders(shop.items, orders.select("order_id"))


def events_by_users(
    spark: SparkSession, data_dir: str, offset: int = 0, size: int | None = None
) -> DataFrame:
    """Return full event records for all known users, or one page of users, in chronological order."""
    shop = open_shop(spark, data_dir)
    return batches.get_events_for_users(shop.events, _user_ids(shop, offset, size))


def inventory_until(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all inventory received up to ``cutoff``, numbered in order of receipt."""
    return batches.get_units_received_by(open_shop(spark, data_dir).units, cutoff)


def check_sold_once(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the batches in which a unit is sold more than once or an item references no unit."""
    shop = open_shop(spark, data_dir)
    users = batches.assign_user_batches(
        shop.users.select("id", "created_at"), batch_size
    )
    return batches.sold_once_violations(
        batches.batch_items(shop.items, batches.batch_orders(shop.orders, users))
    )


def rows_left_behind(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the orders, items and events that belong to no user batch, and list each with its exclusion reason."""
    unbatched = incremental.store_unbatched_rows(
        open_shop(spark, data_dir), Layer(spark, output)
    )
    return union_all(
        select_columns(
            df, table_name=lit(table.name), row_id=table.key, reason="reason"
        )
        for table, df in unbatched.items()
    )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "operational",
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the next user batches into the operational layer and return row counts for all batches loaded so far."""
    layer = Layer(spark, output)
    incremental.IncrementalLoad(
        open_shop(spark, data_dir), layer, name, batch_size, strict
    ).run(max_batches)
    return incremental.count_rows_per_batch(layer)


def load_progress(
    spark: SparkSession, layer: str, name: str = "operational", reset: bool = False
) -> DataFrame:
    """Return the progress of a named incremental load, clearing it first if ``reset`` is set."""
    target = Layer(spark, layer)
    if reset:
        incremental.reset_progress(target, name)
    return create_literal_frame(
        spark,
        [astuple(incremental.get_progress(target, name))],
        incremental.PROGRESS_SCHEMA,
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Complete the operational load, store unbatched rows and reconcile the result against the raw tables."""
    shop = open_shop(spark, data_dir)
    layer = Layer(spark, output)
    incremental.IncrementalLoad(shop, layer, "operational").run()
    incremental.store_unbatched_rows(shop, layer)
    return incremental.reconcile(shop, layer)


def incremental_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Interrupt, restart, rerun and reset a batch load, reporting progress and row counts at each stage."""
    return incremental.recovery_drill(open_shop(spark, data_dir), Layer(spark, output))


def incremental_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Apply all user batches to the operational inventory only. Each unit is inserted and marked sold at most once."""
    shop = open_shop(spark, data_dir)
    with Layer(spark, output).transaction() as txn, scratch_scope(spark):
        users = batches.assign_user_batches(
            shop.users.select("id", "created_at"), batch_size
        )
        items = shop.items.select(
            "id", "order_id", "user_id", "product_id", "inventory_item_id", "created_at"
        )
        items = materialize(
            batches.batch_items(items, batches.batch_orders(shop.orders, users))
        )
        valid_items = materialize(
            inventory.with_rejection_reasons(shop, items, users).filter(
                col("reasons") == ""
            )
        )
        inventory.advance_inventory(
            txn,
            inventory.units_due(shop.units, batches.build_ledger(users), valid_items),
            valid_items,
        )
    return txn.read(inventory.STOCK_TABLE).select(
        "id", "product_id", "loaded_batch", "sold_at", "sold_batch"
    )


def append_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append order feed batches to the orders table, rejecting any batch that contains a key violation."""
    shop = open_shop(spark, data_dir)
    layer = _seed_layer(Layer(spark, output), shop, [schema.ORDERS])
    outcomes = append.append_batches(
        layer, {schema.ORDERS.name: shop["order_feed"]}, parents=shop
    )
    return (
        _build_batch_report(spark, outcomes)
        .withColumnRenamed("orphans", "unknown_users")
        .drop("table_name", "bad_sales")
    )


def append_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically append each batch of related users, orders, items and events."""
    shop = open_shop(spark, data_dir)
    layer = _seed_layer(Layer(spark, output), shop, _BATCH_TARGETS)
    return _build_batch_report(
        spark, append.append_batches(layer, _batch_feed(shop))
    ).drop("bad_sales")


def apply_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert required units, append rows and mark units sold in one commit per batch, then return the inventory."""
    shop = open_shop(spark, data_dir)
    layer = _seed_layer(Layer(spark, output), shop, _BATCH_TARGETS)
    outcomes = append.append_batches(
        layer, _batch_feed(shop), units=shop["inventory_feed"]
    )
    layer.publish(BATCH_REPORT_TABLE, _build_batch_report(spark, outcomes))
    units = inventory.get_unit_history(TargetTables(layer.transaction()))
    return units.select(
        "id", "product_id", "created_at", "sold_at", "loaded_batch", "sold_batch"
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an insert-only merge of the inventory feed into the stock table, leaving existing units unchanged."""
    shop = open_shop(spark, data_dir)
    with Layer(spark, output).transaction() as txn:
        target = TargetTables(txn, start_from=shop)
        existing = target.read(schema.UNITS)
        inserted = inventory.merge_feed(target, shop["inventory_feed"])
    return union_all(
        [
            existing.withColumn("inserted", lit(False)),
            inserted.withColumn("inserted", lit(True)),
        ]
    )


def mark_inventory_sold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill null ``sold_at`` values on stored units with the timestamp of each unit's first order item."""
    shop = open_shop(spark, data_dir)
    with Layer(spark, output).transaction() as txn:
        target = TargetTables(txn, start_from=shop)
        inventory.mark_sold(target, shop.items)
    return inventory.get_unit_history(target).select(
        "id", "product_id", "created_at", "sold_at", "marked_by"
    )


def database_transfer(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = schema.ITEMS.name,
) -> DataFrame:
    """Append a table to a JDBC database and read it back. Use an embedded database if ``url`` is not given."""
    database = Database(spark, url) if url else Database.embedded(spark)
    database.append(schema.table_named(table), open_shop(spark, data_dir)[table])
    return database.read(schema.table_named(table))


def sql(
    spark: SparkSession, data_dir: str, statement: str, parameters: str = "[]"
) -> DataFrame:
    """Run SQL against a layer's tables. ``parameters`` is a JSON object for :name placeholders or an array for ?."""
    return run_sql(spark, data_dir, statement, json.loads(parameters))


def sql_query(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_AS_OF,
    mark: str = "'",
) -> DataFrame:
    """Count orders by country and status, binding ``cutoff`` and the last name substring ``mark`` as SQL parameters."""
    return run_sql(
        spark, data_dir, ORDERS_BY_COUNTRY_AND_STATUS, {"cutoff": cutoff, "mark": mark}
    )


def _seed_layer(layer: Layer, shop: Shop, tables: list[schema.Table]) -> Layer:
    if not all(table.name in layer.snapshot().tables for table in tables):
        with layer.transaction() as txn:
            TargetTables(txn, start_from=shop).seed(tables)
    return layer


def _batch_feed(shop: Shop) -> dict[str, DataFrame]:
    return {table.name: shop[feed] for table, feed in _BATCH_FEED.items()}


def _build_batch_report(
    spark: SparkSession, outcomes: list[append.AppendResult]
) -> DataFrame:
    return create_literal_frame(
        spark, map(astuple, outcomes), append.APPEND_RESULT_SCHEMA
    )


def _user_ids(shop: Shop, offset: int, size: int | None) -> DataFrame:
    is_paginated = offset > 0 or size is not None
    return (
        batches.get_user_page(shop.users, offset, size) if is_paginated else shop.users
    ).select("id")
