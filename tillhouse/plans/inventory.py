"""Maintain the inventory table: each unit is inserted once, and its ``sold_at`` timestamp is write-once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    min_by,
    when,
)

from tillhouse import schema
from tillhouse.functions.times import time_literal
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.keys import select_new_rows, fill_nulls_by_key
from tillhouse.operators.ordering import with_running_count
from tillhouse.operators.skew import is_broadcastable, lookup_join_all
from tillhouse.plans.batches import filter_by_keys
from tillhouse.plans.target import TargetTables
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Transaction
from tillhouse.sources.partitions import id_bucket_partition, get_candidate_buckets
from tillhouse.sources.shop import Shop

STOCK_TABLE = schema.UNITS.name
KEYLESS_UNITS_TABLE = "keyless_inventory_items"
INSERTED_UNITS_TABLE = "inserted_units"
SALE_MARKS_TABLE = "sale_marks"

# Up to this many batches, cutoffs are inlined as literals; above it, a distributed sort is used.
_BATCH_COUNT_THRESHOLD = 32


def merge_feed(target: TargetTables, feed: DataFrame) -> DataFrame:
    """Insert and return the feed's units that are not yet in the stock table. Rows with a null id are quarantined.

    Units are deduplicated by id, keeping the earliest ``created_at``. Only new units are written.
    """
    txn = target.change
    null_id_rows = feed.filter("id IS NULL").select(*schema.UNITS.columns)
    null_id_rows = (
        null_id_rows.exceptAll(txn.read(KEYLESS_UNITS_TABLE))
        if KEYLESS_UNITS_TABLE in txn.tables
        else null_id_rows
    )
    writes = [
        lambda: _insert_if_absent(target, feed),
        lambda: txn.append(KEYLESS_UNITS_TABLE, null_id_rows),
    ]
    return run_in_parallel(target.spark, writes)[0]


def sale_marks(items: DataFrame) -> DataFrame:
    """Return ``sold_at`` per unit ``id`` from its lowest-id item with a timestamp (``marked_by``), ignoring status."""
    timestamped_items = items.filter(
        "inventory_item_id IS NOT NULL AND created_at IS NOT NULL"
    )
    sales = aggregate_by(
        timestamped_items,
        "inventory_item_id",
        sold_at=min_by("created_at", "id"),
        marked_by=F.min("id"),
    )
    return sales.withColumnRenamed("inventory_item_id", "id")


def mark_sold(
    target: TargetTables, items: DataFrame, batch_no: int | None = None
) -> None:
    """Fill null ``sold_at`` values of stored units from the items' ``sale_marks``, leaving other columns unchanged.

    Applied updates are logged in the ``sale_marks`` table.
    """
    unsold_ids = target.read(schema.UNITS).filter("sold_at IS NULL").select("id")
    new_sales = (
        sale_marks(items)
        .join(unsold_ids, "id")
        .withColumn("sold_batch", lit(batch_no).cast("bigint"))
    )
    updates = target.log(SALE_MARKS_TABLE, new_sales).select("id", "sold_at")
    target.update(
        schema.UNITS,
        updates,
        lambda units: fill_nulls_by_key(units, updates, "id", "sold_at"),
    )


def apply_sales(
    target: TargetTables, items: DataFrame, source_units: DataFrame, batch_no: int
) -> None:
    """Insert and log any missing source units referenced by a batch's items, then record the batch's sales."""
    inserted = _insert_if_absent(
        target,
        filter_by_keys(
            source_units, schema.UNITS, "id", items.select("inventory_item_id")
        ),
    )
    target.log(
        INSERTED_UNITS_TABLE,
        select_columns(inserted, "id", loaded_batch=lit(batch_no).cast("bigint")),
    )
    mark_sold(target, items, batch_no)


def get_unit_history(target: TargetTables) -> DataFrame:
    """Return stored units with ``loaded_batch``, ``marked_by`` and ``sold_batch`` from the merge logs, or null."""
    insert_log = target.logged(INSERTED_UNITS_TABLE, "id bigint, loaded_batch bigint")
    sale_log = target.logged(
        SALE_MARKS_TABLE, "id bigint, marked_by bigint, sold_batch bigint"
    )
    return (
        target.read(schema.UNITS)
        .join(insert_log, "id", "left")
        .join(sale_log, "id", "left")
    )


def with_rejection_reasons(
    raw: Shop, numbered_items: DataFrame, numbered_users: DataFrame
) -> DataFrame:
    """Add comma-separated ``reasons`` an item would violate the operational layer's key constraints; empty if valid.

    ``numbered_users`` must contain all users, including those in earlier and later batches.
    """
    sale_keys = ["batch_number", "inventory_item_id"]
    sales = aggregate_by(
        numbered_items, *sale_keys, _first_item=F.min("id"), _sales=count("*")
    )
    duplicate_sales = sales.filter("_sales > 1 AND inventory_item_id IS NOT NULL")
    # Materializing provides size statistics, so a small result is broadcast, which avoids shuffling all items.
    duplicate_sales = (
        duplicate_sales
        if is_broadcastable(duplicate_sales)
        else materialize(duplicate_sales)
    )
    parents = {
        "inventory_item_id": select_columns(
            raw.units, inventory_item_id="id", _unit_known=lit(True)
        ),
        "product_id": select_columns(
            raw.products, product_id="id", _product_known=lit(True)
        ),
        "user_id": select_columns(
            numbered_users, user_id="id", _user_batch="batch_number"
        ),
    }
    lookups = [
        (duplicate_sales, sale_keys),
        *((parent, [column]) for column, parent in parents.items()),
    ]
    joined = lookup_join_all(numbered_items, lookups, spread_by="id")

    rejection_rules = {
        "null_unit": "inventory_item_id IS NULL",
        "unknown_unit": "inventory_item_id IS NOT NULL AND _unit_known IS NULL",
        "unit_sold_twice": "id > _first_item",
        "unknown_product": "product_id IS NOT NULL AND _product_known IS NULL",
        "user_not_loaded": "user_id IS NOT NULL AND (_user_batch IS NULL OR _user_batch > batch_number)",
    }
    reasons = concat_ws(
        ",",
        *(
            when(expr(condition), reason)
            for reason, condition in rejection_rules.items()
        ),
    )
    return select_columns(joined, *numbered_items.columns, reasons=reasons)


def units_due(raw_units: DataFrame, ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Return the units to insert as unsold for consecutive batches, with the first eligible batch as ``loaded_batch``.

    A unit is eligible if the batch's ``items`` reference it or it was received by the batch's latest signup time.
    """
    referenced_units = select_columns(items, "batch_number", id="inventory_item_id")
    first_batches = aggregate_by(
        union_all([referenced_units, _first_eligible_batch(raw_units, ledger)]),
        "id",
        first=F.min("batch_number"),
    )
    unsold = raw_units.withColumn("sold_at", lit(None).cast(schema.TIME))
    return select_columns(
        unsold.join(first_batches, "id"),
        *unsold.columns,
        loaded_batch="first",
        sold_batch=lit(None).cast("bigint"),
    )


def advance_inventory(txn: Transaction, units: DataFrame, items: DataFrame) -> None:
    """Merge consecutive batches into the stored inventory at once, with the same result as applying them sequentially.

    Their ``units_due`` are inserted if absent. Their items set ``sold_at`` only where it is null, so the first batch
    takes precedence over the earliest timestamp. Only id buckets in which an existing unit is sold are rewritten.
    """
    timestamped_items = select_columns(
        items.filter("created_at IS NOT NULL"),
        "batch_number",
        "created_at",
        id="inventory_item_id",
    )
    sales = aggregate_by(
        timestamped_items,
        "id",
        sold_at=min_by("created_at", "batch_number"),
        sold_batch=F.min("batch_number"),
    )
    affected_buckets = set()
    if txn.labels(STOCK_TABLE):
        incoming_ids = materialize(units.select("id"))
        sales = materialize(sales)
        lookup_ids = incoming_ids.union(sales.select("id"))
        stored_units = txn.read(
            STOCK_TABLE, get_candidate_buckets(txn, STOCK_TABLE, lookup_ids, "id")
        ).select("id", "sold_at")
        existing_ids = materialize(
            stored_units.select("id").join(incoming_ids, "id", "left_semi")
        )
        affected_buckets = get_candidate_buckets(
            txn,
            STOCK_TABLE,
            stored_units.filter("sold_at IS NULL").join(sales, "id", "left_semi"),
            "id",
        )
        units = txn.read(STOCK_TABLE, affected_buckets).unionByName(
            units.join(existing_ids, "id", "left_anti")
        )
    updated_units = fill_nulls_by_key(
        units, sales, "id", "sold_at", sort_by=id_bucket_partition("id")
    )
    txn.replace(
        STOCK_TABLE,
        updated_units,
        id_bucket_partition("id"),
        affected_buckets,
        gather=False,
    )


def _insert_if_absent(target: TargetTables, offered: DataFrame) -> DataFrame:
    return target.append(
        schema.UNITS,
        select_new_rows(
            target.read(schema.UNITS), offered, "id", prefer=["created_at"]
        ),
    )


def _first_eligible_batch(units: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the first batch whose latest signup is at or after each unit's receipt time. Unmatched units are dropped."""
    cutoffs = select_columns(
        ledger, "batch_number", created_at="batch_max_created_at"
    ).filter("created_at IS NOT NULL")
    receipts = units.select("id", "created_at").filter("created_at IS NOT NULL")
    first_cutoffs = cutoffs.orderBy("batch_number").take(_BATCH_COUNT_THRESHOLD + 1)
    if len(first_cutoffs) <= _BATCH_COUNT_THRESHOLD:
        batch_exprs = (
            when(col("created_at") <= time_literal(cutoff), batch_number)
            for batch_number, cutoff in first_cutoffs
        )
        return select_columns(
            receipts,
            "id",
            batch_number=coalesce(*batch_exprs, lit(None).cast("bigint")),
        ).dropna()

    # Cutoffs are non-decreasing across batches, so a unit skips exactly the batches whose cutoffs sort before it.
    receipts = receipts.filter(
        col("created_at") <= cutoffs.agg(F.max("created_at")).scalar()
    )
    sort_order = ["created_at", asc_nulls_first("batch_number"), "id"]
    timeline = with_running_count(
        union_all([receipts, cutoffs]), sort_order, isnull("id"), "skipped"
    )
    return select_columns(
        timeline.filter("id IS NOT NULL"),
        "id",
        batch_number=col("skipped") + first_cutoffs[0].batch_number,
    )
