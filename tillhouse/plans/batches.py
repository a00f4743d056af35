"""Split the raw layer into batches of users with their related orders, items and events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnull, lit, when

from tillhouse import schema
from tillhouse.functions.times import time_literal
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.keys import find_missing_keys, require_no_violations
from tillhouse.operators.ordering import OrderedGroups, with_row_index
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop

DEFAULT_BATCH_SIZE = 5000

# Up to this many rows, pagination is cheaper as a top-k query, whose final stage holds offset + size rows in one task.
_SHALLOW_PAGE_ROWS = 100_000


def _time_sort_order(key: str) -> list[Column | str]:
    return [asc_nulls_last("created_at"), key]


def assign_user_batches(
    users: DataFrame,
    size: int = DEFAULT_BATCH_SIZE,
    first_offset: int = 0,
    first_batch: int = 1,
) -> DataFrame:
    """Add each user's ``user_offset`` in signup order (nulls last, then id) and their ``batch_number``.

    Batch ``first_batch`` starts at ``first_offset``; earlier users get lower batch numbers.
    """
    if size < 1:
        raise ValueError(f"the batch size must be positive, not {size}")
    relative_offset = f"(user_offset - {first_offset}L)"
    batch_number = expr(
        f"({relative_offset} - pmod({relative_offset}, {size}L)) div {size}L + {first_batch}L"
    )
    return with_row_index(users, _time_sort_order("id"), "user_offset").withColumn(
        "batch_number", batch_number
    )


def get_user_page(
    users: DataFrame, offset: int, size: int | None = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return up to ``size`` users (all if None) from ``offset`` in signup order. Pages past the end are empty."""
    if size is not None and offset + size <= _SHALLOW_PAGE_ROWS:
        return users.orderBy(*_time_sort_order("id")).offset(offset).limit(size)
    page_ids = with_row_index(
        users.select("id", "created_at"), _time_sort_order("id")
    ).filter(col("position") >= offset)
    if size is not None:
        page_ids = page_ids.filter(col("position") < offset + size)
    return users.join(page_ids.select("id"), "id", "left_semi").orderBy(
        *_time_sort_order("id")
    )


def build_ledger(numbered_users: DataFrame) -> DataFrame:
    """Build one ledger row per batch with its user count, exclusive end offset and signup time range."""
    return aggregate_by(
        numbered_users,
        "batch_number",
        user_rows=count("*"),
        last_user_offset=F.max("user_offset") + 1,
        batch_min_created_at=F.min("created_at"),
        batch_max_created_at=F.max("created_at"),
    )


def filter_by_keys(
    df: DataFrame, table: schema.Table, column: str, keys: DataFrame
) -> DataFrame:
    """Semi-join ``df`` on ``column`` against the single-column DataFrame ``keys``. The result is unordered."""
    non_null_rows = df.filter(col(column).isNotNull())
    distinct_keys = keys.toDF(column).distinct()
    return lookup_join(
        non_null_rows, distinct_keys, column, "left_semi", spread_by=table.key
    ).select(*df.columns)


def get_orders_for_users(orders: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return all orders for the given users, sorted by creation time and then id."""
    return filter_by_keys(orders, schema.ORDERS, "user_id", user_ids).orderBy(
        *_time_sort_order("order_id")
    )


def get_items_for_orders(items: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return all items for the given orders, sorted by order id and then item id."""
    return filter_by_keys(items, schema.ITEMS, "order_id", order_ids).orderBy(
        "order_id", "id"
    )


def get_events_for_users(events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return all events for the given users, sorted by creation time and then id. Anonymous events are excluded."""
    return filter_by_keys(events, schema.EVENTS, "user_id", user_ids).orderBy(
        *_time_sort_order("id")
    )


def get_units_received_by(units: DataFrame, cutoff: datetime) -> DataFrame:
    """Return units received at or before ``cutoff``, sold or not, with a 1-based ``row_position`` in receipt order."""
    received = units.filter(col("created_at") <= time_literal(cutoff))
    return select_columns(
        with_row_index(received, _time_sort_order("id")),
        *units.columns,
        row_position=col("position") + 1,
    )


def batch_orders(orders: DataFrame, numbered_users: DataFrame) -> DataFrame:
    """Return the orders for the given users, each with its user's ``batch_number``."""
    return _with_parent_batch(
        orders,
        schema.ORDERS,
        "user_id",
        select_columns(numbered_users, "batch_number", user_id="id"),
    )


def batch_events(events: DataFrame, numbered_users: DataFrame) -> DataFrame:
    """Return the events for the given users, each with its user's ``batch_number``."""
    return _with_parent_batch(
        events,
        schema.EVENTS,
        "user_id",
        select_columns(numbered_users, "batch_number", user_id="id"),
    )


def batch_items(items: DataFrame, numbered_orders: DataFrame) -> DataFrame:
    """Return the items for the given orders, each with its order's ``batch_number`` regardless of its own user id."""
    return _with_parent_batch(
        items,
        schema.ITEMS,
        "order_id",
        numbered_orders.select("order_id", "batch_number"),
    )


def extract_positions(shop: Shop, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Return each batched order, item and event's batch number and 1-based position within its table and batch."""
    users = assign_user_batches(shop.users.select("id", "created_at"), size)
    orders = materialize(
        batch_orders(shop.orders, users).select(
            "order_id", "created_at", "batch_number"
        )
    )
    items = batch_items(shop.items, orders)
    events = batch_events(shop.events, users)
    batched_rows = union_all(
        [
            select_columns(
                orders,
                "batch_number",
                "created_at",
                table_name=lit(schema.ORDERS.name),
                row_id="order_id",
            ),
            select_columns(
                items,
                "batch_number",
                "order_id",
                table_name=lit(schema.ITEMS.name),
                row_id="id",
            ),
            select_columns(
                events,
                "batch_number",
                "created_at",
                table_name=lit(schema.EVENTS.name),
                row_id="id",
            ),
        ]
    )
    extracts = OrderedGroups.of(
        materialize(batched_rows),
        ["table_name", "batch_number"],
        ["order_id", *_time_sort_order("row_id")],
    )
    return select_columns(
        extracts.rows,
        "table_name",
        "row_id",
        "batch_number",
        row_position=col("position") + 1,
    )


def left_behind(shop: Shop) -> dict[schema.Table, DataFrame]:
    """Return the full order, item and event rows that belong to no batch, each with a ``reason``."""
    user_ids = select_columns(shop.users, user_id="id")
    orders = _find_unbatched_rows(
        shop.orders,
        schema.ORDERS,
        "null_user",
        unknown_user=find_missing_keys(shop.orders, user_ids),
    )
    events = _find_unbatched_rows(
        shop.events,
        schema.EVENTS,
        "null_user",
        unknown_user=find_missing_keys(shop.events, user_ids),
    )
    unknown_order_ids = find_missing_keys(shop.items, shop.orders.select("order_id"))
    unbatched_order_ids = materialize(orders.select("order_id"))
    items = _find_unbatched_rows(
        shop.items,
        schema.ITEMS,
        "null_order",
        unknown_order=unknown_order_ids,
        order_left_behind=unbatched_order_ids,
    )
    return {schema.ORDERS: orders, schema.ITEMS: items, schema.EVENTS: events}


def sold_once_violations(numbered_items: DataFrame) -> DataFrame:
    """Find, per batch, units sold more than once ('repeated') and items with a null unit id ('null_unit')."""
    sales = aggregate_by(
        numbered_items,
        "batch_number",
        "inventory_item_id",
        item_rows=count("*"),
        first_item_id=F.min("id"),
    )
    violation = when(isnull("inventory_item_id"), "null_unit").when(
        col("item_rows") > 1, "repeated"
    )
    violations = sales.withColumn("violation", violation).filter(
        "violation IS NOT NULL"
    )
    return violations.select(
        "batch_number", "inventory_item_id", "violation", "item_rows", "first_item_id"
    )


def require_sold_once(numbered_items: DataFrame) -> None:
    """Raise ``ConstraintError`` if any batch has a ``sold_once_violations`` row."""
    require_no_violations(
        sold_once_violations(numbered_items),
        "a batch sells a unit twice or sells no unit",
    )


def _find_unbatched_rows(
    df: DataFrame, table: schema.Table, null_reason: str, **invalid_keys: DataFrame
) -> DataFrame:
    """Return rows whose foreign key is null or in ``invalid_keys``, which maps reasons to single-column DataFrames."""
    reasons = union_all(
        keys.withColumn("reason", lit(reason)) for reason, keys in invalid_keys.items()
    )
    join_key = reasons.columns[0]
    joined = lookup_join(df, reasons, join_key, spread_by=table.key)
    reason = when(isnull(join_key), null_reason).otherwise(col("reason"))
    return select_columns(joined, *table.columns, reason=reason).filter(
        "reason IS NOT NULL"
    )


def _with_parent_batch(
    df: DataFrame, table: schema.Table, column: str, parents: DataFrame
) -> DataFrame:
    non_null_rows = df.filter(col(column).isNotNull())
    return lookup_join(
        non_null_rows, parents, column, "inner", spread_by=table.key
    ).select(*df.columns, "batch_number")
