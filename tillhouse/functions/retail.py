"""Shared business definitions for sales, on-hand inventory and web events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, substring_index, trim

from tillhouse.functions.times import is_before

ORDER_STATUSES = ("Processing", "Shipped", "Complete", "Returned", "Cancelled")

PRODUCT_VIEW = "product"
CART = "cart"
PURCHASE = "purchase"


def not_cancelled() -> Column:
    """Match orders or items unless their status is 'cancelled', ignoring case and leading or trailing spaces."""
    return ~lower(trim("status")).eqNullSafe("cancelled")


def is_returned() -> Column:
    return col("returned_at").isNotNull()


def is_sale() -> Column:
    """Match order items that count toward revenue: neither cancelled nor returned."""
    return ~is_returned() & not_cancelled()


def on_hand(as_of: datetime) -> Column:
    """Match inventory units that were received before ``as_of`` and not sold by then."""
    return is_before("created_at", as_of) & (
        col("sold_at").isNull() | ~is_before("sold_at", as_of)
    )


def is_event(event_type: str) -> Column:
    return col("event_type").eqNullSafe(event_type)


def page() -> Column:
    """Return the event's URI without its query string."""
    return substring_index("uri", "?", 1)


def visit_order() -> list[Column]:
    """Return a visit's event sort keys: sequence number (nulls last), then id, as timestamps can be out of order."""
    nulls_last_sentinel = lit(2**31)
    return [
        coalesce(col("sequence_number").cast("bigint"), nulls_last_sentinel),
        col("id"),
    ]
