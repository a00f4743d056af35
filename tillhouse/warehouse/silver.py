"""The silver layer: joined and aggregated tables for downstream analyses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import to_amount, zero_if_null
from tillhouse.functions.times import is_before, calendar_days
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.skew import lookup_join, lookup_join_all
from tillhouse.sources.shop import Shop

FULFILMENT_TIMES = ("shipped_at", "delivered_at", "returned_at")


def snapshot_before(shop: Shop, cutoff: datetime) -> Shop:
    """Return a point-in-time snapshot of the shop just before ``cutoff``.

    Only rows created before the cutoff are kept, and fulfilment timestamps at or after it are set to null. Products
    and warehouses have no timestamps, so they are not filtered.
    """

    def read_table(table: str) -> DataFrame:
        df = shop[table]
        masked = {
            name: when(is_before(name, cutoff), col(name))
            for name in FULFILMENT_TIMES
            if name in df.columns
        }
        return (
            df.filter(is_before("created_at", cutoff)).withColumns(masked)
            if "created_at" in df.columns
            else df
        )

    return Shop(read_table, shop.scope)


def with_product(
    items: DataFrame, products: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given product columns onto order items."""
    return lookup_join(
        items,
        select_columns(products, *columns, product_id="id"),
        "product_id",
        how,
        spread_by="id",
    )


def with_warehouse(
    items: DataFrame, units: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the ``warehouse_id`` of each order item's inventory unit, or null if no unit matches."""
    unit_warehouses = select_columns(
        units, inventory_item_id="id", warehouse_id="product_distribution_center_id"
    )
    return lookup_join(
        items, unit_warehouses, "inventory_item_id", spread_by="id", keys_from=keys_from
    )


def margin() -> Column:
    """Return an item's ``sale_price`` minus its product's ``cost``, or null if either is null."""
    return col("sale_price") - col("cost")


def sales(shop: Shop) -> DataFrame:
    """Return one row per order item, left-joined to its order, customer, product, inventory unit and warehouse."""
    scope = shop.scope
    item_columns = [
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        "status",
        "created_at",
        "sale_price",
    ]
    orders = select_columns(
        shop.orders,
        *scope,
        "order_id",
        order_status="status",
        order_created_at="created_at",
    )
    users = select_columns(shop.users, *scope, "country", "age", "gender", user_id="id")
    products = select_columns(
        shop.products, *scope, "category", "brand", "cost", product_id="id"
    )
    units = select_columns(
        shop.units,
        *scope,
        inventory_item_id="id",
        unit_received_at="created_at",
        warehouse_id="product_distribution_center_id",
    )
    warehouses = select_columns(
        shop.warehouses, *scope, warehouse_id="id", warehouse_name="name"
    )

    lookups = {
        "order_id": orders,
        "user_id": users,
        "inventory_item_id": units,
        "product_id": products,
    }
    joined = lookup_join_all(
        shop.items,
        [(lookup, [*scope, key]) for key, lookup in lookups.items()],
        spread_by="id",
    )
    joined = lookup_join(joined, warehouses, [*scope, "warehouse_id"], spread_by="id")
    return joined.select(
        *scope,
        col("id").alias("order_item_id"),
        *item_columns,
        *(
            "order_status",
            "order_created_at",
            "country",
            "age",
            "gender",
            "category",
            "brand",
        ),
        col("cost").alias("product_cost"),
        *("unit_received_at", "warehouse_id", "warehouse_name"),
        retail.is_sale().alias("is_sale"),
        margin().alias("margin"),
    )


def unit_lifecycles(units: DataFrame, items: DataFrame, as_of: datetime) -> DataFrame:
    """Return each unit's lifecycle ``stage`` ('available' to 'returned') and stage timestamps just before ``as_of``.

    A claim is a non-cancelled order item that references the unit. The purchase and fulfilment timestamps come from
    the latest claim, with ties broken by the highest id.
    """

    def mask_future_timestamp(column: str) -> Column:
        return when(is_before(column, as_of), col(column))

    claims = items.filter(
        is_before("created_at", as_of)
        & retail.not_cancelled()
        & isnotnull("inventory_item_id")
    )
    latest = F.max(struct("created_at", "id", *FULFILMENT_TIMES))
    claims_by_unit = aggregate_by(
        claims, col("inventory_item_id").alias("unit"), claims=count("*"), claim=latest
    )
    lifecycles = select_columns(
        units.filter(is_before("created_at", as_of)).join(
            claims_by_unit, col("id") == col("unit"), "left"
        ),
        inventory_item_id="id",
        product_id="product_id",
        warehouse_id="product_distribution_center_id",
        cost="cost",
        received_at="created_at",
        claims=zero_if_null("claims"),
        order_item_id="claim.id",
        purchased_at="claim.created_at",
        sold_at=mask_future_timestamp("sold_at"),
        **{name: mask_future_timestamp(f"claim.{name}") for name in FULFILMENT_TIMES},
    )
    stages = ("returned", "delivered", "shipped", "sold", "purchased")
    reached_stages = (when(isnotnull(f"{stage}_at"), stage) for stage in stages)
    return lifecycles.withColumn("stage", coalesce(*reached_stages, lit("available")))


def visits(events: DataFrame, **first_event_columns: Column | str) -> DataFrame:
    """Aggregate events to one row per session. ``first_event_columns`` adds columns from the session's first event.

    Every column uses partial aggregation before the shuffle, so a session may be of any length, and Spark prunes
    the aggregates that a caller does not select.
    """
    sort_key = struct(*retail.visit_order())
    return aggregate_by(
        events.filter("session_id IS NOT NULL"),
        "session_id",
        user_id=min_by("user_id", when(col("user_id").isNotNull(), sort_key)),
        started_at=F.min("created_at"),
        ended_at=F.max("created_at"),
        event_count=count("*"),
        traffic_source=min_by("traffic_source", sort_key),
        browser=min_by("browser", sort_key),
        landing_uri=min_by("uri", sort_key),
        exit_uri=max_by("uri", sort_key),
        product_views=count_if(retail.is_event(retail.PRODUCT_VIEW)),
        carted=bool_or(retail.is_event(retail.CART)),
        purchased=bool_or(retail.is_event(retail.PURCHASE)),
        **{
            name: min_by(column, sort_key)
            for name, column in first_event_columns.items()
        },
    )


def customer_features(shop: Shop, as_of: datetime) -> DataFrame:
    """Compute point-in-time features for each customer at ``as_of``. Later activity, including returns, is ignored.

    The columns that start with ``recent`` cover the last 90 days.
    """
    is_eligible = is_before("created_at", as_of) & col("user_id").isNotNull()
    is_recent = ~is_before("created_at", as_of - timedelta(days=90))
    is_returned = coalesce(is_before("returned_at", as_of), lit(False))
    orders = aggregate_by(
        shop.orders.filter(is_eligible & retail.not_cancelled()),
        "user_id",
        last_order_at=F.max("created_at"),
        orders=count("*"),
        recent_orders=count_if(is_recent),
    )
    items = aggregate_by(
        shop.items.filter(is_eligible & retail.not_cancelled()),
        "user_id",
        items=count("*"),
        returns=count_if(is_returned),
        kept_value=F.sum(when(~is_returned, col("sale_price"))),
    )
    sessions = aggregate_by(
        shop.events.filter(is_eligible),
        "user_id",
        "session_id",
        created_at=F.max("created_at"),
    )
    sessions = aggregate_by(
        sessions.filter("session_id IS NOT NULL"),
        "user_id",
        last_seen_at=F.max("created_at"),
        sessions=count("*"),
        recent_visits=count_if(is_recent),
    )
    users = select_columns(
        shop.users.filter(is_before("created_at", as_of)), "created_at", user_id="id"
    )
    return select_columns(
        users.join(orders, "user_id", "left")
        .join(items, "user_id", "left")
        .join(sessions, "user_id", "left"),
        "user_id",
        tenure_days=calendar_days("created_at", as_of),
        recency_days=calendar_days("last_order_at", as_of),
        order_count=zero_if_null("orders"),
        item_count=zero_if_null("items"),
        returned_items=zero_if_null("returns"),
        spend=to_amount("kept_value"),
        visits=zero_if_null("sessions"),
        days_since_visit=calendar_days("last_seen_at", as_of),
        recent_orders=zero_if_null("recent_orders"),
        recent_visits=zero_if_null("recent_visits"),
    )
