"""The gold layer: a sales fact table with customer, product, warehouse and date dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from tillhouse.functions.retail import is_sale
from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.keys import require_no_violations
from tillhouse.operators.skew import lookup_join_all
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.silver import with_warehouse

FACT_TABLE = "fact_sales"
DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_warehouse": "warehouse_key",
    "dim_date": "date_key",
}
UNKNOWN_MEMBER = -1


def fact_source(shop: Shop, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build only the silver sales columns the fact table needs, for use when no silver sales table is stored."""
    columns = (
        "order_id",
        "user_id",
        "product_id",
        "warehouse_id",
        "status",
        "created_at",
        "sale_price",
        *extra_columns,
    )
    return materialize(
        select_columns(
            with_warehouse(shop.items, shop.units),
            *columns,
            order_item_id="id",
            is_sale=is_sale(),
        )
    )


def star_tables(
    sales: DataFrame, shop: Shop, extra_columns: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return the fact and dimension tables by name. The fact table includes any ``extra_columns`` from ``sales``."""
    return {
        FACT_TABLE: _build_fact(sales, shop, extra_columns),
        **_build_dimensions(shop),
    }


def build_star(sales: DataFrame, shop: Shop, layer: Layer) -> None:
    """Atomically overwrite the star schema, committing only if every fact key matches exactly one dimension row.

    ``sales`` is the stored silver sales table or the result of ``fact_source``.
    """
    tables = star_tables(sales, shop)
    with layer.transaction() as txn:
        stored_tables = run_in_parallel(
            layer.spark, [partial(txn.replace, name, df) for name, df in tables.items()]
        )
        require_no_violations(
            dimension_key_violations(dict(zip(tables, stored_tables)), shop.scope),
            "fact keys lack a single member",
        )


def query_star(
    layer: Layer, attributes: Mapping[str, Sequence[str]], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the fact table joined to the requested ``attributes`` of each dimension."""
    stored_tables = layer.snapshot().tables
    lookups = []
    for dimension, columns in attributes.items():
        join_keys = [*scope, DIMENSION_KEYS[dimension]]
        lookups.append(
            (
                layer.scan(stored_tables[dimension]).select(*join_keys, *columns),
                join_keys,
            )
        )
    return lookup_join_all(
        layer.scan(stored_tables[FACT_TABLE]),
        lookups,
        "inner",
        spread_by="order_item_id",
    )


def dimension_key_violations(
    star: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Return orphaned foreign keys in the fact table and duplicate keys in the dimensions."""
    stack_args = ", ".join(
        f"'{dimension}', bigint({key})" for dimension, key in DIMENSION_KEYS.items()
    )
    key_dfs = [
        star[FACT_TABLE].selectExpr(
            *scope, f"stack(4, {stack_args}) AS (dimension, key)", "0 AS members"
        )
    ]
    key_dfs += [
        star[dimension].selectExpr(
            *scope,
            f"'{dimension}' AS dimension",
            f"bigint({key}) AS key",
            "1 AS members",
        )
        for dimension, key in DIMENSION_KEYS.items()
    ]
    return aggregate_by(
        union_all(key_dfs), *scope, "dimension", "key", members=F.sum("members")
    ).filter("members != 1")


def _surrogate_key(source_id: str) -> Column:
    """Derive a stable key from the id alone, avoiding a shuffle. Negative ids are decremented to reserve -1."""
    return expr(f"IF({source_id} < 0, {source_id} - 1, {source_id})")


def _date_key(day: Column | str) -> Column:
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


def _build_fact(
    sales: DataFrame, shop: Shop, extra_columns: Sequence[str]
) -> DataFrame:
    scope = shop.scope
    key_lookups = {
        "user_id": select_columns(
            shop.users, *scope, user_id="id", customer_key=_surrogate_key("id")
        ),
        "product_id": select_columns(
            shop.products, *scope, product_id="id", product_key=_surrogate_key("id")
        ),
        "warehouse_id": select_columns(
            shop.warehouses,
            *scope,
            warehouse_id="id",
            warehouse_key=_surrogate_key("id"),
        ),
    }
    fact = sales.withColumn("date_key", _date_key(day_of("created_at")))
    fact = lookup_join_all(
        fact,
        [(lookup, [*scope, column]) for column, lookup in key_lookups.items()],
        spread_by="order_item_id",
    )
    fact = fact.fillna(UNKNOWN_MEMBER, list(DIMENSION_KEYS.values()))
    fact_columns = [
        "order_item_id",
        "order_id",
        "sale_price",
        *DIMENSION_KEYS.values(),
        "status",
        "is_sale",
    ]
    return fact.select(*scope, *fact_columns, *extra_columns)


def _build_dimensions(shop: Shop) -> dict[str, DataFrame]:
    scope = shop.scope
    customer_columns = ("age", "gender", "city", "state", "country", "traffic_source")
    product_columns = (
        "name",
        "category",
        "brand",
        "department",
        "sku",
        "cost",
        "retail_price",
    )
    warehouse_columns = ("name", "latitude", "longitude")
    dimensions = {
        "dim_customer": select_columns(
            shop.users,
            *scope,
            *customer_columns,
            customer_key=_surrogate_key("id"),
            user_id="id",
        ),
        "dim_product": select_columns(
            shop.products,
            *scope,
            *product_columns,
            product_key=_surrogate_key("id"),
            product_id="id",
        ),
        "dim_warehouse": select_columns(
            shop.warehouses,
            *scope,
            *warehouse_columns,
            warehouse_key=_surrogate_key("id"),
            warehouse_id="id",
        ),
        "dim_date": _build_calendar(shop.items, scope),
    }
    scopes = (
        shop.items.select(*scope).distinct()
        if scope
        else shop.items.sparkSession.range(1, numPartitions=1)
    )
    return {
        name: union_all(
            [
                df,
                select_columns(
                    scopes, *scope, **{DIMENSION_KEYS[name]: lit(UNKNOWN_MEMBER)}
                ),
            ]
        )
        for name, df in dimensions.items()
    }


def _build_calendar(items: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest to the latest order item."""
    date_range = aggregate_by(
        items,
        *scope,
        first=day_of(F.min("created_at")),
        last=day_of(F.max("created_at")),
    )
    day_offsets = select_columns(
        date_range,
        *scope,
        "first",
        step=explode(sequence(lit(0), datediff("last", "first"))),
    )
    day = date_add("first", col("step"))
    return select_columns(
        day_offsets,
        *scope,
        date_key=_date_key(day),
        sale_date=day,
        month_start=month_of(day),
        year=year(day),
        quarter=quarter(day),
        iso_weekday=weekday(day) + 1,
    )
