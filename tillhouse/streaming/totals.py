"""Running totals: traffic per hour, revenue per day, and stock per product."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct

from tillhouse.functions import retail
from tillhouse.functions.measures import sum_money
from tillhouse.functions.times import day_of, hour_of
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.skew import join_groups
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.partitions import (
    id_bucket_partition,
    period_partition,
    collect_partition_labels,
    get_affected_partitions,
)
from tillhouse.sources.revised import MergeOnReadTable
from tillhouse.streaming.runner import LayerStream

TRAFFIC_TABLE = "hourly_traffic"
REVENUE_TABLE = "daily_revenue"
STOCK_LEVELS_TABLE = "stock_levels"
UNIT_FACTS_TABLE = "unit_facts"

_STOCK_KEY = ("product_id", "warehouse_id")


def hourly_traffic(
    events: DataFrame, layer: Layer, period: str = "year"
) -> LayerStream:
    """Maintain event counts per hour and source. The state store holds three counters per key and no raw events."""
    key = ["hour_start", "traffic_source"]
    hourly_counts = aggregate_by(
        events.filter("created_at IS NOT NULL").withColumn(
            "hour_start", hour_of("created_at")
        ),
        *key,
        event_count=count("*"),
        anonymous_events=count_if(isnull("user_id")),
        purchases=count_if(retail.is_event(retail.PURCHASE)),
    )

    def process_batch(change: Transaction, updated_counts: DataFrame, _: int) -> None:
        _upsert(
            change,
            TRAFFIC_TABLE,
            materialize(updated_counts, layer.spark),
            key,
            period_partition("hour_start", period),
        )

    return LayerStream(
        TRAFFIC_TABLE,
        hourly_counts,
        layer,
        process_batch,
        {"period": period},
        output_mode="update",
    )


def daily_revenue(
    items: DataFrame, products: DataFrame, layer: Layer, period: str = "year"
) -> LayerStream:
    """Maintain units and revenue per day and category. Sales are pre-aggregated before the join to ``products``."""
    key = ["sale_date", "category"]

    def process_batch(change: Transaction, batch: DataFrame, _: int) -> None:
        per_product = aggregate_by(
            batch,
            "sale_date",
            "product_id",
            units=count("*"),
            revenue=F.sum("sale_price"),
        )
        with_category = per_product.join(
            select_columns(products, "category", product_id="id"), "product_id", "left"
        )
        deltas = aggregate_by(
            with_category, *key, units=F.sum("units"), revenue=sum_money("revenue")
        )
        _add_to_totals(
            change,
            REVENUE_TABLE,
            materialize(deltas, layer.spark),
            key,
            period_partition("sale_date", period),
        )

    dated_sales = items.filter(retail.is_sale() & col("created_at").isNotNull())
    sales = select_columns(
        dated_sales, "product_id", "sale_price", sale_date=day_of("created_at")
    )
    return LayerStream(REVENUE_TABLE, sales, layer, process_batch, {"period": period})


def stock_levels(receipts: DataFrame, items: DataFrame, layer: Layer) -> LayerStream:
    """Maintain units received, sold and available per product and warehouse from the receipt and item streams.

    A log records at most two facts per unit: it was ``received``, and an order item referenced it (``named``). They
    can arrive in either order; the unit counts as sold in the first batch in which both are known.
    """
    true_lit, false_lit = lit(True), lit(False)
    facts = [
        select_columns(
            receipts,
            "id",
            "product_id",
            warehouse_id="product_distribution_center_id",
            received=true_lit,
            named=false_lit,
        ),
        select_columns(
            items.filter("inventory_item_id IS NOT NULL"),
            id="inventory_item_id",
            received=false_lit,
            named=true_lit,
        ),
    ]

    def process_batch(change: Transaction, batch: DataFrame, number: int) -> None:
        new_facts = materialize(
            _find_new_facts(
                change, materialize(_aggregate_unit_facts(batch), layer.spark)
            )
        )
        counts = aggregate_by(
            new_facts,
            *_STOCK_KEY,
            units_received=count_if("received"),
            units_sold=count_if("sold"),
        )
        deltas = counts.filter("units_received + units_sold > 0")
        deltas = deltas.withColumn(
            "units_available", col("units_received") - col("units_sold")
        )
        writes = [
            partial(
                change.append,
                UNIT_FACTS_TABLE,
                new_facts.drop("sold"),
                id_bucket_partition("id"),
            ),
            partial(_update_stock_levels, change, number, deltas),
        ]
        run_in_parallel(layer.spark, writes)

    return LayerStream(STOCK_LEVELS_TABLE, union_all(facts), layer, process_batch)


def _aggregate_unit_facts(facts: DataFrame) -> DataFrame:
    return aggregate_by(
        facts,
        "id",
        **{column: F.max(column) for column in (*_STOCK_KEY, "received", "named")},
    )


def _find_new_facts(change: Transaction, units: DataFrame) -> DataFrame:
    """Return the facts about ``units`` that are not yet logged, flagging those that complete a sale as ``sold``."""
    affected_partitions = get_affected_partitions(
        change, UNIT_FACTS_TABLE, units, id_bucket_partition("id")
    )
    logged_facts = change.read(UNIT_FACTS_TABLE, affected_partitions, like=units).join(
        units, "id", "left_semi"
    )
    previous_state = select_columns(
        _aggregate_unit_facts(logged_facts),
        "id",
        was=struct(*_STOCK_KEY, "received", "named"),
    )
    state_changes = select_columns(
        units.join(previous_state, "id", "left"),
        "id",
        **{
            column: expr(f"IF(was.received, was.{column}, {column})")
            for column in _STOCK_KEY
        },
        received=expr("received AND was.received IS NOT TRUE"),
        named=expr("named AND was.named IS NOT TRUE"),
        sold=expr("(received OR was.received) AND (named OR was.named)"),
    )
    return state_changes.filter("received OR named")


def _update_stock_levels(change: Transaction, number: int, moved: DataFrame) -> None:
    """Apply the stock deltas in ``moved``, writing new totals only for the affected product and warehouse keys."""
    stock = MergeOnReadTable(
        STOCK_LEVELS_TABLE, _STOCK_KEY, id_bucket_partition("product_id")
    )
    moved = materialize(moved)
    previous_totals = join_groups(
        stock.read(
            change, collect_partition_labels(moved, stock.partition), like=moved
        ),
        moved,
        _STOCK_KEY,
        "left_semi",
    )
    stock.revise(change, number, _sum_by_key(previous_totals, moved, _STOCK_KEY))


def _upsert(
    change: Transaction,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    partition: Column,
) -> None:
    """Upsert rows by ``key`` using null-safe equality, rewriting only the affected partitions."""
    affected_partitions = get_affected_partitions(change, table, updates, partition)
    unchanged = join_groups(
        change.read(table, affected_partitions, like=updates), updates, key, "left_anti"
    )
    change.replace(
        table, unchanged.unionByName(updates), partition, affected_partitions
    )


def _add_to_totals(
    change: Transaction,
    table: str,
    deltas: DataFrame,
    key: Sequence[str],
    partition: Column,
) -> None:
    """Add ``deltas`` to the stored totals for each key, rewriting only the affected partitions."""
    affected_partitions = get_affected_partitions(change, table, deltas, partition)
    change.replace(
        table,
        _sum_by_key(change.read(table, affected_partitions, like=deltas), deltas, key),
        partition,
        affected_partitions,
    )


def _sum_by_key(totals: DataFrame, deltas: DataFrame, key: Sequence[str]) -> DataFrame:
    sums = {
        name: F.sum(name).cast(data_type)
        for name, data_type in deltas.dtypes
        if name not in key
    }
    return aggregate_by(totals.unionByName(deltas), *key, **sums)
