"""Validation report for the raw layer: missing values, orphan rows and cross-table inconsistencies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse import schema
from tillhouse.functions.measures import zero_if_null, sum_counts
from tillhouse.functions.text import is_missing
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.skew import is_broadcastable, lookup_join
from tillhouse.quality.constraints import format_violations, foreign_key_violations
from tillhouse.schema import ForeignKey, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import Shop

REPORT_TABLE = "validation_report"
ORPHANS_TABLE = "orphan_records"

_CHECK_COLUMNS = ("table_name", "check_name", "column_name")

# Values denormalized from a parent table: (child table, foreign key column) -> (child column, parent column).
_DENORMALIZED_COLUMNS = {
    (schema.ITEMS.name, "order_id"): ("user_id", "user_id"),
    (schema.ITEMS.name, "inventory_item_id"): ("product_id", "product_id"),
    (schema.UNITS.name, "product_id"): ("product_retail_price", "retail_price"),
}


def validate(shop: Shop, layer: Layer) -> DataFrame:
    """Run all checks without stopping on violations, and write the report and orphan keys in one transaction."""
    with layer.transaction() as txn:
        denormalized_fks = [
            fk
            for fk in schema.FOREIGN_KEYS
            if (fk.child, fk.column) in _DENORMALIZED_COLUMNS
        ]
        other_fks = [fk for fk in schema.FOREIGN_KEYS if fk not in denormalized_fks]
        results = run_in_parallel(
            layer.spark,
            [partial(_check_against_parents, shop, fk) for fk in denormalized_fks],
        )
        mismatches, orphan_dfs = zip(*results)
        orphans = txn.replace(
            ORPHANS_TABLE,
            union_all([*orphan_dfs, foreign_key_violations(shop, other_fks)]),
        )
        orphan_failures = orphans.selectExpr(
            "child_table AS table_name",
            "'orphan' AS check_name",
            "column_name",
            "1L AS rows_failed",
        )
        check_counts = [
            *(_column_check_counts(shop[table.name], table) for table in schema.TABLES),
            *_check_cardinalities(shop),
        ]
        report = aggregate_by(
            union_all([*check_counts, *mismatches, orphan_failures]),
            *_CHECK_COLUMNS,
            rows_checked=sum_counts("rows_checked"),
            rows_failed=sum_counts("rows_failed"),
        )
        return txn.replace(
            REPORT_TABLE, report.withColumn("passed", col("rows_failed") == 0)
        )


def _column_check_counts(df: DataFrame, table: Table) -> DataFrame:
    """Count missing values per column and the rows covered by each orphan check in a single scan."""
    counts = aggregate_by(
        df,
        all_rows=count("*"),
        **{
            f"missing_{field.name}": count_if(is_missing(field.name, field.type))
            for field in table.fields
        },
        **{f"set_{fk.column}": count(fk.column) for fk in table.foreign_keys},
    )
    checks = [
        f"'missing', '{column}', all_rows, missing_{column}" for column in table.columns
    ]
    checks += [
        f"'orphan', '{fk.column}', set_{fk.column}, 0L" for fk in table.foreign_keys
    ]
    return counts.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(checks)}, {', '.join(checks)}) AS (check_name, column_name, rows_checked, rows_failed)",
    )


def _check_against_parents(shop: Shop, link: ForeignKey) -> tuple[DataFrame, DataFrame]:
    """Return the denormalized column's mismatch counts and the orphan rows, using a single join.

    Only orphans retain their ids in the aggregation, so the shared intermediate result has at most one row per orphan
    plus one for all matched rows.
    """
    child = schema.table_named(link.child)
    parent = schema.table_named(link.parent)
    child_column, parent_column = _DENORMALIZED_COLUMNS[link.child, link.column]
    parent_df = select_columns(
        shop[parent.name],
        **{link.column: parent.key},
        original=parent_column,
        found=lit(True),
    )
    child_df = shop[child.name].filter(isnotnull(link.column))
    is_mismatch = col(child_column) != col("original")
    counts = aggregate_by(
        lookup_join(child_df, parent_df, link.column, spread_by=child.key),
        when(isnull("found"), struct(child.key, link.column)).alias("orphan"),
        copies=count("*"),
        checked=count(is_mismatch),
        failed=count_if(is_mismatch),
    )
    counts = counts if is_broadcastable(child_df) else materialize(counts)
    orphans = counts.filter("orphan IS NOT NULL").select(
        "orphan.*", explode(sequence(lit(1), "copies"))
    )
    mismatches = _summarize_check(
        counts,
        (child.name, "mismatch", child_column),
        F.sum("checked"),
        F.sum("failed"),
    )
    return mismatches, format_violations(link, orphans)


def _check_cardinalities(shop: Shop) -> list[DataFrame]:
    """Check for orders with an incorrect item count and inventory units sold more than once."""
    item_counts = aggregate_by(shop.items, "order_id", items=count("*"))
    orders = shop.orders.join(item_counts, "order_id", "left")
    is_mismatch = col("num_of_item") != zero_if_null("items")
    sale_counts = aggregate_by(
        shop.items.filter("inventory_item_id IS NOT NULL"),
        "inventory_item_id",
        sales=count("*"),
    )
    duplicate_sales = F.sum(when(col("sales") > 1, col("sales")))
    return [
        _summarize_check(
            orders,
            (schema.ORDERS.name, "mismatch", "num_of_item"),
            count(is_mismatch),
            count_if(is_mismatch),
        ),
        _summarize_check(
            sale_counts,
            (schema.ITEMS.name, "resold", "inventory_item_id"),
            F.sum("sales"),
            duplicate_sales,
        ),
    ]


def _summarize_check(
    df: DataFrame,
    check_key: tuple[str, str, str],
    rows_checked: Column,
    rows_failed: Column,
) -> DataFrame:
    counts = aggregate_by(df, rows_checked=rows_checked, rows_failed=rows_failed)
    return counts.withColumns(
        {name: lit(value) for name, value in zip(_CHECK_COLUMNS, check_key)}
    )
