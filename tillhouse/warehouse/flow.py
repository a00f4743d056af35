"""End-to-end pipeline from delivered CSV files to a revenue export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from tillhouse import schema
from tillhouse.functions.measures import sum_money
from tillhouse.operators.frames import (
    create_literal_frame,
    select_columns,
    aggregate_by,
)
from tillhouse.operators.skew import lookup_join_all
from tillhouse.sources.export import ExportFolder
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import DELIVERY_COLUMN, Shop
from tillhouse.staging.deliveries import stage
from tillhouse.warehouse import gold, silver

SALES_TABLES = (schema.PRODUCTS, schema.ORDERS, schema.ITEMS)

# Data quality checks an item must pass to be loaded into the warehouse: (check, column) -> failure condition.
_ITEM_CHECKS = {
    ("orphan", "order_id"): "_order_known IS NULL",
    ("orphan", "product_id"): "_product_known IS NULL",
    ("missing", "created_at"): "created_at IS NULL",
}


def run_pipeline(
    landing: LandingZone, output: str, tables: tuple[schema.Table, ...] = SALES_TABLES
) -> DataFrame:
    """Process every delivery through the staging, validation, silver, gold and export layers under ``output``.

    Returns the exported revenue per delivery, month and category. Each layer is overwritten atomically and depends
    only on the input files, so an interrupted run is safe to retry. Staging more ``tables`` than the three required
    for revenue also populates the customer and warehouse columns.
    """
    spark = landing.spark
    staging, validation, silver_layer, gold_layer = (
        Layer(spark, f"{output}/{name}")
        for name in ("staging", "validation", "silver", "gold")
    )
    stage(landing, staging, tables)
    staged = {table.name: staging.read(table.name) for table in tables}
    staged[schema.ITEMS.name] = _validate_items(Shop(staged.__getitem__), validation)

    def get_staged_or_empty(name: str) -> DataFrame:
        if name in staged:
            return staged[name]
        return create_literal_frame(
            spark, [], f"{DELIVERY_COLUMN} string, {schema.table_named(name).ddl}"
        )

    shop = Shop(get_staged_or_empty, scope=[DELIVERY_COLUMN])
    gold.build_star(silver_layer.publish("sales", silver.sales(shop)), shop, gold_layer)

    sales = gold.query_star(
        gold_layer,
        {"dim_date": ["month_start"], "dim_product": ["category"]},
        shop.scope,
    )
    revenue = aggregate_by(
        sales.filter("is_sale"),
        DELIVERY_COLUMN,
        "month_start",
        "category",
        units=count("*"),
        revenue=sum_money("sale_price"),
    )
    return ExportFolder(spark, f"{output}/export").publish("monthly_revenue", revenue)


def _validate_items(staged: Shop, layer: Layer) -> DataFrame:
    """Write the valid items, the rejected items and a validation report, and return the valid items."""
    parents = {
        "order_id": select_columns(
            staged.orders, DELIVERY_COLUMN, "order_id", _order_known=lit(True)
        ),
        "product_id": select_columns(
            staged.products, DELIVERY_COLUMN, product_id="id", _product_known=lit(True)
        ),
    }
    items = lookup_join_all(
        staged.items,
        [(parent, [DELIVERY_COLUMN, key]) for key, parent in parents.items()],
        spread_by="id",
    )
    failed_columns = array(
        *(
            when(expr(condition), column)
            for (_, column), condition in _ITEM_CHECKS.items()
        )
    )
    items = select_columns(
        items, *staged.items.columns, failed_columns=array_compact(failed_columns)
    )

    valid_table = schema.ITEMS.name
    rejected_table = "orphan_items"
    with layer.transaction() as txn:
        valid, rejected = txn.write_apart(
            valid_table, items, size("failed_columns") == 0
        )
        txn.drop(valid_table, rejected_table)
        txn.attach(valid_table, valid.keeping(staged.items.columns))
        txn.attach(rejected_table, rejected)
        stack_args = ", ".join(
            f"'{check}', '{column}'" for check, column in _ITEM_CHECKS
        )
        check_results = layer.scan(valid.plus(rejected)).selectExpr(
            DELIVERY_COLUMN,
            "failed_columns",
            f"stack({len(_ITEM_CHECKS)}, {stack_args}) AS (check_name, column_name)",
        )
        rows_failed = count_if(array_contains("failed_columns", col("column_name")))
        report = aggregate_by(
            check_results,
            DELIVERY_COLUMN,
            "check_name",
            "column_name",
            rows_checked=count("*"),
            rows_failed=rows_failed,
        )
        txn.replace("validation_report", report)
    return txn.read(valid_table)
