"""Jobs that build the silver, gold and export layers. See ``plans.jobs`` for the directory parameters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.times import DEFAULT_AS_OF, time_literal
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.export import ExportFolder
from tillhouse.sources.landing import open_landing
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import open_shop
from tillhouse.warehouse import dashboards, flow, gold, refresh, silver


def silver_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the wide sales table: every order item with its order, customer, product, unit and warehouse."""
    return Layer(spark, output).publish(
        "sales", silver.sales(open_shop(spark, data_dir))
    )


def silver_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the clickstream into one row per visit."""
    return Layer(spark, output).publish(
        "visits", silver.visits(open_shop(spark, data_dir).events)
    )


def silver_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the table of each inventory unit's lifecycle status, from stock through sale to delivery or return."""
    shop = open_shop(spark, data_dir)
    lifecycles = silver.unit_lifecycles(shop.units, shop.items, as_of).withColumn(
        "as_of", time_literal(as_of)
    )
    return Layer(spark, output).publish("unit_lifecycles", lifecycles).drop("as_of")


def customer_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store a point-in-time snapshot of each customer's tenure, recency, orders, spend, returns and visits."""
    features = silver.customer_features(open_shop(spark, data_dir), as_of).withColumn(
        "as_of", time_literal(as_of)
    )
    partition_label = as_of.isoformat()
    with Layer(spark, output).transaction() as txn:
        stored_features = txn.replace(
            "customer_features",
            features,
            lit(partition_label),
            [partition_label],
            gather=False,
        )
    return stored_features.drop(
        "as_of", "days_since_visit", "recent_orders", "recent_visits"
    )


def gold_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the sales fact table and its four dimensions, and return each fact row joined to them."""
    shop = open_shop(spark, data_dir)
    layer = Layer(spark, output)
    gold.build_star(gold.fact_source(shop), shop, layer)
    attributes = {
        "dim_customer": ["user_id", "country"],
        "dim_product": ["product_id", "category"],
        "dim_warehouse": ["warehouse_id"],
        "dim_date": ["sale_date"],
    }
    attribute_columns = [
        column for columns in attributes.values() for column in columns
    ]
    star = gold.query_star(layer, attributes)
    return star.select(
        "order_item_id",
        "order_id",
        "sale_price",
        *gold.DIMENSION_KEYS.values(),
        *attribute_columns,
    )


def gold_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: str = "2024-07-01,2024-08-01,2024-09-01,all",
) -> DataFrame:
    """Refresh the star schema at each of the ``cutoffs`` (a timestamp or 'all') and report how often each fact changed."""
    shop = open_shop(spark, data_dir)
    layer = Layer(spark, output)
    for cutoff in cutoffs.split(","):
        refresh.refresh_star(
            shop, layer, None if cutoff == "all" else datetime.fromisoformat(cutoff)
        )
    natural_keys = {
        "dim_customer": "user_id",
        "dim_product": "product_id",
        "dim_warehouse": "warehouse_id",
    }
    star = gold.query_star(
        layer, {dimension: [column] for dimension, column in natural_keys.items()}
    )
    value_columns = [
        "order_id",
        "sale_price",
        *silver.FULFILMENT_TIMES,
        *natural_keys.values(),
    ]
    return star.select("order_item_id", *value_columns, *refresh.RUN_COLUMNS)


def kpi_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export revenue, margin, orders and buyers by month and category, with subtotals, as CSV."""
    shop = open_shop(spark, data_dir)
    return ExportFolder(spark, output).publish(
        "monthly_kpis", dashboards.monthly_kpis(shop.items, shop.products)
    )


def executive_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export monthly signups, traffic, orders and revenue as CSV."""
    summary = dashboards.executive_summary(open_shop(spark, data_dir))
    return ExportFolder(spark, output).publish("executive_dashboard", summary)


def product_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export page views, sales, returns and unsold stock per product as CSV."""
    summary = dashboards.product_summary(open_shop(spark, data_dir))
    return ExportFolder(spark, output).publish("product_dashboard", summary)


def customer_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export signups, buyers, activation rate and revenue by signup month and traffic source."""
    summary = dashboards.acquisition_summary(open_shop(spark, data_dir))
    return ExportFolder(spark, output).publish("customer_dashboard", summary)


def sales_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ordered value, cancellations, returns, revenue and margin by month and department."""
    return ExportFolder(spark, output).publish(
        "sales_dashboard", dashboards.sales_bridge(open_shop(spark, data_dir))
    )


def inventory_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export days of stock cover and sold-out product counts by warehouse and category."""
    summary = dashboards.stock_cover(open_shop(spark, data_dir).units, as_of)
    return ExportFolder(spark, output).publish("inventory_dashboard", summary)


def logistics_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export transit time and return rate by warehouse and customer distance band."""
    summary = dashboards.shipping_by_distance(open_shop(spark, data_dir))
    return ExportFolder(spark, output).publish("logistics_dashboard", summary)


def website_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export bounce, cart abandonment and conversion rates by day and traffic source."""
    summary = dashboards.visit_quality(open_shop(spark, data_dir).events)
    return ExportFolder(spark, output).publish("website_dashboard", summary)


def revenue_from_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    headerless: str | None = None,
) -> DataFrame:
    """Process delivered CSV files through staging, validation, silver and gold into a monthly revenue export."""
    return flow.run_pipeline(
        open_landing(spark, source, headerless),
        output or new_scratch_path(spark, "flow"),
    )
