"""Data quality check and report jobs. See ``plans.jobs`` for ``data_dir`` and ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse import schema
from tillhouse.functions.text import match_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.keys import primary_key_violations
from tillhouse.quality import constraints, relationships, validation, values
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import open_shop

FEED_TARGETS = {"order_feed": schema.ORDERS, "inventory_feed": schema.UNITS}


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the user export that violate their declared type or length limit."""
    return constraints.type_violations(
        open_shop(spark, data_dir)["landing_users"], schema.USERS, "line_id"
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the order and inventory feeds that are null, duplicated or already in the target table."""
    shop = open_shop(spark, data_dir)
    return union_all(
        _with_table_name(
            feed, primary_key_violations(shop[feed], shop[target.name], target.key)
        )
        for feed, target in FEED_TARGETS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a missing parent row."""
    return constraints.foreign_key_violations(open_shop(spark, data_dir))


def orphan_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the number of rows with a null or unmatched foreign key for each relationship."""
    return Layer(spark, output).publish(
        "orphan_report", relationships.orphan_counts(open_shop(spark, data_dir))
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each relationship's child counts per parent with its declared cardinality."""
    return relationships.children_per_parent(open_shop(spark, data_dir))


def invalid_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report violations of the range, allowed-value and timestamp-order rules."""
    return Layer(spark, output).publish(
        "invalid_values", values.find_rule_violations(open_shop(spark, data_dir))
    )


def duplicate_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report groups of rows with a duplicate email, SKU, inventory item id or feed id."""
    shop = open_shop(spark, data_dir)
    business_keys = {
        schema.USERS.name: match_key("email"),
        schema.PRODUCTS.name: col("sku"),
        schema.ITEMS.name: col("inventory_item_id"),
        "inventory_feed": col("id"),
    }
    report = union_all(
        _with_table_name(name, values.find_duplicate_groups(shop[name], key))
        for name, key in business_keys.items()
    )
    return Layer(spark, output).publish("duplicate_report", report)


def validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing values, orphan rows and cross-table inconsistencies for all seven tables."""
    return validation.validate(open_shop(spark, data_dir), Layer(spark, output))


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")
