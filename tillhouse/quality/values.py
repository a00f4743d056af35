"""Row-level validation rules and duplicate business key detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse import schema
from tillhouse.functions.retail import ORDER_STATUSES
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.sources.shop import Shop

_LIFECYCLE_RULES = {
    "unknown_status": f"status NOT IN {ORDER_STATUSES}",
    "shipped_before_created": "shipped_at < created_at",
    "delivered_before_shipped": "delivered_at < shipped_at",
    "returned_before_delivered": "returned_at < delivered_at",
}

# SQL predicates that identify rule violations, by table. Nulls never violate a rule; NaN is out of range.
VALUE_RULES = {
    schema.USERS.name: {
        "age_range": "age < 0 OR age > 120",
        "latitude_range": "abs(latitude) > 90",
        "longitude_range": "abs(longitude) > 180",
        "email_form": "NOT contains(email, '@')",
    },
    schema.PRODUCTS.name: {"cost_above_price": "cost > retail_price"},
    schema.UNITS.name: {"sold_before_created": "sold_at < created_at"},
    schema.ORDERS.name: _LIFECYCLE_RULES,
    schema.ITEMS.name: {**_LIFECYCLE_RULES, "price_not_positive": "sale_price <= 0"},
}


def find_rule_violations(
    shop: Shop, rules: Mapping[str, Mapping[str, str]] = VALUE_RULES
) -> DataFrame:
    """Return one row per source row and violated rule, scanning each table once without a shuffle."""
    violations = []
    for table, conditions in rules.items():
        rule_exprs = ", ".join(
            f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        invalid_df = shop[table].filter(
            " OR ".join(f"({condition})" for condition in conditions.values())
        )
        key = schema.table_named(table).key
        violations.append(
            invalid_df.selectExpr(
                f"'{table}' AS table_name",
                f"{key} AS row_id",
                f"explode(array({rule_exprs})) AS rule_name",
            )
        )
    return union_all(violations).filter("rule_name IS NOT NULL")


def find_duplicate_groups(
    df: DataFrame, key: Column, ignored_column: str = "id"
) -> DataFrame:
    """Return each duplicated, non-empty ``key`` value with its row count and number of distinct row ``versions``.

    Versions are compared on all columns except ``ignored_column`` using exact, null-safe equality.
    """
    compare_columns = [column for column in df.columns if column != ignored_column]
    keyed_df = select_columns(
        df, *compare_columns, key_value=key.cast("string")
    ).filter("key_value != ''")
    versions = aggregate_by(keyed_df, "key_value", *compare_columns, copies=count("*"))
    return aggregate_by(
        versions, "key_value", row_count=F.sum("copies"), versions=count("*")
    ).filter("row_count > 1")
