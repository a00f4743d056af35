"""Schema constraints. Each has a check that returns violations and a ``require_*`` function that raises on any."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillhouse import schema
from tillhouse.functions.conversion import converted, failure_reason
from tillhouse.operators.frames import select_columns, union_all
from tillhouse.operators.keys import (
    orphans,
    primary_key_violations,
    require_no_violations,
)
from tillhouse.schema import ForeignKey, Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import Shop


def type_violations(raw_df: DataFrame, table: Table, row_id_column: str) -> DataFrame:
    """Return the row id, column_name, raw_value and reason for each string value that fails strict type conversion."""
    checks = [
        when(
            col(field.name).isNotNull() & converted(field, field.name).isNull(),
            struct(
                lit(field.name).alias("column_name"),
                col(field.name).alias("raw_value"),
                failure_reason(field, field.name).alias("reason"),
            ),
        )
        for field in table.fields
    ]
    return raw_df.select(row_id_column, inline(array(*checks))).filter(
        "column_name IS NOT NULL"
    )


def find_orphans(
    fk: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows that violate a foreign key."""
    parent_keys = select_columns(
        parent_df, **{fk.column: schema.table_named(fk.parent).key}
    )
    return orphans(child_df, parent_keys, spread_by=schema.table_named(fk.child).key)


def format_violations(fk: ForeignKey, orphan_df: DataFrame) -> DataFrame:
    """Format orphan rows as violation records with the foreign key, row id and missing parent key."""
    return orphan_df.selectExpr(
        f"'{fk.child}' AS child_table",
        f"'{fk.column}' AS column_name",
        f"{schema.table_named(fk.child).key} AS row_id",
        f"'{fk.parent}' AS parent_table",
        f"{fk.column} AS missing_key",
    )


def foreign_key_violations(
    shop: Shop, foreign_keys: Sequence[ForeignKey] = schema.FOREIGN_KEYS
) -> DataFrame:
    """Return one row per child row and violated key in ``foreign_keys``. Null values are allowed."""

    def find_violations(fk: ForeignKey) -> DataFrame:
        return format_violations(fk, find_orphans(fk, shop[fk.child], shop[fk.parent]))

    return union_all(
        run_in_parallel(
            shop.users.sparkSession,
            [partial(find_violations, fk) for fk in foreign_keys],
        )
    )


def require_types(raw_df: DataFrame, table: Table, row_id_column: str) -> None:
    """Raise ``ConstraintError`` if any value does not conform to its declared type."""
    require_no_violations(
        type_violations(raw_df, table, row_id_column),
        f"fields don't fit the types of {table.name}",
    )


def require_new_keys(incoming: DataFrame, target: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` if any incoming key is null, duplicated or already in the target."""
    require_no_violations(
        primary_key_violations(incoming, target, table.key),
        f"rows break the primary key of {table.name}",
    )


def require_parents(shop: Shop) -> None:
    """Raise ``ConstraintError`` if any foreign key references a missing parent row."""
    require_no_violations(
        foreign_key_violations(shop), "rows point to parents that don't exist"
    )
