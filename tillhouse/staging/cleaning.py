"""The four cleaning steps: standardize text, cast types, handle missing values and deduplicate."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from tillhouse.functions.conversion import converted, failed_columns
from tillhouse.functions.text import is_missing, squeeze
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.operators.ordering import SortOrder
from tillhouse.schema import TEXT, Table


def standardize_text(
    df: DataFrame,
    columns: Sequence[str],
    case_funcs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Normalize whitespace in ``columns``, convert blanks to null, and apply any per-column case function."""
    normalized = {column: squeeze(column) for column in columns}
    return df.withColumns(
        {
            name: case_funcs[name](text) if name in case_funcs else text
            for name, text in normalized.items()
        }
    )


def cast_columns(df: DataFrame, table: Table) -> DataFrame:
    """Leniently cast strings to the table's types: ``12.0`` is an integer, and a blank number or timestamp is null.

    Invalid fields become null and are listed in ``bad_columns``. Rows without any are flagged ``accepted``; the others
    keep their raw values in the ``original`` struct.
    """
    source_exprs = {
        field.name: (
            f"original.{field.name}"
            if field.type == TEXT
            else f"nullif(trim(original.{field.name}), '')"
        )
        for field in table.fields
    }
    validated_df = (
        df.withColumn("original", struct(*table.columns))
        .withColumns(
            {
                field.name: converted(field, source_exprs[field.name], lenient=True)
                for field in table.fields
            }
        )
        .withColumn("bad_columns", failed_columns(source_exprs))
    )
    is_valid = col("bad_columns") == ""
    return select_columns(
        validated_df,
        *df.columns,
        "bad_columns",
        accepted=is_valid,
        original=when(~is_valid, col("original")),
    )


def fill_missing(
    df: DataFrame, required: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Drop rows missing a ``required`` value and fill other missing values from ``defaults``.

    ``filled_fields`` counts the values filled in each row.
    """
    dtypes = dict(df.dtypes)
    for column in required:
        df = df.filter(~is_missing(column, dtypes[column]))
    missing_flags = {column: is_missing(column, dtypes[column]) for column in defaults}
    filled = {
        column: when(flag, defaults[column]).otherwise(col(column))
        for column, flag in missing_flags.items()
    }
    return df.withColumns(
        {
            **filled,
            "filled_fields": sum(
                (flag.cast("int") for flag in missing_flags.values()), lit(0)
            ),
        }
    )


def deduplicate(df: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    """Keep the first row by ``order_by`` for each non-null key, with the key's original row count in ``copies``."""
    non_null_df = df.filter(col(key).isNotNull())
    counts_df = aggregate_by(non_null_df, key, copies=count("*"))
    return (
        deduplicate_by_key(non_null_df, [key], order_by)
        .join(counts_df, key)
        .select(*df.columns, "copies")
    )
