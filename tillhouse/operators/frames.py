"""Helpers for building, combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def select_columns(df: DataFrame, *names: str, **aliases: Column | str) -> DataFrame:
    """Select columns, using keyword arguments as aliases: ``select_columns(users, "country", user_id="id")``."""
    columns = {
        name: col(value) if isinstance(value, str) else value
        for name, value in aliases.items()
    }
    return df.select(*names, *named(columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def aggregate_by(
    df: DataFrame, *group_cols: Column | str, **measures: Column
) -> DataFrame:
    """Group by ``group_cols`` and aggregate, using keyword arguments to name the measures."""
    return df.groupBy(*group_cols).agg(*named(measures))


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame. Using Arrow embeds the rows in the query plan and avoids a Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def aggregate_with_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate at several grains in one pass. The ``grain`` column distinguishes subtotals from null grouping keys.

    A grain with no columns is the grand total, which produces a row even for empty input. A placeholder row of nulls
    guarantees this, so every measure must ignore nulls: count a column, not ``*``.
    """
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )

    grain_name = coalesce(
        *(
            when(F.grouping_id() == grouping_id(grain), name)
            for name, grain in grains.items()
        )
    )
    keep_group = bool_or("_real") | (F.grouping_id() == grouping_id([]))
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    return (
        union_all([df.withColumn("_real", lit(True)), placeholder])
        .groupingSets(list(grains.values()), *columns)
        .agg(grain_name.alias("grain"), keep_group.alias("_wanted"), *named(measures))
        .where("_wanted")
        .select("grain", *columns, *measures)
    )
