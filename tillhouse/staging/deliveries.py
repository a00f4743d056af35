"""Stage delivered CSV files as clean, typed Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from tillhouse import schema
from tillhouse.functions.measures import sum_counts
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import Table
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_records import GOOD, INVALID, MALFORMED, typed_records
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.shop import DELIVERY_COLUMN

MISSING_KEY = "missing_key"
SUPERSEDED = "superseded"
STAGED = "staged"


def quarantine_table_name(table: Table) -> str:
    return f"rejected_{table.name}"


def stage(
    landing: LandingZone, layer: Layer, tables: Sequence[Table] = schema.TABLES
) -> None:
    """Overwrite the staged tables with the cleaned records of every delivery, in a single commit.

    Whitespace is normalized and types are cast leniently. A record that is malformed, invalid, missing its key or
    superseded by a later record with the same key is quarantined in ``rejected_<table>`` with the reason. Records are
    ordered by file name, then by position within the file.
    """
    with layer.transaction() as txn, scratch_scope(layer.spark):
        run_in_parallel(
            layer.spark,
            [partial(_stage_table, landing, txn, table) for table in tables],
        )


def staging_report(
    landing: LandingZone, layer: Layer, tables: Sequence[Table] = schema.TABLES
) -> DataFrame:
    """Count the layer's records by staging outcome, and the nulls in staged rows, for each delivery and table."""
    table_files = layer.snapshot().tables
    dfs = [landing.files(tables).select(DELIVERY_COLUMN, "table_name")]
    for table in tables:
        name_expr = f"'{table.name}' AS table_name"
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in table.columns
        )
        dfs += [
            layer.scan(table_files[table.name]).selectExpr(
                DELIVERY_COLUMN,
                name_expr,
                f"'{STAGED}' AS outcome",
                f"{null_count_expr} AS nulls",
            ),
            layer.scan(table_files[quarantine_table_name(table)]).selectExpr(
                DELIVERY_COLUMN, name_expr, "reason AS outcome"
            ),
        ]
    outcomes = (MALFORMED, INVALID, MISSING_KEY, SUPERSEDED, STAGED)
    return aggregate_by(
        union_all(dfs),
        DELIVERY_COLUMN,
        "table_name",
        records=count("outcome"),
        **{outcome: count_if(col("outcome") == outcome) for outcome in outcomes},
        null_fields=sum_counts("nulls"),
    )


def _stage_table(landing: LandingZone, change: Transaction, table: Table) -> None:
    records_df = materialize(typed_records(landing.records([table]), table, clean=True))
    key_columns = [DELIVERY_COLUMN, table.key]
    record_order = struct("file_name", "place")
    valid_df = records_df.filter((col("verdict") == GOOD) & col(table.key).isNotNull())
    duplicate_keys_df = aggregate_by(
        valid_df, *key_columns, latest=F.max(record_order), copies=count("*")
    ).filter("copies > 1")
    rejection_reason = (
        when(col("verdict") != GOOD, col("verdict"))
        .when(isnull(table.key), MISSING_KEY)
        .when(record_order < col("latest"), SUPERSEDED)
    )
    # Join back only duplicate keys. Once materialized, they are usually small enough to broadcast, avoiding a shuffle.
    classified_df = lookup_join(
        records_df, materialize(duplicate_keys_df), key_columns, spread_by="place"
    ).withColumn("reason", rejection_reason)
    staged_df = classified_df.filter("reason IS NULL").select(
        DELIVERY_COLUMN, *table.columns
    )
    rejected_df = select_columns(
        classified_df.filter("reason IS NOT NULL"),
        DELIVERY_COLUMN,
        "file_name",
        "reason",
        "bad_columns",
        "record_text",
        converted=struct(*table.columns),
    )
    outputs = {table.name: staged_df, quarantine_table_name(table): rejected_df}
    writes = [
        partial(change.replace, name, df, DELIVERY_COLUMN, gather=False)
        for name, df in outputs.items()
    ]
    run_in_parallel(landing.spark, writes)
