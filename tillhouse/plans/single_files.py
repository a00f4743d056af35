"""Per-file ingestion, so that an invalid file does not block the others."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, length, lit

from tillhouse import schema
from tillhouse.functions.measures import zero_if_null, sum_counts
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.skew import lookup_join
from tillhouse.schema import Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_records import GOOD, typed_records
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.shop import DELIVERY_COLUMN

_FILE_KEY = [DELIVERY_COLUMN, "file_name"]


def load_each_file(landing: LandingZone, layer: Layer) -> DataFrame:
    """Append each file to its table, skipping files with any invalid record. Primary and foreign keys are not checked.

    The load is idempotent: rows retain their delivery and file name, so files already in the layer are skipped.
    Returns one row per file that has data records, with its ``records`` and ``bad_records`` counts and two control
    totals read back from the layer: ``rows_loaded`` and ``text_length`` (the total length of the text columns).
    """
    with layer.transaction() as txn:
        file_stats = run_in_parallel(
            layer.spark,
            [partial(_load_table, landing, txn, table) for table in schema.TABLES],
        )
    for table in schema.TABLES:
        text_length = sum(
            zero_if_null(length(field.name))
            for field in table.fields
            if field.type == schema.TEXT
        )
        audit_columns = {
            "table_name": lit(table.name),
            "rows_loaded": lit(1),
            "text_length": text_length,
        }
        file_stats.append(
            select_columns(txn.read(table.name), *_FILE_KEY, **audit_columns)
        )
    totals = {
        metric: sum_counts(metric)
        for metric in ("records", "bad_records", "rows_loaded", "text_length")
    }
    return aggregate_by(
        union_all(file_stats), DELIVERY_COLUMN, "table_name", "file_name", **totals
    ).filter("records > 0")


def _load_table(landing: LandingZone, change: Transaction, table: Table) -> DataFrame:
    records = materialize(typed_records(landing.records([table]), table))
    invalid_count = count_if(col("verdict") != GOOD)
    file_stats = materialize(
        aggregate_by(
            records,
            *_FILE_KEY,
            "table_name",
            records=count("*"),
            bad_records=invalid_count,
        )
    )
    rows = records.select(*_FILE_KEY, *table.columns)
    loaded_files = change.read(table.name, like=rows).select(*_FILE_KEY).distinct()
    new_valid_files = materialize(
        file_stats.filter("bad_records = 0")
        .select(*_FILE_KEY)
        .join(loaded_files, _FILE_KEY, "left_anti")
    )
    valid_rows = lookup_join(
        records, new_valid_files, _FILE_KEY, "left_semi", spread_by="place"
    ).select(*rows.columns)
    change.append(table.name, valid_rows, DELIVERY_COLUMN, gather=False)
    return file_stats
