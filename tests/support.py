"""Helpers for building small shop datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

import tillhouse
from tillhouse import schema
from tillhouse.sources.layer import Transaction

# Force small tables through the large-data code paths by disabling broadcast joins and lowering group size thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.tillhouse.largeGroupRows": "6",
    "spark.tillhouse.largeBasketItems": "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    schema.TEXT: pa.string(),
    schema.MONEY: pa.decimal128(10, 2),
    schema.TIME: pa.timestamp("us"),
}
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def sample_shop_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(
    fields: Sequence[schema.Field], rows: Sequence[Mapping]
) -> pa.Table:
    """Build a typed Arrow table from dicts, parsing timestamp and decimal strings. Missing fields become null."""
    parsers = {schema.TIME: at, schema.MONEY: Decimal}
    columns = {}
    for field in fields:
        parse = parsers.get(field.type, str)
        values = (row.get(field.name) for row in rows)
        parsed_values = [
            parse(value) if isinstance(value, str) else value for value in values
        ]
        columns[field.name] = pa.array(parsed_values, _ARROW_TYPES[field.type])
    return pa.table(columns)


def make_df(spark: SparkSession, table: schema.Table, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table.fields, rows), table.ddl)


def write_shop(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all seven shop tables as Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in schema.TABLES:
        pq.write_table(
            make_arrow_table(table.fields, tables.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def write_csv_delivery(folder: Path, **tables: Sequence[str]) -> str:
    """Write one CSV file per table from its records."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        (folder / f"{name}.csv").write_bytes(
            "".join(f"{record}\n" for record in ["header", *records]).encode()
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def read_job_sql(job_name: str) -> str:
    """Read the reference SQL query stored alongside the job's code."""
    (path,) = Path(tillhouse.__file__).parent.glob(f"*/sql/{job_name}.sql")
    return path.read_text(encoding="utf-8")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, with a 1e-9 tolerance for doubles."""
    connection = connect_duckdb(data_dir)
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == expected_schema
    assert_same_rows(collect_sorted_rows(result_df), connection.execute(sql).fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, then simulate a process crash on the next, leaving its uncommitted files on disk."""
    original_commit = Transaction.commit
    allowed_commits = iter(range(after))

    def commit_or_crash(transaction: Transaction) -> None:
        if next(allowed_commits, None) is None:
            raise RuntimeError("simulated crash")
        original_commit(transaction)

    with mock.patch.object(Transaction, "commit", commit_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                0 if isinstance(value, float) or value is None else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
