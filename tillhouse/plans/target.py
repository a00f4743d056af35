"""Append and merge access to a layer's shop tables, regardless of which job created them.

File loads store a ``delivery`` column on each row, while batch loads store batch numbers. New rows are aligned to the
stored schema, and key comparisons are scoped to their delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.errors import ConstraintError
from tillhouse.operators.frames import create_literal_frame
from tillhouse.schema import Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import UNPARTITIONED, TableFiles, Transaction
from tillhouse.sources.partitions import id_bucket_partition, get_candidate_buckets
from tillhouse.sources.shop import DELIVERY_COLUMN, Shop, resolve_delivery


class TargetTables:
    """The tables of one transaction. Of several deliveries, ``spark.tillhouse.delivery`` must name one.

    A table that the layer lacks starts as that of the shop ``start_from``, unchecked, or else empty.
    """

    def __init__(self, txn: Transaction, start_from: Shop | None = None):
        self.change = txn
        self._start_from = start_from
        self.spark = txn.layer.spark
        self._delivery = resolve_delivery(txn.layer, txn.tables)

    def seed(self, tables: Iterable[Table]) -> None:
        """Initialize any of the given tables that are missing from the layer."""
        missing = [table for table in tables if table.name not in self.change.tables]
        run_in_parallel(
            self.spark,
            [
                partial(self.change.append, table.name, self.read(table))
                for table in missing
            ],
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared columns."""
        if table.name not in self.change.tables:
            return (
                self._start_from[table.name]
                if self._start_from
                else create_literal_frame(self.spark, [], table.ddl)
            )
        partition_labels = [self._delivery] if self._is_by_delivery(table) else None
        return self.change.read(table.name, partition_labels).select(*table.columns)

    def align(self, df: DataFrame, table: Table, keep: Sequence[str] = ()) -> DataFrame:
        """Match columns by name, then reorder and cast them to the stored schema. Missing columns become null."""
        unknown_columns = set(df.columns) - {*table.columns, *keep}
        if unknown_columns:
            raise ConstraintError(
                f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        exprs = {DELIVERY_COLUMN: lit(self._delivery)} | {
            name: col(name) for name in df.columns
        }
        columns = (
            exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in self._columns(table).items()
        )
        return df.select(*columns, *keep)

    def attach(self, table: Table, files: TableFiles) -> DataFrame:
        """Register schema-aligned data files with a table and return their rows."""
        if self._start_from:
            self.seed([table])
        partition_label = (
            self._delivery if self._is_by_delivery(table) else UNPARTITIONED
        )
        relabelled = replace(
            files.keeping(self._columns(table)),
            partitions={partition_label: files.folders},
            label_column=None,
        )
        return self.change.attach(table.name, relabelled).select(*table.columns)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table without validating them, and return the written rows."""
        return self.attach(table, self.change.write(table.name, self.align(df, table)))

    def update(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions that may contain the given primary ``keys`` and overwrite them."""
        if table.name not in self.change.tables:
            self.change.append(table.name, transform(self.read(table)))
            return
        if keys.isEmpty():
            return
        if self._is_by_delivery(table):
            partition_by = DELIVERY_COLUMN
            partition_labels = [self._delivery]
        elif self.change.labels(table.name) == [UNPARTITIONED]:
            partition_by = None
            partition_labels = [UNPARTITIONED]
        else:
            partition_by = id_bucket_partition(table.key)
            partition_labels = get_candidate_buckets(
                self.change, table.name, keys, table.key
            )
        updated = transform(self.change.read(table.name, partition_labels)).select(
            *self._columns(table)
        )
        self.change.replace(
            table.name, updated, partition_by, partition_labels, gather=False
        )

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to this delivery's partition of a merge log table and return the written rows."""
        files = self.change.write(name, df)
        return self.change.attach(
            name,
            replace(files, partitions={self._delivery or UNPARTITIONED: files.folders}),
        )

    def logged(self, name: str, ddl: str) -> DataFrame:
        """Read the rows written by ``log`` for this delivery, selecting the columns in ``ddl``."""
        empty_df = create_literal_frame(self.spark, [], ddl)
        return self.change.read(
            name, [self._delivery or UNPARTITIONED], like=empty_df
        ).select(*empty_df.columns)

    def _columns(self, table: Table) -> dict[str, str]:
        stored_table = self.change.tables.get(table.name)
        return (
            stored_table.columns
            if stored_table
            else {field.name: field.type for field in table.fields}
        )

    def _is_by_delivery(self, table: Table) -> bool:
        stored_table = self.change.tables.get(table.name)
        return (
            bool(stored_table and self._delivery)
            and stored_table.label_column == DELIVERY_COLUMN
        )
