"""Transactional storage. A layer is a folder of tables whose changes are committed atomically.

Each Spark write goes to a new, immutable folder::

    <layer>/<table>/<write id>/[part=<label>/]part-*.parquet
    <layer>/_commits/0000000007.json

The latest commit file is a manifest of each table's folders, and also records the progress of the loads that feed the
layer. Readers use only that manifest, so partial output from a failed job is never visible, and overwriting a table
deletes no files. A layer supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from tillhouse.errors import ConcurrentCommitError, TillhouseError, UnknownTableError
from tillhouse.files import Folder, literal_path
from tillhouse.operators.frames import create_literal_frame, select_columns
from tillhouse.scratch import new_scratch_path

_log = logging.getLogger(__name__)

UNPARTITIONED = ""
PARTITION_COLUMN = "part"

_MANAGED_PATH_PATTERN = re.compile(r"[^/]+/[0-9a-f]{32}(/|$)")


@dataclass(frozen=True)
class TableFiles:
    """Metadata for a set of data files: the schema, folders by partition label, and the partition column, if any."""

    columns: dict[str, str]
    partitions: dict[str, list[str]]
    label_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def folders(self) -> list[str]:
        return [folder for folders in self.partitions.values() for folder in folders]

    def only(self, labels: Collection[str]) -> TableFiles:
        """Return a copy pruned to the partitions with the given labels."""
        return replace(
            self,
            partitions={
                label: folders
                for label, folders in self.partitions.items()
                if label in labels
            },
        )

    def without(self, labels: Collection[str]) -> TableFiles:
        return self.only(self.partitions.keys() - set(labels))

    def keeping(self, columns: Collection[str]) -> TableFiles:
        """Return the same files with the schema projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in columns})

    def plus(self, other: TableFiles) -> TableFiles:
        """Combine these files with ``other``, which must have the same schema."""
        if other.columns != self.columns:
            raise TillhouseError(
                f"cannot append ({other.ddl}) to a table of ({self.ddl})"
            )
        labels = sorted(self.partitions.keys() | other.partitions.keys())
        merged = {
            label: self.partitions.get(label, []) + other.partitions.get(label, [])
            for label in labels
        }
        return replace(self, partitions=merged)


@dataclass
class Snapshot:
    """The state of a layer at one commit. Version 0 is the empty layer."""

    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Layer:
    """The tables stored under ``path``, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "layer"))

    @property
    def path(self) -> str:
        return self.folder.path

    def snapshot(self) -> Snapshot:
        """Load the snapshot of the latest commit."""
        version = self._latest_version()
        if not version:
            return Snapshot()
        manifest = json.loads(self.folder.read_text(_commit_file(version)))
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Snapshot(version, tables, manifest["progress"])

    def files(self, table: str) -> TableFiles:
        """Return a table's committed files."""
        tables = self.snapshot().tables
        if table not in tables:
            raise UnknownTableError(f"{self.path} holds no table {table!r}")
        return tables[table]

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit. Later commits do not affect the returned DataFrame."""
        return self.scan(self.files(table))

    def scan(self, files: TableFiles) -> DataFrame:
        """Read the given files, whether or not they are committed."""
        paths = [literal_path(path) for path in self.locations(files)]
        return (
            self.spark.read.schema(files.ddl).parquet(*paths)
            if paths
            else create_literal_frame(self.spark, [], files.ddl)
        )

    def locations(self, files: TableFiles) -> list[str]:
        """Return the full folder paths, for tools that read them directly."""
        return [f"{self.path}/{folder}" for folder in files.folders]

    def transaction(self) -> Transaction:
        """Start a transaction from the latest commit."""
        return Transaction(self)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and read it back."""
        with self.transaction() as txn:
            stored_df = txn.replace(table, df)
        _log.info("%s is now in %s", table, *self.locations(txn.tables[table]))
        return stored_df

    def compact(self, table: str) -> None:
        """Compact partitions that small appends have fragmented across several folders."""
        with self.transaction() as txn:
            txn.compact(table)

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by overwrites and failed jobs, for a retention policy to remove."""
        referenced = {
            name for files in self.snapshot().tables.values() for name in files.folders
        }
        write_dirs = [
            f"{table}/{write_id}"
            for table in self.folder.children()
            for write_id in self.folder.children(table)
        ]
        orphaned = []
        for write_dir in sorted(set(write_dirs) - referenced):
            partitions = [
                f"{write_dir}/{child}" for child in self.folder.children(write_dir)
            ]
            orphaned += (
                [write_dir]
                if referenced.isdisjoint(partitions)
                else [name for name in partitions if name not in referenced]
            )
        return [
            f"{self.path}/{name}"
            for name in orphaned
            if _MANAGED_PATH_PATTERN.match(name)
        ]

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so a binary search avoids listing the whole commit log."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class Transaction:
    """A set of changes to a layer that is invisible to readers until ``commit``.

    As a context manager, it commits on success and deletes its own files on failure. Multiple threads may work on
    different tables concurrently.
    """

    def __init__(self, layer: Layer):
        self.layer = layer
        base_snapshot = layer.snapshot()
        self.tables = base_snapshot.tables
        self.progress = base_snapshot.progress
        self._version = base_snapshot.version + 1
        self._written: list[str] = []

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()
        else:
            self.discard()

    def read(
        self,
        table: str,
        labels: Collection[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions, including this transaction's uncommitted changes.

        If the table does not exist and ``like`` is given, return an empty DataFrame with the schema of ``like``.
        """
        if table not in self.tables and like is not None:
            return like.limit(0)
        files = self.tables[table]
        return self.layer.scan(files if labels is None else files.only(labels))

    def labels(self, table: str) -> list[str]:
        """Return a table's partition labels, or an empty list if it does not exist."""
        return list(self.tables[table].partitions) if table in self.tables else []

    def write(
        self, table: str, df: DataFrame, partition: Column | str | None = None
    ) -> TableFiles:
        """Write data files without attaching them to a table, so they can be audited first.

        ``partition`` is a column or expression giving each row's partition label, which must not be null or empty.
        ``PARTITION_COLUMN`` is not stored. If ``df`` is already sorted by it, pass its name to avoid another sort.
        """
        write_dir = f"{table}/{uuid4().hex}"
        path = f"{self.layer.path}/{write_dir}"
        self._written.append(write_dir)
        if partition is None:
            df.write.parquet(path)
            return TableFiles(dict(df.dtypes), {UNPARTITIONED: [write_dir]})
        _with_partition_column(df, partition).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        children = self.layer.folder.children(write_dir)
        folders = {
            unquote(child.removeprefix(f"{PARTITION_COLUMN}=")): [
                f"{write_dir}/{child}"
            ]
            for child in children
        }
        columns = dict(df.drop(PARTITION_COLUMN).dtypes)
        return TableFiles(
            columns,
            folders,
            partition if isinstance(partition, str) and partition in columns else None,
        )

    def write_apart(
        self, table: str, df: DataFrame, condition: Column
    ) -> tuple[TableFiles, TableFiles]:
        """Write rows that pass ``condition`` and rows that fail it to separate files, in a single pass."""
        files = self.write(table, df, when(condition, "passed").otherwise("failed"))
        folder_groups = (files.partitions.get(label) for label in ("passed", "failed"))
        passed, failed = (
            TableFiles(files.columns, {UNPARTITIONED: folders} if folders else {})
            for folders in folder_groups
        )
        return passed, failed

    def attach(self, table: str, files: TableFiles) -> DataFrame:
        """Add written files to a table, creating it if needed, and return their rows."""
        self.tables[table] = (
            self.tables[table].plus(files) if table in self.tables else files
        )
        return self.layer.scan(files)

    def drop(self, *tables: str) -> None:
        """Drop tables from the layer if they exist, without deleting their data files."""
        for table in tables:
            self.tables.pop(table, None)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column | str | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and read them back.

        ``gather`` rebalances by partition to avoid small files, splitting skewed partitions across tasks. This shuffle
        is unnecessary if the input is already clustered by partition.
        """
        if partition is not None and gather:
            df = (
                _with_partition_column(df, partition)
                .hint("rebalance", PARTITION_COLUMN)
                .drop(PARTITION_COLUMN)
            )
        return self.attach(table, self.write(table, df, partition))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | str | None = None,
        labels: Collection[str] | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite a whole table, or only the partitions with the given ``labels``."""
        if labels is None:
            self.drop(table)
        elif table in self.tables:
            self.tables[table] = self.tables[table].without(labels)
        return self.append(table, df, partition, gather)

    def compact(self, table: str, max_folders: int = 1) -> None:
        """Compact partitions exceeding ``max_folders``, merging all but the ``max_folders // 2`` largest folders."""
        files = self.tables[table]
        for label, folders in files.partitions.items():
            if len(folders) > max_folders:
                by_size = sorted(folders, key=self.layer.folder.size, reverse=True)
                large_folders = by_size[: max_folders // 2]
                small_folders = by_size[max_folders // 2 :]
                df = self.layer.scan(
                    replace(files, partitions={label: small_folders})
                ).hint("rebalance")
                compacted = {label: large_folders + self.write(table, df).folders}
                self.tables[table] = replace(
                    files, partitions=self.tables[table].partitions | compacted
                )

    def commit(self) -> None:
        """Commit all changes atomically, or raise ``ConcurrentCommitError`` if another writer committed first."""
        tables = {name: vars(files) for name, files in self.tables.items()}
        manifest_json = json.dumps(
            {"tables": tables, "progress": self.progress}, indent=1
        )
        if not self.layer.folder.create_text(
            _commit_file(self._version), manifest_json
        ):
            self.discard()
            raise ConcurrentCommitError(
                f"{self.layer.path} changed during this job; run it again"
            )
        _log.info("committed version %d of %s", self._version, self.layer.path)

    def discard(self, files: TableFiles | None = None) -> None:
        """Delete the files written by this transaction, optionally limited to ``files``."""
        for name in self._written if files is None else files.folders:
            if name.startswith(tuple(self._written)):
                self.layer.folder.remove(name)


def _with_partition_column(df: DataFrame, partition: Column | str) -> DataFrame:
    return (
        df
        if isinstance(partition, str) and partition == PARTITION_COLUMN
        else select_columns(df, "*", **{PARTITION_COLUMN: partition})
    )


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"
