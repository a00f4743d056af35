"""Read-only access to the landing zone, where shop exports arrive as CSV files.

A delivery is one export: a folder containing ``<table>.csv`` or a ``<table>/`` folder of files for each table. Files
are UTF-8, and each file's line ending (LF or CRLF) is detected from its first record. By default that record is a
header, whose column names are ignored. IDs are only meaningful within their own delivery.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    element_at,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from tillhouse.files import UNLIMITED_FILE_AGE_OPTIONS, Folder, literal_path
from tillhouse.operators.frames import create_literal_frame, select_columns
from tillhouse.schema import TABLES, Table
from tillhouse.session import clone_session
from tillhouse.sources.csv_records import data_records, file_lines
from tillhouse.sources.shop import DELIVERY_COLUMN

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# Short file names that exports often use for three of the tables.
_FILE_NAME_ALIASES = {
    "shop_users": "users",
    "shop_orders": "orders",
    "web_events": "events",
}


class LandingZone:
    """All deliveries under ``root``, or only the named ones, processed together in a single job.

    ``headerless`` is a glob pattern, such as ``*`` or ``part-*.csv``, matching the names of files without a header.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        deliveries: Sequence[str] | None = None,
        headerless: str | None = None,
    ):
        self.spark = spark
        self._headerless = headerless
        # File splits depend on the core count. Scans must produce the same splits even if executors are added or lost.
        self._scans = clone_session(spark)
        self._scans.conf.set(
            _MIN_PARTITIONS_SETTING,
            spark.conf.get(_MIN_PARTITIONS_SETTING, None)
            or spark.sparkContext.defaultParallelism,
        )
        self._root = Folder(spark, root)
        self.deliveries = (
            self._root.children() if deliveries is None else list(deliveries)
        )
        self._watched = (
            "*"
            if deliveries is None
            else "{" + ",".join(map(literal_path, deliveries)) + "}"
        )
        self._entries = {
            delivery: set(self._root.children(delivery)) for delivery in self.deliveries
        }

    def expected(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """Return one row per delivery and table, whether or not any files arrived."""
        pairs = [
            (delivery, table.name) for delivery in self.deliveries for table in tables
        ]
        return create_literal_frame(
            self.spark, pairs, f"{DELIVERY_COLUMN} string, table_name string"
        )

    def files(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """List the tables' files and their ``size`` in bytes without reading them. Zero-byte files count as missing."""
        paths = self._paths(tables)
        if paths:
            files_df = self.spark.read.format("binaryFile").load(paths)
            files_df = select_columns(
                files_df, path="_metadata.file_path", size="_metadata.file_size"
            )
        else:
            files_df = create_literal_frame(self.spark, [], "path string, size bigint")
        return select_columns(
            files_df.filter("size > 0"), "size", **self._file_columns()
        )

    def records(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """Read the tables' data records, with columns delivery, table_name, file_name, place and record_text."""
        paths = self._paths(tables)
        lines_df = create_literal_frame(
            self.spark, [], "path string, split bigint, text string"
        )
        if paths:
            lines_df = lines_df.union(
                file_lines(self._scans.read.text(paths, lineSep="\n"))
            )
        return self.records_in(lines_df, tables)

    def arriving_lines(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Stream lines from the table's files, matched by name or alias, as they arrive in any delivery."""
        rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        reader = self._scans.readStream.options(
            **rate_limit_options, **UNLIMITED_FILE_AGE_OPTIONS
        )
        entries = ",".join(sorted(_entry_names(table)))
        return file_lines(
            reader.text(
                f"{literal_path(self._root.path)}/{self._watched}/{{{entries}}}",
                lineSep="\n",
            )
        )

    def records_in(self, lines_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Extract data records from the lines of complete files in this landing zone, such as one micro-batch."""
        file_columns = self._file_columns()
        is_headerless = file_columns["file_name"].rlike(
            f"^{fnmatch.translate(self._headerless or '')}"
        )
        return data_records(lines_df, tables, file_columns, has_header=~is_headerless)

    def _paths(self, tables: Sequence[Table]) -> list[str]:
        return [
            literal_path(f"{self._root.path}/{delivery}/{entry}")
            for delivery, entries in self._entries.items()
            for table in tables
            for entry in sorted(entries & _entry_names(table))
        ]

    def _file_columns(self) -> dict[str, Column]:
        """Build expressions that parse the delivery, table name and file name from the URI in the ``path`` column."""
        root_depth = len([segment for segment in self._root.path.split("/") if segment])
        relative_path = regexp_replace("path", f"^(?:[^/]+/+){{{root_depth}}}", "")
        segments = split(url_decode(replace(relative_path, lit("+"), lit("%2B"))), "/")
        map_args = ", ".join(
            f"'{entry}', '{table.name}'"
            for table in TABLES
            for entry in sorted(_entry_names(table))
        )
        return {
            DELIVERY_COLUMN: segments[0],
            "table_name": expr(f"map({map_args})")[segments[1]],
            "file_name": element_at(segments, -1),
        }


def open_landing(
    spark: SparkSession,
    source: str,
    headerless: str | None = None,
    growing: bool = False,
) -> LandingZone:
    """Open ``source`` as a single delivery if it directly contains table files, otherwise as a folder of deliveries.

    An empty folder is one delivery with all tables missing, unless ``growing`` indicates deliveries may still arrive.
    """
    folder = Folder(spark, source)
    entries = set(folder.children())
    if (entries or growing) and all(
        entries.isdisjoint(_entry_names(table)) for table in TABLES
    ):
        return LandingZone(spark, source, headerless=headerless)
    parent, _, name = folder.path.rpartition("/")
    return LandingZone(spark, f"{parent}/", [name], headerless)


def _entry_names(table: Table) -> set[str]:
    names = {table.name, _FILE_NAME_ALIASES.get(table.name, table.name)}
    return {name + suffix for name in names for suffix in ("", ".csv", ".csv.gz")}
