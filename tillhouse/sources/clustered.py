"""Table copies clustered by an integer key, so that key lookups read only the relevant files.

Jobs that repeatedly read small batches from large, static tables can sort once instead of running a full scan per
batch. The copies are a cache: they are stored alongside a layer and rebuilt when their sources change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, shiftright, xxhash64

from tillhouse.files import literal_path
from tillhouse.operators.frames import aggregate_by
from tillhouse.operators.skew import estimate_size_bytes
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer

_MAX_RANGES = 1024
_BYTES_PER_RANGE = 64 << 20


def fingerprint_tables(tables: Sequence[DataFrame]) -> list[int]:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only file metadata."""
    sizes = [estimate_size_bytes(df) for df in tables]
    paths = [literal_path(unquote(uri)) for df in tables for uri in df.inputFiles()]
    if not paths:
        return sizes
    files = tables[0].sparkSession.read.format("binaryFile").load(paths)
    return [
        *sizes,
        *files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first(),
    ]


class ClusteredCopies:
    """A job's cached table copies, stored alongside a layer and range-partitioned by their clustering keys."""

    def __init__(self, base_layer: Layer, job_name: str):
        self._layer = Layer(
            base_layer.spark, f"{base_layer.path}/_clustered/{job_name.encode().hex()}"
        )

    def made_from(self) -> dict | None:
        """Return the source metadata last passed to ``store``, or None if the copies are missing or incomplete."""
        return self._layer.snapshot().progress.get("made_from")

    def store(
        self,
        tables: Mapping[str, tuple[DataFrame, str]],
        made_from: dict | None,
        sort: bool = True,
    ) -> None:
        """Overwrite the copies, sorting each by its given column. Inputs should be file-backed or materialized.

        Use ``sort=False`` for copies that will be read only a few times. Rows are then written as is, so inputs need
        not be materialized, but every read is a full scan. When writing the copies over several calls, pass
        ``made_from=None`` in all but the last.
        """

        def write_unsorted(name: str, df: DataFrame, column: str) -> None:
            txn.replace(name, df)
            txn.progress[f"order of {name}"] = [column, None]

        def write_clustered(name: str, df: DataFrame, column: str) -> None:
            df = df.filter(col(column).isNotNull())
            low, high = df.agg(F.min(column), F.max(column)).first()
            num_ranges = min(
                _MAX_RANGES, 1 + estimate_size_bytes(df) // _BYTES_PER_RANGE
            )
            shift = min(63, (((high or 0) - (low or 0)) // num_ranges).bit_length())
            # Salt with a row hash to distribute hot keys across tasks.
            partitioned_df = df.repartitionByRange(column, xxhash64(*df.columns))
            label = _range_partition_label(column, shift)
            txn.replace(
                name,
                partitioned_df.sortWithinPartitions(label, column),
                label,
                gather=False,
            )
            txn.progress[f"order of {name}"] = [column, shift]

        with self._layer.transaction() as txn:
            writes = [
                partial(write_clustered if sort else write_unsorted, name, *table)
                for name, table in tables.items()
            ]
            run_in_parallel(self._layer.spark, writes)
            txn.progress["made_from"] = made_from

    def between(self, name: str, low: int, high: int) -> DataFrame:
        """Return the rows of a copy whose clustering key is between ``low`` and ``high``, inclusive."""
        snapshot = self._layer.snapshot()
        files, (column, shift) = (
            snapshot.tables[name],
            snapshot.progress[f"order of {name}"],
        )
        labels = [
            label
            for label in files.partitions
            if shift is None or low >> shift <= int(label) <= high >> shift
        ]
        return self._layer.scan(files.only(labels)).filter(
            col(column).between(low, high)
        )

    def around(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose clustering key is in the single-column DataFrame ``keys_df``."""
        snapshot = self._layer.snapshot()
        files, (column, shift) = (
            snapshot.tables[name],
            snapshot.progress[f"order of {name}"],
        )
        if shift is None:
            return self._layer.scan(files)
        label = _range_partition_label(column, shift)
        candidate_keys = keys_df.toDF(column).filter(label.isin(*files.partitions))
        labels, low, high = aggregate_by(
            candidate_keys,
            labels=collect_set(label),
            low=F.min(column),
            high=F.max(column),
        ).first()
        return self._layer.scan(files.only(labels)).filter(
            col(column).between(low, high)
        )


def _range_partition_label(column: str, shift: int) -> Column:
    return shiftright(column, shift).cast("string")
