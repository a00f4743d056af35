"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.files import Folder, literal_path

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a folder under ``spark.local.dir`` that lasts as long
    as the process, and its settings stay as they are.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise TillhouseError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_folder(spark.conf.get("spark.local.dir", None))


@cache
def _create_local_folder(local_dirs: str | None) -> str:
    temp_dir = tempfile.mkdtemp(
        prefix="tillhouse-", dir=local_dirs and local_dirs.split(",")[0]
    )
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared root."""
    name = f"tillhouse-{label}-{uuid4().hex}"
    folder_names = _scoped_folders.get()
    if folder_names is not None:
        folder_names.append(name)
    return f"{get_shared_root(spark)}/{name}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet under the shared root and read it back.

    Like a checkpoint, this truncates the lineage. It also enables downstream column pruning and gives the optimizer
    the actual size for choosing join strategies. The result is read with ``spark``, which defaults to ``df``'s session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "pinned")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, invalidating any DataFrames materialized in it."""
    folder_names: list[str] = []
    root = Folder(spark, get_shared_root(spark))
    token = _scoped_folders.set(folder_names)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for name in folder_names:
            root.remove(name)
