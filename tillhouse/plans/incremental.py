"""Incrementally load the raw layer into the operational layer in resumable batches of users."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime, timezone
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, expr, lit

from tillhouse import schema
from tillhouse.errors import FailedBatchError
from tillhouse.functions.measures import sum_counts
from tillhouse.operators.frames import (
    create_literal_frame,
    select_columns,
    aggregate_by,
    union_all,
)
from tillhouse.operators.keys import require_no_violations
from tillhouse.plans import batches, inventory
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.clustered import ClusteredCopies, fingerprint_tables
from tillhouse.sources.layer import (
    UNPARTITIONED,
    Layer,
    Snapshot,
    TableFiles,
    Transaction,
)
from tillhouse.sources.shop import Shop

LEDGER_TABLE = "batch_ledger"
QUARANTINE_TABLE = "quarantined_items"

PROGRESS_SCHEMA = (
    "last_batch_number bigint, last_user_offset bigint, batch_min_created_at timestamp_ntz, "
    "batch_max_created_at timestamp_ntz, last_run_at timestamp_ntz, updated_at timestamp_ntz"
)

_ROW_LOCATIONS = ("raw", "loaded", "quarantined", "left_behind")

# Maps each table name to a lazy loader of its rows for a range of batches. Items include a ``reasons`` column.
_TableLoaders = dict[str, Callable[[], DataFrame]]
_BATCH_TABLES = (
    LEDGER_TABLE,
    inventory.STOCK_TABLE,
    *(table.name for table in schema.select_tables(schema.TRANSACTION)),
)
# Upstream tables from which a batch's rows in other tables are derived.
_DEPENDENCY_TABLES = (LEDGER_TABLE, schema.ORDERS.name, schema.ITEMS.name)
_VALID_ITEM_FILTER = "reasons = ''"

# Sorting the staged batches costs about as much as this many full scans.
_SCANS_PER_SORT = 5
_MAX_BATCH_NUMBER = (1 << 63) - 1

_TABLE_BY_COUNT_COLUMN = {
    "user_rows": schema.USERS.name,
    "order_rows": schema.ORDERS.name,
    "item_rows": schema.ITEMS.name,
    "event_rows": schema.EVENTS.name,
    "inventory_rows": inventory.STOCK_TABLE,
    "quarantined_items": QUARANTINE_TABLE,
}
_COUNT_COLUMN_BY_TABLE = {
    schema.USERS.name: "user_rows",
    schema.ORDERS.name: "order_rows",
    schema.ITEMS.name: "item_rows",
    QUARANTINE_TABLE: "item_rows",
    schema.EVENTS.name: "event_rows",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint of a named load. The run and update timestamps are in UTC."""

    last_batch_number: int = 0
    last_user_offset: int = 0
    batch_min_created_at: datetime | None = None
    batch_max_created_at: datetime | None = None
    last_run_at: datetime | None = None
    updated_at: datetime | None = None

    @classmethod
    def from_stored(cls, stored: dict) -> Progress:
        timestamps = {
            name: datetime.fromisoformat(value)
            for name, value in stored.items()
            if isinstance(value, str)
        }
        return cls(**{**stored, **timestamps})

    def to_stored(self) -> dict:
        values = asdict(replace(self, updated_at=_utc_now()))
        return {
            name: value.isoformat() if isinstance(value, datetime) else value
            for name, value in values.items()
        }


def get_progress(layer: Layer, name: str) -> Progress:
    """Return a load's committed progress, or the initial state if the name is unknown."""
    return Progress.from_stored(layer.snapshot().progress.get(name, {}))


def reset_progress(layer: Layer, name: str) -> None:
    """Reset a load's progress. Loaded rows are kept, and a key check stops later runs from duplicating them."""
    if name in layer.snapshot().progress:
        with layer.transaction() as txn:
            txn.progress[name] = Progress().to_stored()


class IncrementalLoad:
    """A named incremental load. Progress is committed atomically with the data, so resuming needs no external state.

    Progress is an offset into the users in signup order, so the raw users must not change between runs; use
    ``streaming.customers`` for a growing source. Items that would violate a key constraint are quarantined, or fail
    their batch if ``strict`` is set.
    """

    def __init__(
        self,
        raw: Shop,
        layer: Layer,
        name: str,
        batch_size: int = batches.DEFAULT_BATCH_SIZE,
        strict: bool = False,
    ):
        self.raw = raw
        self.layer = layer
        self.name = name
        self.batch_size = batch_size
        self.strict = strict

    def progress(self) -> Progress:
        return get_progress(self.layer, self.name)

    def initialize(self) -> None:
        """Register the load and copy the warehouse and product tables if they are missing. Idempotent."""
        snapshot = self.layer.snapshot()
        missing_tables = [
            table.name
            for table in (schema.WAREHOUSES, schema.PRODUCTS)
            if table.name not in snapshot.tables
        ]
        if self.name in snapshot.progress and not missing_tables:
            return
        with self.layer.transaction() as txn:
            run_in_parallel(
                self.layer.spark,
                [partial(txn.append, name, self.raw[name]) for name in missing_tables],
            )
            txn.progress.setdefault(self.name, Progress().to_stored())

    def run(self, max_batches: int | None = None) -> Progress:
        """Load the next batches, by default all that remain, in one commit.

        In strict mode the batches before a failing one are committed, and then ``FailedBatchError`` is raised.
        """
        self.initialize()
        try:
            with self.layer.transaction() as txn:
                self.write_batches(txn, max_batches)
        except FailedBatchError as error:
            valid_batch_count = (
                error.batch_number - self.progress().last_batch_number - 1
            )
            if valid_batch_count:
                self.run(valid_batch_count)
            raise
        return self.progress()

    def reset(self) -> None:
        reset_progress(self.layer, self.name)

    def write_batches(self, txn: Transaction, max_batches: int | None = None) -> None:
        """Write the next batches and their progress into a transaction, which the caller commits."""
        checkpoint = Progress.from_stored(txn.progress.get(self.name, {}))
        # The first run creates the tables even if there are no users.
        if (
            LEDGER_TABLE not in txn.tables
            or checkpoint.last_user_offset < self.raw.users.count()
        ):
            with scratch_scope(self.layer.spark):
                loaders = self._next(checkpoint, max_batches)
                last_batch = (
                    self._write(txn, loaders)
                    .orderBy(desc("batch_number"))
                    .drop("user_rows", "load_name")
                    .first()
                )
            checkpoint = Progress(*last_batch) if last_batch else checkpoint
        txn.progress[self.name] = replace(
            checkpoint, last_run_at=_utc_now()
        ).to_stored()

    def _remaining(
        self, checkpoint: Progress, persist: Callable[[str, DataFrame], DataFrame]
    ) -> _TableLoaders:
        """Build table loaders for all batches after ``checkpoint``, using a single pass over the raw tables.

        ``persist`` receives each upstream table's name and DataFrame, and returns the DataFrame to use downstream.
        """
        signups = self.raw.users.select("id", "created_at")
        all_users = batches.assign_user_batches(
            signups,
            self.batch_size,
            checkpoint.last_user_offset,
            checkpoint.last_batch_number + 1,
        )
        pending_users = all_users.filter(
            col("batch_number") > checkpoint.last_batch_number
        )
        ledger = persist(LEDGER_TABLE, batches.build_ledger(pending_users))
        orders = persist(
            schema.ORDERS.name, batches.batch_orders(self.raw.orders, pending_users)
        )

        @cache
        def load_items() -> DataFrame:
            numbered_items = materialize(batches.batch_items(self.raw.items, orders))
            return persist(
                schema.ITEMS.name,
                inventory.with_rejection_reasons(self.raw, numbered_items, all_users),
            )

        return {
            LEDGER_TABLE: lambda: ledger,
            schema.USERS.name: lambda: self.raw.users.join(
                pending_users.select("id", "batch_number"), "id"
            ),
            schema.ORDERS.name: lambda: orders,
            schema.EVENTS.name: lambda: batches.batch_events(
                self.raw.events, pending_users
            ),
            schema.ITEMS.name: load_items,
            inventory.STOCK_TABLE: lambda: inventory.units_due(
                self.raw.units, ledger, load_items().filter(_VALID_ITEM_FILTER)
            ),
        }

    def _next(self, checkpoint: Progress, max_batches: int | None) -> _TableLoaders:
        """Return table loaders for the next ``max_batches`` batches, or for all remaining batches if it is None.

        The first run with a limit stages all remaining batches, so later runs avoid rejoining the raw tables.
        """
        staging = ClusteredCopies(self.layer, self.name)
        lineage = staging.made_from()
        if not (
            lineage
            and lineage["plan"] == self._plan(checkpoint)
            and lineage["from_offset"] <= checkpoint.last_user_offset
        ):
            if max_batches is None:
                return self._remaining(
                    checkpoint,
                    lambda name, df: (
                        materialize(df) if name == schema.ITEMS.name else df
                    ),
                )
            self._enqueue(staging, checkpoint)
        end_batch = (
            _MAX_BATCH_NUMBER
            if max_batches is None
            else checkpoint.last_batch_number + max_batches
        )
        return {
            name: partial(
                staging.between, name, checkpoint.last_batch_number + 1, end_batch
            )
            for name in _BATCH_TABLES
        }

    def _enqueue(self, staging: ClusteredCopies, checkpoint: Progress) -> None:
        """Stage the batches after ``checkpoint``, sorted by batch number if there are enough to justify the cost.

        Upstream tables are written first and read back. The staged data is valid only once every table is written.
        """
        lineage = {
            "plan": self._plan(checkpoint),
            "from_offset": checkpoint.last_user_offset,
        }
        should_sort = (
            self.raw.users.count() - checkpoint.last_user_offset
            > _SCANS_PER_SORT * self.batch_size
        )

        def build_entry(name: str, df: DataFrame) -> tuple[DataFrame, str]:
            return materialize(df) if should_sort else df, _batch_column(name)

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            staging.store(
                {name: build_entry(name, df)}, made_from=None, sort=should_sort
            )
            return staging.between(
                name, checkpoint.last_batch_number + 1, _MAX_BATCH_NUMBER
            )

        loaders = self._remaining(checkpoint, stage_table)
        remaining_entries = {
            name: build_entry(name, loader())
            for name, loader in loaders.items()
            if name not in _DEPENDENCY_TABLES
        }
        staging.store(remaining_entries, lineage, should_sort)

    def _plan(self, checkpoint: Progress) -> dict:
        """Return the inputs that fully determine how rows are assigned to batches."""
        return {
            "raw_version": fingerprint_tables(
                [self.raw[table.name] for table in schema.TABLES]
            ),
            "batch_size": self.batch_size,
            "offset_of_batch_1": checkpoint.last_user_offset
            - checkpoint.last_batch_number * self.batch_size,
        }

    def _write(self, txn: Transaction, loaders: _TableLoaders) -> DataFrame:
        """Check that none of the users is already loaded, append the batches and return the new ledger rows."""
        if schema.USERS.name in txn.tables:
            loaded_ids = txn.read(schema.USERS.name).select("id")
            duplicate_ids = loaded_ids.join(
                loaders[schema.USERS.name](), "id", "left_semi"
            )
            require_no_violations(duplicate_ids, "some of the users are already loaded")

        def write_sales() -> None:
            valid_files, invalid_files = txn.write_apart(
                schema.ITEMS.name,
                loaders[schema.ITEMS.name](),
                expr(_VALID_ITEM_FILTER),
            )
            quarantined = txn.attach(QUARANTINE_TABLE, invalid_files)
            if self.strict and invalid_files.folders:
                item = quarantined.orderBy("batch_number", "id").first()
                raise FailedBatchError(
                    item.batch_number, f"item {item.id}: {item.reasons}"
                )
            items = txn.attach(
                schema.ITEMS.name,
                valid_files.keeping([*schema.ITEMS.columns, "batch_number"]),
            )
            inventory.advance_inventory(txn, loaders[inventory.STOCK_TABLE](), items)

        def write_table(table: schema.Table) -> None:
            txn.append(table.name, loaders[table.name]())

        write_ledger = partial(
            txn.append,
            LEDGER_TABLE,
            loaders[LEDGER_TABLE]().withColumn("load_name", lit(self.name)),
        )
        other_writes = [
            partial(write_table, table)
            for table in (schema.EVENTS, schema.ORDERS, schema.USERS)
        ]
        return run_in_parallel(
            self.layer.spark, [write_ledger, write_sales, *other_writes]
        )[0]


def count_rows_per_batch(layer: Layer) -> DataFrame:
    """Count the rows each committed batch added by scanning the layer's tables."""
    table_counts = [
        aggregate_by(
            select_columns(layer.read(table), batch_number=_batch_column(table)),
            "batch_number",
            **{count_col: count("*")},
        )
        for count_col, table in _TABLE_BY_COUNT_COLUMN.items()
    ]
    combined = union_all(
        [
            layer.read(LEDGER_TABLE).select("batch_number", "last_user_offset"),
            *table_counts,
        ]
    )
    return aggregate_by(
        combined.filter("batch_number IS NOT NULL"),
        "batch_number",
        last_user_offset=F.max("last_user_offset"),
        **{count_col: sum_counts(count_col) for count_col in _TABLE_BY_COUNT_COLUMN},
    )


def store_unbatched_rows(raw: Shop, layer: Layer) -> dict[schema.Table, DataFrame]:
    """Write the orders, items and events that belong to no batch to ``<table>_left_behind``, and return them."""
    unbatched = batches.left_behind(raw)
    with layer.transaction() as txn:
        writes = [
            partial(txn.replace, _left_behind(table), df)
            for table, df in unbatched.items()
        ]
        return dict(zip(unbatched, run_in_parallel(layer.spark, writes)))


def reconcile(raw: Shop, layer: Layer) -> DataFrame:
    """Reconcile raw users, orders, items and events by key and content hash after a load and ``store_unbatched_rows``.

    Each row should appear unchanged in exactly one location (loaded, quarantined or left behind). The last four
    columns count the keys that violate this.
    """
    stored_tables = layer.snapshot().tables
    row_hashes = []
    for table in schema.select_tables(schema.TRANSACTION):
        locations = {"loaded": table.name, "left_behind": _left_behind(table)}
        locations |= {"quarantined": QUARANTINE_TABLE} if table is schema.ITEMS else {}
        target_dfs = {
            location: layer.scan(stored_tables[name])
            for location, name in locations.items()
            if name in stored_tables
        }
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_expr = f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in table.columns)}) AS content"
        row_hashes += [
            df.selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS key",
                f"'{location}' AS place",
                hash_expr,
            )
            for location, df in {"raw": raw[table.name], **target_dfs}.items()
        ]
    count_exprs = {
        f"{location}_rows": count_if(col("place") == location)
        for location in _ROW_LOCATIONS
    }
    key_stats = aggregate_by(
        union_all(row_hashes),
        "table_name",
        "key",
        **count_exprs,
        differs=F.min("content") != F.max("content"),
    )
    target_count = expr("loaded_rows + quarantined_rows + left_behind_rows")
    return aggregate_by(
        key_stats,
        "table_name",
        **{count_col: F.sum(count_col) for count_col in count_exprs},
        missing=count_if(target_count == 0),
        doubled=count_if(target_count > 1),
        unexpected=count_if(col("raw_rows") == 0),
        changed=count_if("differs"),
    )


def recovery_drill(raw: Shop, layer: Layer, name: str = "recovery_drill") -> DataFrame:
    """Test on real storage how a load handles a crash, a restart, a no-op rerun and a reset.

    Loads the users in four batches and reports progress and committed row counts after each of six stages: initialize,
    load one batch, write the next without committing, restart and finish, rerun, reset. Every stage uses a
    new ``IncrementalLoad`` to simulate a job restart.
    """
    batch_size = max(1, -(-raw.users.count() // 4))
    stages = [
        IncrementalLoad.initialize,
        lambda load: load.run(max_batches=1),
        lambda load: load.write_batches(layer.transaction(), max_batches=1),
        IncrementalLoad.run,
        IncrementalLoad.run,
        IncrementalLoad.reset,
    ]
    progress_rows, snapshots = [], {}
    for stage, run_stage in enumerate(stages, start=1):
        load = IncrementalLoad(raw, layer, name, batch_size)
        run_stage(load)
        progress_rows.append((stage, *astuple(load.progress())))
        snapshots[stage] = layer.snapshot()
    progress = create_literal_frame(
        layer.spark, progress_rows, f"stage int, {PROGRESS_SCHEMA}"
    ).drop("last_run_at", "updated_at")
    return progress.join(
        _count_committed_rows(layer, snapshots), "stage", "left"
    ).fillna(0, list(_COUNT_COLUMN_BY_TABLE.values()))


def _count_committed_rows(layer: Layer, snapshots: dict[int, Snapshot]) -> DataFrame:
    """Count the rows in each stage's snapshot. Folders are immutable, so those shared by stages are scanned once."""
    scans = []
    for table, count_col in _COUNT_COLUMN_BY_TABLE.items():
        files_by_stage = {
            stage: snapshot.tables[table]
            for stage, snapshot in snapshots.items()
            if table in snapshot.tables
        }
        stages_by_folder = defaultdict(list)
        folders_by_stages = defaultdict(list)
        for stage, files in files_by_stage.items():
            for folder in files.folders:
                stages_by_folder[folder].append(stage)
        for folder, stages in stages_by_folder.items():
            folders_by_stages[tuple(stages)].append(folder)
        for stages, folders in folders_by_stages.items():
            df = layer.scan(
                TableFiles(files_by_stage[stages[0]].columns, {UNPARTITIONED: folders})
            )
            scans.append(
                select_columns(df, stages=lit(list(stages)), counted_as=lit(count_col))
            )
    count_exprs = {
        count_col: count_if(col("counted_as") == count_col)
        for count_col in _COUNT_COLUMN_BY_TABLE.values()
    }
    partial_counts = aggregate_by(union_all(scans), "stages", **count_exprs).withColumn(
        "stage", explode("stages")
    )
    return aggregate_by(
        partial_counts,
        "stage",
        **{count_col: F.sum(count_col) for count_col in count_exprs},
    )


def _batch_column(table: str) -> str:
    return "loaded_batch" if table == inventory.STOCK_TABLE else "batch_number"


def _left_behind(table: schema.Table) -> str:
    return f"{table.name}_left_behind"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
