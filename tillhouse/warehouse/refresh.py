"""Incremental refresh of a stored star schema.

The shop tables have no change log, so each run compares the current source data with the stored tables. It rewrites
only the id bucket partitions that contain changes. Dimension keys are derived from the ids, so they are stable.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tillhouse.operators.frames import select_columns
from tillhouse.operators.keys import require_no_violations
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer, Transaction
from tillhouse.sources.partitions import id_bucket_partition, collect_partition_labels
from tillhouse.sources.shop import Shop
from tillhouse.warehouse import gold
from tillhouse.warehouse.silver import FULFILMENT_TIMES, snapshot_before

RUN_COLUMNS = ("inserted_run", "versions", "changed_run")

_PROGRESS_KEY = "gold_refresh"


def refresh_star(shop: Shop, layer: Layer, cutoff: datetime | None = None) -> None:
    """Refresh the fact and dimension tables in one commit, using data before ``cutoff``, or all data if it is None.

    New rows are inserted and changed ones updated. Each row tracks its ``inserted_run``, its number of ``versions`` and
    its last ``changed_run``. Nothing is committed if the cutoff is earlier than the last run's, or if it is the same
    and no rows changed. The first run overwrites a star schema created by a full build.
    """
    transaction = layer.transaction()
    last_run = transaction.progress.get(_PROGRESS_KEY, {"run": 0, "cutoff": ""})
    current_run = {
        "run": last_run["run"] + 1,
        "cutoff": (cutoff or datetime.max).isoformat(),
    }
    if current_run["cutoff"] < last_run["cutoff"]:
        return
    snapshot = shop if cutoff is None else snapshot_before(shop, cutoff)
    keys = {gold.FACT_TABLE: "order_item_id", **gold.DIMENSION_KEYS}
    with scratch_scope(layer.spark):
        star = gold.star_tables(
            gold.fact_source(snapshot, FULFILMENT_TIMES), snapshot, FULFILMENT_TIMES
        )
        upserts = [
            partial(_upsert, transaction, name, df, keys[name], current_run["run"])
            for name, df in star.items()
        ]
        has_changes = any(run_in_parallel(layer.spark, upserts))
    if has_changes or current_run["cutoff"] != last_run["cutoff"]:
        with transaction:
            tables = {name: transaction.read(name) for name in star}
            require_no_violations(
                gold.dimension_key_violations(tables), "fact keys lack a single member"
            )
            transaction.progress[_PROGRESS_KEY] = current_run


def _upsert(
    change: Transaction, table: str, rows: DataFrame, key: str, run: int
) -> bool:
    """Upsert ``rows`` into ``table`` by ``key`` and return whether anything changed."""
    incoming = rows.withColumns(
        {"inserted_run": lit(run), "versions": lit(1), "changed_run": lit(run)}
    )
    if (
        table not in change.tables
        or list(change.tables[table].columns) != incoming.columns
    ):
        change.replace(table, incoming, id_bucket_partition(key))
        return True
    existing = select_columns(
        change.read(table), key, was=struct(*rows.columns), runs=struct(*RUN_COLUMNS)
    )
    new_or_changed = incoming.join(existing, key, "left").filter(
        ~struct(*rows.columns).eqNullSafe(col("was"))
    )
    audit_columns = {
        "inserted_run": coalesce("runs.inserted_run", "inserted_run"),
        "versions": expr("coalesce(runs.versions, 0) + 1"),
    }
    upserts = materialize(
        new_or_changed.withColumns(audit_columns).select(*incoming.columns)
    )
    changed_partitions = collect_partition_labels(upserts, id_bucket_partition(key))
    if changed_partitions:
        unchanged = change.read(table, changed_partitions).join(
            upserts, key, "left_anti"
        )
        change.replace(
            table,
            upserts.unionByName(unchanged),
            id_bucket_partition(key),
            changed_partitions,
        )
    return bool(changed_partitions)
