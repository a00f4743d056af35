"""Append batches of related rows to stored tables, rejecting a whole batch on any key violation.

A feed is written once, and many batches are validated against the stored keys in a single pass. That pass builds a
bitmask per key, recording its presence in the target and in each batch. Batches are then accepted or rejected in order
using only those bitmasks, and accepting one only requires a commit that references its files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, expr, lit, when

from tillhouse import schema
from tillhouse.errors import ConstraintError
from tillhouse.functions.conversion import converted
from tillhouse.functions.measures import sum_counts
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.keys import require_no_violations
from tillhouse.operators.skew import lookup_join
from tillhouse.plans import batches, inventory
from tillhouse.plans.target import TargetTables
from tillhouse.schema import Table
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.layer import Layer, TableFiles
from tillhouse.sources.shop import Shop

_log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_no"
APPEND_RESULT_SCHEMA = (
    "batch_no int, table_name string, offered_rows bigint, null_keys bigint, repeated_keys bigint, "
    "existing_keys bigint, orphans bigint, bad_sales bigint, accepted boolean, target_rows bigint"
)

# Bit 0 of the bigint mask represents the target, and the sign bit is unused.
_TARGET_BIT = 1
_BATCHES_PER_PASS = 62


@dataclass(frozen=True)
class AppendResult:
    """Result for one batch and table: incoming row count, violation counts, and the table's row count afterwards."""

    batch_no: int
    table_name: str
    offered_rows: int = 0
    null_keys: int = 0
    repeated_keys: int = 0
    existing_keys: int = 0
    orphans: int = 0
    bad_sales: int = 0
    accepted: bool = False
    target_rows: int = 0


def append(
    layer: Layer, batch: Mapping[str, DataFrame], units: DataFrame | None = None
) -> None:
    """Append one batch via ``append_batches``, or raise ``ConstraintError`` and leave every table unchanged.

    Strings that exceed their column's length limit are also rejected.
    """
    feed = {}
    for name, df in batch.items():
        limited_fields = [
            field
            for field in schema.table_named(name).fields
            if field.limit and field.name in df.columns
        ]
        converted_columns = {
            field.name: converted(field, field.name) for field in limited_fields
        }
        too_long = (
            col(column).isNotNull() & value.isNull()
            for column, value in converted_columns.items()
        )
        require_no_violations(
            df.filter(lit(True).isin(*too_long)), f"text is too long for {name}"
        )
        feed[name] = df.withColumns({**converted_columns, BATCH_COLUMN: lit(0)})
    rejected = [
        result
        for result in append_batches(layer, feed, units=units)
        if not result.accepted
    ]
    if rejected:
        raise ConstraintError(f"nothing was appended because of {rejected}")


def append_batches(
    layer: Layer,
    feed: Mapping[str, DataFrame],
    parents: Shop | None = None,
    units: DataFrame | None = None,
) -> list[AppendResult]:
    """Validate batches in ascending ``batch_no`` order, commit each valid one atomically, and return results for all.

    Columns are matched by name. A primary key must be non-null and unique across the batch, the target and previously
    accepted batches. A foreign key may reference a row in any of those three; parent tables missing from the layer
    are read from ``parents``.

    If ``units`` (candidate rows for the inventory table) is given, a batch also updates the inventory: it inserts any
    missing units that its items reference and records their sales. An item that references no unit, or the same unit
    as another item, is then a violation.
    """
    tables = sorted(map(schema.table_named, feed), key=schema.TABLES.index)
    staging_txn = layer.transaction()
    aligned = {
        table: TargetTables(staging_txn).align(
            feed[table.name], table, keep=[BATCH_COLUMN]
        )
        for table in tables
    }
    write_tasks = [
        partial(staging_txn.write, table.name, df, partition=BATCH_COLUMN)
        for table, df in aligned.items()
    ]
    staged = dict(zip(tables, run_in_parallel(layer.spark, write_tasks)))
    batch_nos = sorted(
        {int(partition) for files in staged.values() for partition in files.partitions}
    )

    results = []
    for start in range(0, len(batch_nos), _BATCHES_PER_PASS):
        with scratch_scope(layer.spark):
            results += _validate_and_commit(
                layer,
                staged,
                batch_nos[start : start + _BATCHES_PER_PASS],
                parents,
                units,
            )
    for files in staged.values():
        staging_txn.discard(
            files.without(
                {str(result.batch_no) for result in results if result.accepted}
            )
        )
    return results


def _validate_and_commit(
    layer: Layer,
    staged: dict[Table, TableFiles],
    batch_nos: list[int],
    parents: Shop | None,
    units: DataFrame | None,
) -> list[AppendResult]:
    """Validate a group of batches in one pass, and commit the valid ones in order."""
    target = TargetTables(layer.transaction())
    bit = expr(
        f"shiftleft(1L, int(array_position(array({', '.join(map(str, batch_nos))}), {BATCH_COLUMN})))"
    )
    partitions = [*map(str, batch_nos)]
    incoming = {
        table: layer.scan(files.only(partitions)).withColumn("bit", bit)
        for table, files in staged.items()
    }

    def read_stored_keys(table: Table) -> DataFrame:
        is_external = (
            parents and table not in staged and table.name not in target.change.tables
        )
        keys = (parents[table.name] if is_external else target.read(table)).select(
            table.key
        )
        return (
            keys.union(units.select(table.key))
            if units is not None and table is schema.UNITS
            else keys
        )

    tables = {
        *staged,
        *(
            schema.table_named(fk.parent)
            for table in staged
            for fk in table.foreign_keys
        ),
    }
    stats = run_in_parallel(
        layer.spark,
        [
            partial(_holders, table, read_stored_keys(table), incoming)
            for table in tables
        ],
    )
    key_masks = {table.name: keys for table, keys in zip(tables, stats)}
    summary = [
        _count_by_key_presence(table, df, key_masks) for table, df in incoming.items()
    ]
    check_sales = units is not None and schema.ITEMS in staged
    summary = materialize(
        union_all(
            [*summary, _count_invalid_sales(incoming[schema.ITEMS])]
            if check_sales
            else summary
        )
    )
    row_counts = dict(
        zip(
            staged,
            run_in_parallel(
                layer.spark, [target.read(table).count for table in staged]
            ),
        )
    )

    results, committed_mask = [], _TARGET_BIT
    for bit_index, batch_no in enumerate(batch_nos, start=1):
        counts = {
            name: rest
            for name, *rest in _count_violations(
                summary, 1 << bit_index, committed_mask
            ).collect()
        }
        accepted = not any(any(violations) for _, *violations in counts.values())
        if accepted:
            _commit_batch(
                layer,
                {table: files.only([str(batch_no)]) for table, files in staged.items()},
                batch_no,
                units,
            )
            committed_mask |= 1 << bit_index
        else:
            _log.info("batch %d was rejected", batch_no)
        for table in staged:
            row_counts[table] += (
                counts[table.name][0] if accepted and table.name in counts else 0
            )
            stats = counts.get(table.name, ())
            results.append(
                AppendResult(
                    batch_no,
                    table.name,
                    *stats,
                    accepted=accepted,
                    target_rows=row_counts[table],
                )
            )
    return results


def _commit_batch(
    layer: Layer, batch: dict[Table, TableFiles], batch_no: int, units: DataFrame | None
) -> None:
    with layer.transaction() as txn:
        target = TargetTables(txn)
        appended = {
            table: target.attach(table, files)
            for table, files in batch.items()
            if files.folders
        }
        if units is not None and schema.ITEMS in appended:
            inventory.apply_sales(target, appended[schema.ITEMS], units, batch_no)


def _holders(
    table: Table, stored_keys: DataFrame, offered: dict[Table, DataFrame]
) -> DataFrame:
    """Build presence (``holds``) and duplicate (``repeats``) bitmasks for each ``key`` that incoming rows use."""
    references = [
        select_columns(df, key=column)
        for child, df in offered.items()
        for column in _referencing_columns(table, child)
    ]
    existing_keys = stored_keys.toDF("key").join(
        union_all(references).distinct(), "key", "left_semi"
    )
    occurrences = [
        select_columns(
            existing_keys, "key", bit=lit(_TARGET_BIT).cast("bigint"), copies=lit(1)
        )
    ]
    if table in offered:
        incoming_keys = select_columns(offered[table], "bit", key=table.key).filter(
            "key IS NOT NULL"
        )
        occurrences.append(aggregate_by(incoming_keys, "key", "bit", copies=count("*")))
    duplicate_mask = expr("bit_or(IF(copies > 1, bit, 0))")
    return materialize(
        aggregate_by(
            union_all(occurrences), "key", holds=bit_or("bit"), repeats=duplicate_mask
        )
    )


def _referencing_columns(table: Table, child: Table) -> Sequence[str]:
    return (
        [table.key]
        if child is table
        else [fk.column for fk in child.foreign_keys if fk.parent == table.name]
    )


def _count_by_key_presence(
    table: Table, df: DataFrame, holders: dict[str, DataFrame]
) -> DataFrame:
    """Count a table's incoming rows, grouped by batch and by their primary and foreign key bitmasks."""
    pk_masks = holders[table.name].withColumnRenamed("key", table.key)
    joined = lookup_join(df, pk_masks, table.key, spread_by=F.hash(*df.columns))
    for fk in table.foreign_keys:
        parent_df = select_columns(
            holders[fk.parent], **{fk.column: "key", f"{fk.column}_holders": "holds"}
        )
        joined = lookup_join(
            joined, parent_df, fk.column, spread_by=table.key, keys_from=df
        )
    parent_masks = [
        expr(
            f"IF({fk.column} IS NULL, {_TARGET_BIT}, coalesce({fk.column}_holders, 0))"
        )
        for fk in table.foreign_keys
    ]
    joined = joined.withColumn("parents", array(*parent_masks).cast("array<bigint>"))
    counts = aggregate_by(
        joined, "bit", "holds", "repeats", "parents", offered=count("*")
    )
    return counts.withColumns({"table_name": lit(table.name), "bad_sales": lit(0)})


def _count_invalid_sales(items: DataFrame) -> DataFrame:
    violations = batches.sold_once_violations(
        select_columns(items, "id", "inventory_item_id", batch_number="bit")
    )
    counts = aggregate_by(
        violations, col("batch_number").alias("bit"), bad_sales=F.sum("item_rows")
    )
    return counts.withColumn("table_name", lit(schema.ITEMS.name))


def _count_violations(cases: DataFrame, bit: int, committed_mask: int) -> DataFrame:
    """Compute the per-table ``AppendResult`` counts for the batch identified by ``bit``.

    ``committed_mask`` holds the bits of the target and of all batches accepted so far.
    """

    def count_where(condition: str) -> Column:
        return sum_counts(when(expr(condition), col("offered")))

    return aggregate_by(
        cases.filter(col("bit") == bit).withColumn(
            "in_target", lit(committed_mask).cast("bigint")
        ),
        "table_name",
        offered_rows=sum_counts("offered"),
        null_keys=count_where("holds IS NULL"),
        repeated_keys=count_where("(repeats & bit) != 0"),
        existing_keys=count_where("(holds & in_target) != 0"),
        orphans=count_where(
            "exists(parents, holders -> (holders & (in_target | bit)) = 0)"
        ),
        bad_sales=sum_counts("bad_sales"),
    )
