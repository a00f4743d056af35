"""Merge-on-read storage for large tables that receive small streaming updates.

Each batch appends only its changed rows to the delta table ``<name>_recent``, tagged with the batch ID. Readers merge
them with the base table ``<name>_settled``. Every ``COMPACTION_THRESHOLD`` batches, the deltas are compacted into the
base table, rewriting the affected partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from tillhouse.operators.frames import select_columns
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.sources.layer import Transaction
from tillhouse.sources.partitions import collect_partition_labels

SETTLED, RECENT = "_settled", "_recent"
COMPACTION_THRESHOLD = 32


def merge_latest_rows(base_df: DataFrame, delta_df: DataFrame | None) -> DataFrame:
    """Return the unchanged base rows plus the latest version of each changed row, excluding deleted rows."""
    if delta_df is None:
        return base_df
    latest_df = deduplicate_by_key(
        delta_df, ["row_key"], [desc("revised_in"), "removed"]
    ).filter("NOT removed")
    join_key = struct(*delta_df.schema["row_key"].dataType.names)
    unchanged_df = base_df.join(
        delta_df.select("row_key"), join_key == col("row_key"), "left_anti"
    )
    return unchanged_df.unionByName(latest_df.select(*base_df.columns))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table keyed by ``key`` with null-safe equality. ``partition`` must be derived from the key columns."""

    name: str
    key: Sequence[str]
    partition: Column

    def labels(self, txn: Transaction) -> set[str]:
        """Return the labels of all partitions with base or delta rows."""
        delta_df = self._recent(txn)
        return {
            *txn.labels(self.name + SETTLED),
            *(
                ()
                if delta_df is None
                else collect_partition_labels(delta_df, self.partition)
            ),
        }

    def read(
        self, txn: Transaction, labels: Collection[str], like: DataFrame
    ) -> DataFrame:
        """Read the current rows of the given partitions. A missing table is empty, with the schema of ``like``."""
        delta_df = self._recent(txn)
        pruned_delta_df = (
            None if delta_df is None else delta_df.filter(self.partition.isin(*labels))
        )
        return merge_latest_rows(
            txn.read(self.name + SETTLED, labels, like), pruned_delta_df
        )

    def revise(
        self,
        txn: Transaction,
        batch_id: int,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Delete the rows in ``deletes_df``, then upsert the rows in ``upserts_df``."""
        if not txn.labels(self.name + SETTLED) and self._recent(txn) is None:
            txn.replace(self.name + SETTLED, upserts_df, self.partition)
            return
        changes_df = upserts_df.withColumn("removed", lit(False))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.withColumn("removed", lit(True))
            )
        delta_df = select_columns(
            changes_df,
            "*",
            row_key=struct(*self.key),
            revised_in=lit(batch_id).cast("bigint"),
        )
        txn.append(self.name + RECENT, delta_df)
        if len(txn.tables[self.name + RECENT].folders) >= COMPACTION_THRESHOLD:
            affected_labels = collect_partition_labels(
                self._recent(txn), self.partition
            )
            txn.replace(
                self.name + SETTLED,
                self.read(txn, affected_labels, upserts_df),
                self.partition,
                affected_labels,
            )
            txn.drop(self.name + RECENT)

    def _recent(self, txn: Transaction) -> DataFrame | None:
        return (
            txn.read(self.name + RECENT) if self.name + RECENT in txn.tables else None
        )
