"""Referential integrity and cardinality reports for the nine foreign key relationships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, isnull, when

from tillhouse import schema
from tillhouse.functions.measures import safe_divide, sum_counts
from tillhouse.operators.frames import (
    create_literal_frame,
    select_columns,
    aggregate_by,
    union_all,
)
from tillhouse.sources.shop import Shop

_RELATIONSHIP_COLUMNS = ("child_table", "column_name", "parent_table")


def orphan_counts(shop: Shop) -> DataFrame:
    """Count child rows with a null or unmatched foreign key per relationship. Nulls count as failures here."""
    is_orphan = col("key").isNotNull() & ~col("has_parent")
    counts = _aggregate_per_relationship(
        shop,
        child_rows=sum_counts("children"),
        null_rows=sum_counts(when(isnull("key"), col("children"))),
        orphan_rows=sum_counts(when(is_orphan, col("children"))),
        missing_parents=count_if(is_orphan),
    )
    failure_rate = safe_divide(col("null_rows") + col("orphan_rows"), "child_rows")
    return counts.withColumn("failed_share", failure_rate).drop("one_per_parent")


def children_per_parent(shop: Shop) -> DataFrame:
    """Profile each relationship's child counts per parent and count parents that exceed the declared cardinality."""
    child_count = when(col("has_parent"), col("children"))
    aggregates = {
        "parents": count(child_count),
        "childless": count_if(child_count == 0),
        "min_children": F.min(child_count),
        "max_children": F.max(child_count),
        "mean_children": avg(child_count),
    }
    profile = _aggregate_per_relationship(
        shop, **aggregates, several=count_if(child_count > 1)
    )
    return select_columns(
        profile.withColumn(
            "declared", when(col("one_per_parent"), "1:0..1").otherwise("1:N")
        ),
        *_RELATIONSHIP_COLUMNS,
        "declared",
        *aggregates,
        violations=when(col("one_per_parent"), col("several")).otherwise(0),
    )


def _aggregate_per_relationship(shop: Shop, **aggregates: Column) -> DataFrame:
    """Apply ``aggregates`` per relationship to per-key rows with ``key``, ``children`` (a count) and ``has_parent``.

    Each table is scanned once for all its relationships. Parent and child keys are matched by aggregation instead of
    a join, so child rows with a hot key are partially aggregated before the shuffle.
    """
    foreign_keys = list(enumerate(schema.FOREIGN_KEYS))
    key_dfs = []
    for table in schema.TABLES:
        stack_rows = [
            f"{index}, {fk.column}, false"
            for index, fk in foreign_keys
            if fk.child == table.name
        ]
        stack_rows += [
            f"{index}, {table.key}, true"
            for index, fk in foreign_keys
            if fk.parent == table.name
        ]
        key_dfs.append(
            shop[table.name].selectExpr(
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (link, key, parent)"
            )
        )
    key_counts = aggregate_by(
        union_all(key_dfs),
        "link",
        "key",
        children=count_if(~col("parent")),
        has_parent=bool_or("parent"),
    )
    relationships = create_literal_frame(
        key_counts.sparkSession,
        [
            (index, fk.child, fk.column, fk.parent, fk.one_per_parent)
            for index, fk in foreign_keys
        ],
        "link int, child_table string, column_name string, parent_table string, one_per_parent boolean",
    )
    totals = aggregate_by(
        union_all([key_counts, relationships.select("link")]), "link", **aggregates
    )
    return relationships.join(totals, "link").drop("link")
