"""Key constraint checks and merges by key, which plain Parquet files do not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.errors import ConstraintError
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.ordering import SortOrder, top_n_per_group
from tillhouse.operators.skew import is_broadcastable, lookup_join, prefilter_by_keys
from tillhouse.scratch import materialize

_MAX_ERROR_EXAMPLES = 5


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def primary_key_violations(
    incoming: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Count incoming rows (``feed_rows``) per ``key_value`` and ``violation``: 'null_key', 'repeated' or 'exists'."""
    key_counts = aggregate_by(
        incoming, col(key).alias("key_value"), feed_rows=count("*")
    )
    existing_keys = select_columns(
        prefilter_by_keys(target.select(key), incoming.select(key), [key]),
        key_value=key,
        held=lit(True),
    )
    violations = array(
        when(isnull("key_value"), "null_key").when(col("feed_rows") > 1, "repeated"),
        when(col("held"), "exists"),
    )
    joined = key_counts.join(existing_keys, "key_value", "left")
    return joined.select(
        "key_value", explode(array_compact(violations)).alias("violation"), "feed_rows"
    )


def find_missing_keys(child_df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct non-null foreign keys missing from ``parent_keys``, whose columns define the join key.

    The result is nearly always small, so once its size is known it can be broadcast even if neither input can.
    """
    join_keys = parent_keys.columns
    child_keys = child_df.select(*join_keys).dropna().distinct()
    known_keys = (
        prefilter_by_keys(parent_keys, child_keys, join_keys)
        .distinct()
        .withColumn("_known", lit(True))
    )
    # Avoid an anti join: the optimizer may push it below the aggregate, where hot keys are not yet deduplicated.
    missing = (
        child_keys.join(known_keys, join_keys, "left")
        .filter("_known IS NULL")
        .select(*join_keys)
    )
    return missing if is_broadcastable(missing) else materialize(missing)


def orphans(
    child_df: DataFrame, parent_keys: DataFrame, *, spread_by: str
) -> DataFrame:
    """Return child rows with a non-null foreign key missing from ``parent_keys``, whose columns define the join key."""
    join_keys = parent_keys.columns
    non_null = child_df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in join_keys)
    )
    if is_broadcastable(parent_keys):
        return lookup_join(
            non_null, parent_keys, join_keys, "left_anti", spread_by=spread_by
        )
    return lookup_join(
        non_null,
        find_missing_keys(non_null, parent_keys),
        join_keys,
        "left_semi",
        spread_by=spread_by,
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row for each key, sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_choice").drop("_choice")


def select_new_rows(
    target: DataFrame, incoming: DataFrame, key: str, prefer: Sequence[str] = ()
) -> DataFrame:
    """Return one incoming row for each non-null key missing from the target, with the target's columns.

    Duplicates are resolved by sorting ascending on the ``prefer`` columns and then all others, nulls last, and keeping
    the first row. This makes the result independent of input order.
    """
    sort_cols = dict.fromkeys([*prefer, *target.columns])
    non_null = incoming.filter(col(key).isNotNull())
    deduplicated = deduplicate_by_key(
        non_null, [key], [asc_nulls_last(column) for column in sort_cols]
    )
    existing_keys = prefilter_by_keys(target.select(key), non_null.select(key), [key])
    return deduplicated.join(existing_keys, key, "left_anti").select(*target.columns)


def fill_nulls_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    column: str,
    sort_by: Column | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` from ``updates``, which must have at most one row per key.

    Any other columns in ``updates`` record the value's lineage and are copied with it. If ``sort_by``, an expression
    over the key, is given, the output is sorted by it in the same shuffle that applies the updates.
    """
    update_cols = [name for name in updates.columns if name != key]
    update_structs = select_columns(
        updates.filter(isnotnull(column)), key, _offer=struct(*update_cols)
    )
    joined = (
        target.join(update_structs, key, "left")
        if sort_by is None
        else _join_by_range_sort(target, update_structs, key, sort_by)
    )
    should_fill = isnull(column) & isnotnull("_offer")
    filled = {
        name: when(should_fill, col("_offer")[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined.withColumns(filled).select(*target.columns)


def _join_by_range_sort(
    target: DataFrame, updates: DataFrame, key: str, sort_by: Column
) -> DataFrame:
    """Left join ``_offer`` onto ``target`` by key, using a distributed sort of both inputs."""
    combined = union_all(
        [target.withColumn("_in_target", lit(True)), updates.filter(isnotnull(key))]
    )
    partitioned = combined.withColumn("_label", sort_by).repartitionByRange(
        "_label", key
    )
    update = first("_offer", ignorenulls=True).over(Window.partitionBy("_label", key))
    return partitioned.withColumn("_offer", update).filter("_in_target")
