"""Row indexes, ranks and window functions that avoid sending a whole table or a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.operators.frames import named, select_columns, aggregate_by
from tillhouse.operators.skew import (
    group_key,
    is_broadcastable,
    lookup_join,
    split_large_groups,
)
from tillhouse.scratch import materialize

LARGE_GROUP_SETTING = "spark.tillhouse.largeGroupRows"
_LARGE_GROUP_ROWS = 100_000

SortOrder = Sequence[Column | str]


def get_large_group_threshold(df: DataFrame) -> int:
    """Return the maximum number of rows per group to process in a single task."""
    return int(df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(_LARGE_GROUP_ROWS)))


def with_row_index(
    df: DataFrame, order_by: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive 0-based row index. ``order_by`` must end in a unique column, which also splits hot values.

    A distributed sort produces consecutive sorted runs. Each index is the row count of all earlier runs plus the row's
    index within its run. Only one count per run is collected to the driver.
    """
    runs = _materialize_sorted_runs(df, order_by)
    return runs.withColumn(
        output_col, _run_offset(runs, count("*")) + col("_place")
    ).drop("_run", "_place")


def with_running_total(
    df: DataFrame, order_by: SortOrder, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``amount`` in ``order_by`` order, including the current row."""
    runs = _materialize_sorted_runs(df, order_by)
    running_window = (
        Window.partitionBy("_run")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(coalesce(amount, lit(0)))
    return runs.withColumn(
        output_col, _run_offset(runs, total) + total.over(running_window)
    ).drop("_run", "_place")


def with_running_count(
    df: DataFrame, order_by: SortOrder, condition: Column, output_col: str
) -> DataFrame:
    """Add the cumulative count of rows matching ``condition`` in ``order_by`` order, including the current row."""
    return with_running_total(df, order_by, condition.cast("int"), output_col)


def top_n(df: DataFrame, order_by: SortOrder, limit: int, output_col: str) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot group shuffles ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of any size.

    Every row has a 0-based ``position`` within its group. Groups of ordinary size use Spark's window functions. Groups
    above ``spark.tillhouse.largeGroupRows`` are held separately in ``large``, where the same columns are computed
    with a distributed sort, aggregates and joins.
    """

    group: tuple[str, ...]
    order: tuple[Column | str, ...]
    ordinary: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
    ) -> OrderedGroups:
        """Order the rows within each group. ``df`` is read several times, so it should be stored or materialized.

        The last entry of ``order_by`` must be a plain column that is unique within a group.
        """
        ordinary, large = df, None
        if not is_broadcastable(df):
            ordinary, large = split_large_groups(
                df, group_cols, get_large_group_threshold(df), spread_by=order_by[-1]
            )
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ordinary = ordinary.withColumn(
            "position", F.row_number().over(window).cast("bigint") - 1
        )
        if large is not None:
            large = with_row_index(large.drop("group_size"), [*group_cols, *order_by])
            large = _join_aggregates(large, group_cols, {"_start": F.min("position")})
            large = large.withColumn("position", col("position") - col("_start")).drop(
                "_start"
            )
        return cls(tuple(group_cols), tuple(order_by), ordinary, large)

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.large is None
            else self.ordinary.unionByName(self.large)
        )

    def with_aggregates(
        self, *subgroup_cols: str, **aggregates: Column
    ) -> OrderedGroups:
        """Add group-level aggregates to each row, optionally partitioning further by ``subgroup_cols``."""
        group_cols = (*self.group, *subgroup_cols)
        window = Window.partitionBy(*group_cols)
        ordinary = self.ordinary.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )
        large = (
            None
            if self.large is None
            else _join_aggregates(self.large, group_cols, aggregates)
        )
        return replace(self, ordinary=ordinary, large=large)

    def with_next(self, **values: Column) -> OrderedGroups:
        """Add ``values`` from the next row, like ``lead``. They are null for the last row of each group."""
        window = Window.partitionBy(*self.group).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {name: lead(value).over(window) for name, value in values.items()}
        )
        if self.large is None:
            return replace(self, ordinary=ordinary)
        keyed = self.large.withColumn("_group", group_key(self.group))
        next_rows = select_columns(
            keyed, "_group", position=col("position") - 1, **values
        )
        large = keyed.join(next_rows, ["_group", "position"], "left").drop("_group")
        return replace(self, ordinary=ordinary, large=large)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    unique_col: str,
    output_col: str,
) -> DataFrame:
    """Rank by ``value_col`` descending: 1 plus the number of rows in the group with a higher value."""
    ordered = OrderedGroups.of(
        df if is_broadcastable(df) else materialize(df),
        group_cols,
        [desc(value_col), unique_col],
    )
    ranked = ordered.with_aggregates(value_col, _ahead=F.min("position")).rows
    return ranked.withColumn(output_col, col("_ahead") + 1).drop("_ahead", "position")


def _join_aggregates(
    df: DataFrame, group_cols: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    aggregated = materialize(aggregate_by(df, *group_cols, **aggregates))
    if not group_cols:
        return df.select(
            "*", *named({name: aggregated.select(name).scalar() for name in aggregates})
        )
    keyed = df.withColumn("_group", group_key(group_cols))
    aggregated = select_columns(aggregated, *aggregates, _group=group_key(group_cols))
    return lookup_join(keyed, aggregated, "_group", spread_by="position").drop("_group")


def _materialize_sorted_runs(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally and materialize the result, because the sampled partition bounds differ on each evaluation."""
    # The lower 33 bits of this ID are the row index within the partition.
    local_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return materialize(
        df.orderBy(*order_by).withColumns(
            {"_run": spark_partition_id(), "_place": local_index}
        )
    )


def _run_offset(runs: DataFrame, aggregate: Column) -> Column:
    """Return the sum of ``aggregate`` over all runs before the current row's run."""
    run_totals = dict(runs.groupBy("_run").agg(aggregate).collect())
    offsets = accumulate(
        (run_totals.get(run, 0) for run in range(max(run_totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_run]")
