"""Iterative graph algorithms built on joins and aggregations, materialized periodically to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    when,
)

from tillhouse.functions.measures import safe_divide, sum_counts
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.ordering import with_row_index
from tillhouse.operators.skew import (
    SALT,
    Salting,
    estimate_size_bytes,
    is_broadcastable,
    lookup_join,
)
from tillhouse.scratch import materialize

_CHECKPOINT_INTERVAL = 5
_MATRIX_BYTES_PER_TASK = 4 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its ``component``, given undirected edges as two id columns.

    The minimum node of each component is omitted from the output. Uses the alternating large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so even long chains converge in few
    iterations. A node's neighbours are only aggregated, never collected into a list.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        select_columns(edges, node=greatest("a", "b"), lower=least("a", "b")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("lower", "component")


def absorption_probabilities(transitions: DataFrame, num_steps: int) -> DataFrame:
    """Compute the probability of reaching the goal from each ``state`` of a Markov chain.

    Returns each state's outgoing transition count (``moves``) and its probability of reaching the goal in one step
    (``direct``) and within ``num_steps`` (``chance``).

    Each input row counts (``taken``) the transitions from a ``state`` to the ``goal``, to a ``next_state`` or, if
    neither is set, out of the chain. States are indexed first, so the iterative joins carry no strings.
    """
    goal_count = sum_counts(when(col("goal"), col("taken")))
    states = aggregate_by(
        transitions,
        "state",
        moves=F.sum("taken"),
        direct=safe_divide(goal_count, F.sum("taken")),
    )
    states = with_row_index(states, ["state"], "source")
    edges = lookup_join(
        transitions.filter("next_state IS NOT NULL"),
        states,
        "state",
        "inner",
        spread_by="next_state",
    )
    targets = select_columns(states, next_state="state", target="source")
    edges = lookup_join(
        edges, targets, "next_state", "inner", spread_by="state", keys_from=transitions
    )
    matrix = union_all(
        [
            select_columns(
                edges, "source", "target", weight=safe_divide("taken", "moves")
            ),
            select_columns(states, "source", weight="direct"),
        ]
    )
    probabilities = _iterate_matrix_product(
        materialize(matrix),
        select_columns(states, "source", chance="direct"),
        num_steps - 1,
    )
    return states.join(probabilities, "source").drop("source")


def _iterate_matrix_product(
    matrix: DataFrame, vector: DataFrame, num_steps: int
) -> DataFrame:
    """Multiply a vector by a sparse matrix ``num_steps`` times. An entry with a null target is a constant term.

    The matrix is partitioned once, so each join moves only the vector. The vector has the same rows in every step, so
    its initial size determines whether it is broadcast or shuffled to join a salted matrix.
    """
    if is_broadcastable(vector):
        join_keys, distribute = ["target"], broadcast
        # Partition by source to avoid a shuffle in each step. No source has more entries than the vector has rows.
        matrix = matrix.repartition(
            1 + estimate_size_bytes(matrix) // _MATRIX_BYTES_PER_TASK, "source"
        )
    else:
        salting = Salting.of_hot_keys(matrix, ["target"])
        join_keys = ["target", SALT]
        distribute = salting.repeat
        matrix = (
            salting.spread(matrix, "source")
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
        )
    matrix = matrix.persist()
    try:
        for step in range(1, num_steps + 1):
            joined = matrix.join(
                distribute(vector.toDF("target", "onward")), join_keys, "left"
            )
            vector = aggregate_by(
                joined, "source", chance=expr("sum(weight * coalesce(onward, 1))")
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == num_steps:
                vector = materialize(vector)
    finally:
        matrix.unpersist()
    return vector


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (id, points_down)"
    )
    degrees = aggregate_by(
        endpoints, "id", down=count_if("points_down"), total=count("*")
    )
    return degrees.filter("down > 0 AND total > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = select_columns(
        aggregate_by(edges, "node", least=F.min("lower")), "least", lower="node"
    )
    return select_columns(
        lookup_join(edges, min_neighbours, "lower", spread_by="node"),
        "node",
        lower=coalesce("least", "lower"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges,
        aggregate_by(edges, "node", least=F.min("lower")),
        "node",
        spread_by="lower",
    )
    return select_columns(
        joined, node=expr("IF(lower = least, node, lower)"), lower="least"
    ).distinct()
