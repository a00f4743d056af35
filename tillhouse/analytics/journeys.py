"""Clickstream funnel and path-to-purchase analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.frames import select_columns, aggregate_by, union_all
from tillhouse.operators.graphs import absorption_probabilities
from tillhouse.operators.ordering import (
    OrderedGroups,
    get_large_group_threshold,
    top_n_per_group,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

CHECKOUT_STEPS = (retail.PRODUCT_VIEW, retail.CART, retail.PURCHASE)

_STEP_SEPARATOR = ">"


def conversion_funnel(
    events: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS
) -> DataFrame:
    """Count visits that reach each event type in ``steps`` in order, with the drop-off at each step.

    Other events may occur between steps.
    """
    visits = _ordered_visits(events.filter(col("event_type").isin(*steps)))
    previous_position = lit(-1)
    for step_no, step in enumerate(steps, start=1):
        is_next_step = retail.is_event(step) & (col("position") > previous_position)
        visits = visits.with_aggregates(
            **{f"step_{step_no}": _first_position(is_next_step)}
        )
        previous_position = col(f"step_{step_no}")

    step_counts = [
        count_if(expr(f"position = step_{step_no}"))
        for step_no in range(1, len(steps) + 1)
    ]
    total_visits = events.agg(count_distinct("session_id")).scalar()
    counts = select_columns(
        aggregate_by(visits.rows, reaching=array(*step_counts)),
        counts=array_prepend("reaching", total_visits),
    )
    previous_count = expr("counts[index]")
    current_count = expr("counts[index + 1]")
    return select_columns(
        counts.select(
            "counts", posexplode(lit(list(steps))).alias("index", "event_type")
        ),
        step_no=col("index") + 1,
        event_type="event_type",
        visits=current_count,
        dropped=previous_count - current_count,
        step_rate=safe_divide(current_count, previous_count),
    )


def customer_journeys(events: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most common event-type sequences per scope.

    The 'whole' scope covers the entire visit; 'to_purchase' covers it up to and including its first purchase.
    """
    visits = _ordered_visits(events.filter("event_type IS NOT NULL"))
    paths = _count_paths(_ordinary_paths(visits.ordinary))
    if visits.large is not None:
        long_visits = visits.with_aggregates(
            purchase=_first_position(retail.is_event(retail.PURCHASE))
        ).large
        paths = _count_paths(
            union_all([paths, _long_visit_candidate_paths(long_visits, paths, limit)])
        )
    totals = aggregate_by(paths, "scope", all_visits=F.sum("visits"))
    ranked = _top_paths(paths.filter("path IS NOT NULL"), limit).join(totals, "scope")
    return select_columns(
        ranked,
        "scope",
        "path_rank",
        "path",
        "visits",
        visit_share=safe_divide("visits", "all_visits"),
    )


def sessions_before_purchase(events: DataFrame) -> DataFrame:
    """Count each buyer's visits that started before the visit containing their first purchase."""
    user_events = events.dropna(subset=["user_id", "session_id", "created_at"])
    visits = materialize(
        aggregate_by(user_events, "user_id", "session_id", start=F.min("created_at"))
    )
    first_purchases = aggregate_by(
        user_events.filter(retail.is_event(retail.PURCHASE)),
        "user_id",
        first_purchase_at=F.min("created_at"),
        session_id=min_by("session_id", struct("created_at", "id")),
    )
    buyers = select_columns(
        first_purchases.join(visits, ["user_id", "session_id"]),
        "user_id",
        "first_purchase_at",
        purchase_session_id="session_id",
        purchase_visit_start="start",
    )
    return aggregate_by(
        lookup_join(visits, buyers, "user_id", "inner", spread_by="session_id"),
        *("user_id", "first_purchase_at", "purchase_session_id"),
        visits_before=count_if(col("start") < col("purchase_visit_start")),
    )


def page_purchase_chance(events: DataFrame, max_moves: int) -> DataFrame:
    """Compute the probability of reaching a purchase from each page within ``max_moves`` transitions.

    Navigation is modeled as a Markov chain fitted to past visits. Every event before its visit's first purchase is
    one transition: to that purchase, to the next page, or out of the site.
    """
    visits = _ordered_visits(
        events.filter("uri IS NOT NULL").withColumn("page", retail.page()), "page"
    )
    visits = visits.with_next(next_page=col("page"))
    visits = visits.with_aggregates(
        purchase=_first_position(retail.is_event(retail.PURCHASE))
    )
    next_is_purchase = expr("position + 1 <=> purchase")
    transitions = select_columns(
        visits.rows.filter("purchase IS NULL OR position < purchase"),
        state="page",
        goal=next_is_purchase,
        next_state=when(~next_is_purchase, col("next_page")),
    )
    transition_counts = materialize(
        aggregate_by(transitions, "state", "goal", "next_state", taken=count("*"))
    )
    return absorption_probabilities(transition_counts, max_moves).toDF(
        "page", "moves", "direct_chance", "purchase_chance"
    )


def _ordered_visits(events: DataFrame, *columns: str) -> OrderedGroups:
    visit_events = events.filter("session_id IS NOT NULL")
    projected = visit_events.select(
        "session_id", "sequence_number", "id", "event_type", *columns
    )
    return OrderedGroups.of(projected, ["session_id"], retail.visit_order())


def _first_position(condition: Column) -> Column:
    return F.min(when(condition, col("position")))


def _ordinary_paths(events: DataFrame) -> DataFrame:
    """Build one path per visit and scope. Each visit must be small enough to collect into an array."""
    sorted_steps = sort_array(
        collect_list(struct(*retail.visit_order(), "event_type"))
    )["event_type"]
    steps_to_purchase = F.slice(
        "steps", 1, nullif(array_position("steps", retail.PURCHASE), lit(0)).cast("int")
    )
    visit_paths = select_columns(
        aggregate_by(events, "session_id", steps=sorted_steps),
        whole=array_join("steps", _STEP_SEPARATOR),
        to_purchase=array_join(steps_to_purchase, _STEP_SEPARATOR),
    )
    return (
        visit_paths.unpivot([], None, "scope", "path")
        .dropna()
        .withColumn("visits", lit(1))
    )


def _concat_steps(steps: DataFrame, *extra_keys: Column) -> DataFrame:
    """Concatenate ``path`` segments in position order, grouped by visit, scope and any ``extra_keys``."""
    sorted_segments = sort_array(collect_list(struct("position", "path")))["path"]
    return aggregate_by(
        steps,
        "session_id",
        "scope",
        *extra_keys,
        path=array_join(sorted_segments, _STEP_SEPARATOR),
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    return materialize(aggregate_by(paths, "scope", "path", visits=F.sum("visits")))


def _top_paths(paths: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(
        paths, ["scope"], [desc("visits"), "path"], limit, "path_rank"
    )


def _long_visit_candidate_paths(
    events: DataFrame, ordinary_paths: DataFrame, limit: int
) -> DataFrame:
    """Return one row per long visit and scope, with a null path unless it could rank in the top ``limit``.

    Equal paths have equal lengths, and a length can be summed without building the path. The number of visits with
    that length is an upper bound on the path's visit count, so a path is pruned when this bound is below the count
    of the ordinary path at rank ``limit``.
    """
    scopes = expr(
        "IF(position <= purchase, array('whole', 'to_purchase'), array('whole'))"
    )
    steps = select_columns(
        events, "session_id", "position", path="event_type", scope=explode(scopes)
    )
    length = F.sum(F.length("path") + len(_STEP_SEPARATOR)) - len(_STEP_SEPARATOR)
    long_visits = materialize(
        aggregate_by(steps, "session_id", "scope", length=length).withColumn(
            "visits", lit(1)
        )
    )
    path_lengths = union_all(
        [long_visits, ordinary_paths.withColumn("length", F.length("path"))]
    )
    upper_bounds = aggregate_by(
        path_lengths, "scope", "length", at_most=F.sum("visits")
    )
    thresholds = select_columns(
        _top_paths(ordinary_paths, limit).filter(col("path_rank") == limit),
        "scope",
        needed="visits",
    )
    with_bounds = long_visits.join(upper_bounds, ["scope", "length"]).join(
        thresholds, "scope", "left"
    )
    candidates = materialize(
        with_bounds.filter("needed IS NULL OR at_most >= needed").select(
            "session_id", "scope"
        )
    )

    candidate_steps = lookup_join(
        steps, candidates, ["session_id", "scope"], "left_semi", spread_by="position"
    )
    segments = _concat_steps(
        candidate_steps,
        expr(f"position div {get_large_group_threshold(steps)}").alias("piece"),
    )
    candidate_paths = _concat_steps(segments.withColumnRenamed("piece", "position"))
    return long_visits.join(candidate_paths, ["session_id", "scope"], "left").select(
        "scope", "path", "visits"
    )
