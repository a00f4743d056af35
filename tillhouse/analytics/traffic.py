"""Website traffic analytics: volume, sources and returning visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lag,
    when,
)

from tillhouse.functions import retail
from tillhouse.functions.measures import zero_if_null, safe_divide, sum_counts
from tillhouse.functions.times import MICROS_PER_DAY, day_of, elapsed_micros, month_of
from tillhouse.operators.frames import (
    select_columns,
    aggregate_by,
    aggregate_with_subtotals,
)
from tillhouse.operators.ordering import top_n
from tillhouse.warehouse import silver


def event_mix(events: DataFrame) -> DataFrame:
    """Return the event count, share of all events and anonymous event count per event type."""
    type_counts = aggregate_by(
        events,
        "event_type",
        event_count=count("*"),
        anonymous=count_if(isnull("user_id")),
    )
    return select_columns(
        type_counts,
        "event_type",
        "event_count",
        event_share=_event_share(events),
        anonymous_events="anonymous",
    )


def browser_usage(events: DataFrame) -> DataFrame:
    """Count events, visits and visitors per browser."""
    browser_metrics = aggregate_by(
        _aggregate_by_visit(events, "browser"), "browser", **_audience_metrics()
    )
    return browser_metrics.select(
        "browser",
        "event_count",
        _event_share(events).alias("event_share"),
        "visits",
        "visitors",
    )


def visitor_geography(events: DataFrame) -> DataFrame:
    """Count events, visits and visitors by city, by state and overall, recomputing distinct counts at each grain."""
    grains = {"city": ["state", "city"], "state": ["state"], "total": []}
    return aggregate_with_subtotals(
        _aggregate_by_visit(events, "state", "city"), grains, **_audience_metrics()
    )


def top_pages(events: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most viewed pages. Only these are broadcast and get the expensive distinct counts."""
    page_views = select_columns(
        events.filter("uri IS NOT NULL"), "session_id", "user_id", page=retail.page()
    )
    ranked_pages = top_n(
        aggregate_by(page_views, "page", event_count=count("*")),
        [desc("event_count"), "page"],
        limit,
        "page_rank",
    )
    return aggregate_by(
        page_views.join(broadcast(ranked_pages), "page"),
        *("page", "page_rank", "event_count"),
        visits=count_distinct("session_id"),
        visitors=count_distinct("user_id"),
    )


def traffic_trend(events: DataFrame) -> DataFrame:
    """Return monthly events, visits, new and returning visitors, and month-over-month visitor growth."""
    dated_events = events.filter("created_at IS NOT NULL").withColumn(
        "month_start", month_of("created_at")
    )
    monthly_metrics = aggregate_by(
        _aggregate_by_visit(dated_events, "month_start"),
        "month_start",
        **_audience_metrics(),
    )
    first_seen = aggregate_by(
        dated_events.filter("user_id IS NOT NULL"),
        "user_id",
        month_start=F.min("month_start"),
    )
    new_visitor_counts = aggregate_by(first_seen, "month_start", newcomers=count("*"))

    # The unpartitioned window is safe because there is only one row per month.
    month_window = Window.orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    previous_visitors = when(is_consecutive_month, lag("visitors").over(month_window))
    return select_columns(
        monthly_metrics.join(new_visitor_counts, "month_start", "left"),
        *monthly_metrics.columns,
        new_visitors=zero_if_null("newcomers"),
        returning_visitors=col("visitors") - zero_if_null("newcomers"),
        visitor_growth=safe_divide(
            col("visitors") - previous_visitors, previous_visitors
        ),
    )


def source_effectiveness(events: DataFrame) -> DataFrame:
    """Return the purchase conversion rate per traffic source, attributing each visit to its first event's source."""
    visits = silver.visits(events)
    source_metrics = aggregate_by(
        visits,
        "traffic_source",
        visits=count("*"),
        purchasing_visits=count_if("purchased"),
    )
    return source_metrics.withColumn(
        "conversion_rate", safe_divide("purchasing_visits", "visits")
    )


def visit_frequency(events: DataFrame) -> DataFrame:
    """Return the visit count, active days and mean gap between visits per customer.

    Consecutive gaps sum to the time between the first and last visit, so the mean can be computed without a sort.
    """
    signed_in_events = events.dropna(subset=["user_id", "session_id", "created_at"])
    visit_starts = aggregate_by(
        signed_in_events, "user_id", "session_id", start=F.min("created_at")
    )
    customer_visits = aggregate_by(
        visit_starts,
        "user_id",
        visits=count("*"),
        first=F.min("start"),
        last=F.max("start"),
    )
    active_days = aggregate_by(
        signed_in_events, "user_id", active_days=count_distinct(day_of("created_at"))
    )
    return select_columns(
        customer_visits.join(active_days, "user_id"),
        *("user_id", "visits", "active_days"),
        first_visit_at="first",
        last_visit_at="last",
        mean_gap_days=safe_divide(
            elapsed_micros("first", "last") / MICROS_PER_DAY, col("visits") - 1
        ),
    )


def _aggregate_by_visit(events: DataFrame, *dimensions: str) -> DataFrame:
    """Pre-aggregate events to about one row per visit before distinct counts and subtotals expand the rows."""
    return aggregate_by(events, *dimensions, "session_id", "user_id", events=count("*"))


def _audience_metrics() -> dict[str, Column]:
    return {
        "event_count": sum_counts("events"),
        "visits": count_distinct("session_id"),
        "visitors": count_distinct("user_id"),
    }


def _event_share(events: DataFrame) -> Column:
    return safe_divide("event_count", events.agg(count("*")).scalar())
