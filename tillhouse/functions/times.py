"""Calendar and duration arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Several built-ins (``date_trunc``, ``timestampdiff``, ``unix_micros``) convert these timestamps through the session time
zone, which shifts them around daylight saving transitions. The functions here avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    sequence,
    stack,
    transform,
    trunc,
    when,
    year,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Default as-of timestamp for point-in-time jobs. Fixed rather than the current time, so that reruns are reproducible.
DEFAULT_AS_OF = datetime(2024, 7, 1)

_EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'")


def is_before(column: str, cutoff: datetime) -> Column:
    return col(column) < time_literal(cutoff)


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its 'day', 'week' (from Monday), 'month', 'quarter' or 'year'."""
    return day_of(timestamp) if grain == "day" else trunc(day_of(timestamp), grain)


def explode_periods(timestamp: Column | str, *grains: str) -> Column:
    """Generate one row per grain, with the columns ``grain`` and ``period_start``."""
    stack_args = [
        arg for grain in grains for arg in (lit(grain), period_start(timestamp, grain))
    ]
    return stack(lit(len(grains)), *stack_args).alias("grain", "period_start")


def month_of(timestamp: Column | str) -> Column:
    return period_start(timestamp, "month")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = day_of(timestamp).cast("timestamp_ntz")
    return midnight + (_to_column(timestamp) - midnight).cast("interval hour")


def calendar_days(start: Column | str, end: Column | str | datetime) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(
        lit(end.date()) if isinstance(end, datetime) else day_of(end), day_of(start)
    )


def calendar_months(start: Column | str, end: Column | str | date) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    end_column = lit(end) if isinstance(end, date) else end
    return (year(end_column) - year(start)) * 12 + month(end_column) - month(start)


def month_range(start: Column | str, end: Column | str | date) -> Column:
    """Return an array of month start dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    month_diff = calendar_months(start, end)
    return when(
        month_diff >= 0,
        transform(
            sequence(lit(0), month_diff), lambda offset: add_months(start, offset)
        ),
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (
        (_to_column(end) - _to_column(start)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def time_slot(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the ``minutes``-wide time bucket containing ``timestamp``, counted from the epoch."""
    day_start_minutes = (
        datediff(day_of(timestamp), lit(_EPOCH.date())).cast("bigint") * 1440
    )
    return floor(
        (day_start_minutes + hour(timestamp) * 60 + minute(timestamp)) / minutes
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
