"""Sums and ratios with consistent null handling across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, log1p, try_divide

AMOUNT_TYPE = "decimal(20,2)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_amount(value: Column | str) -> Column:
    """Cast a monetary amount to a two-place decimal, replacing null with 0."""
    return zero_if_null(value).cast(AMOUNT_TYPE)


def sum_money(value: Column | str) -> Column:
    return to_amount(F.sum(value))


def sum_counts(value: Column | str) -> Column:
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def damped(value: Column | str) -> Column:
    """Return ln(1 + value), treating negative and null values as 0. Keeps large outliers from dominating a model."""
    return log1p(greatest(value, lit(0)).cast("double"))
