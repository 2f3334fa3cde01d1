"""Exact rounded means and rating bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(total: Column, count: Column) -> Column:
    """round_half_up(total / count) for integer totals, in exact integer arithmetic."""
    twice = (F.abs(total) * 2 + count).cast("decimal(38,0)")
    divisor = (count * 2).cast("decimal(38,0)")
    # twice - (twice mod divisor) is an exact multiple, so the quotient is exact.
    rounded = ((twice - twice % divisor) / divisor).cast("decimal(38,0)")
    return F.when(total < 0, -rounded).otherwise(rounded)


def rounded_mean(total: Column, count: Column, out_type: str = "decimal(10,2)") -> Column:
    """round_half_up(total / count, 2) from integer aggregates, exactly."""
    return (half_up_ratio(total.cast("decimal(38,0)") * 100, count) / 100).cast(out_type)


def rounded_mean_hundredths(total_hundredths: Column, count: Column, out_type: str = "decimal(4,2)") -> Column:
    """round_half_up(total / count, 2) where ``total`` is a sum of hundredths, exactly."""
    return (half_up_ratio(total_hundredths.cast("decimal(38,0)"), count) / 100).cast(out_type)


def hundredths(value: Column) -> Column:
    """A two-place decimal as an integer number of hundredths."""
    return (value * 100).cast("decimal(38,0)")


# Rating bands of the reports: closed ranges, first match wins, and a rating
# outside all of them (for example 3.95 or 0.90) falls into the NULL band.
RATING_BANDS = (
    (1.0, 3.9, "1.0-3.9 (Low)"),
    (4.0, 6.9, "4.0-6.9 (Medium)"),
    (7.0, 10.0, "7.0-10.0 (High)"),
)


def band(value: Column, bands=RATING_BANDS) -> Column:
    expr = None
    for low, high, label in bands:
        cond = (value >= F.lit(low).cast("decimal(4,2)")) & (value <= F.lit(high).cast("decimal(4,2)"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
