"""Ratios and rounding for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that match the condition."""
    return F.avg(condition.cast("int"))


def round_even(value: Column, digits: int = 3) -> Column:
    """Scale, round half to even and scale back, so that results match NumPy's `round`."""
    scale = 10**digits
    return F.rint(value * scale) / scale


def percentage(value: Column, total: Column) -> Column:
    """Return `100 * value / total` rounded half to even to one decimal, or null if `total` is 0."""
    return F.rint(F.try_divide(value * 1000, total)) / 10
