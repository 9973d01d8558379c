"""Ratio and boolean flag expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelloom.functions import ColumnOrName, as_column


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the ratio of two counts, rounded half up, or null if the denominator is zero.

    Uses integer arithmetic because doubles round ties such as 1.005 incorrectly.
    """
    scale_factor = 10**scale
    doubled_ratio = integer_divide(
        as_column(numerator).cast("long") * (2 * scale_factor),
        F.nullifzero(denominator),
    )
    return integer_divide(doubled_ratio + 1, 2) / float(scale_factor)


def percentage(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """Return `part` as a percentage of `whole`, rounded half up."""
    return rounded_ratio(as_column(part).cast("long") * 100, whole, scale)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def any_true(condition: ColumnOrName) -> Column:
    """Aggregate to true if any row in the group meets the condition, treating null as false."""
    return F.bool_or(is_true(condition))
