"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.sources.ledger import MONEY

# Money comparisons treat anything within a cent as equal.
TOLERANCE = 0.01


def money(col: Column) -> Column:
    """Cast to ``decimal(18,2)``, the ledger's money type."""
    return col.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of money that skips nulls and is 0 when there is nothing to add."""
    return money(F.coalesce(F.sum(col), F.lit(0)))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def round_half_even(col: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, on its binary value.

    ``x * 10^p`` is rounded to the nearest integer with ties to even and divided back, which
    matches NumPy's ``round`` (so 1.015 gives 1.01 and 4.25 to one place gives 4.2).
    """
    scale = float(10 ** places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """As :func:`ratio` but 0 on a zero or null divisor."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def null_safe_greatest(col: Column, floor: float | int = 0) -> Column:
    """``max(col, floor)``, keeping null as null (``greatest`` alone would return the floor)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.greatest(col, F.lit(floor)))


def year_month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def week_monday(col: Column) -> Column:
    """Monday of the Monday-to-Sunday week containing the date."""
    return F.date_trunc("week", col).cast("date")
