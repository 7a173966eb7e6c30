"""Numeric helpers: growth ratios and decimal rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth(value: Column, base: Column) -> Column:
    """``value / base - 1``; NULL when either side is NULL or the base is zero."""
    return value / F.nullif(base, F.lit(0.0)) - F.lit(1.0)


def round_half_away_sql(x: str, places: int) -> str:
    """SQL rounding a double to ``places`` decimals, halves away from zero.

    The double is first rendered with 15 significant digits and read back as a
    decimal, so ``1.005`` rounds to ``1.01`` as it would in a database that
    casts to ``numeric`` first, rather than to ``1.0`` as binary rounding gives.
    """
    return f"CAST(round(try_cast(format_string('%.14e', {x}) AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


def round_half_away(x: str, places: int) -> Column:
    return F.expr(round_half_away_sql(x, places))
