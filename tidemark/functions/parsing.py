"""Typing of the text fields sent by the statistics API.

Each rule is written once as Spark SQL expression text (``*_sql`` builders
taking the SQL of the input), so it can be used in a projection, inside a
higher-order function over an array of structs, or wrapped as a Column.
All of it runs inside whole-stage code generation; nothing here evaluates
Python per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API writes "." for a value that was not published.
MISSING_VALUE = "."
# The API writes this end date for the vintage that is still current.
OPEN_VINTAGE_END = "9999-12-31"
# A number is an optional sign, ASCII digits, an optional fraction and an optional exponent.
NUMBER_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"
# Dates must be written as 4-2-2 ASCII digits before they are checked as calendar dates.
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space trimmed from values: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_SQL = "concat(' ', char(9), char(10), char(11), char(12), char(13))"


def parse_value_sql(x: str) -> str:
    """SQL turning value text into a double: trimmed, "." and non-numbers give NULL.

    NaN and infinity never come out (the pattern excludes them, and a huge
    exponent that overflows to infinity becomes NULL), so later comparisons
    and averages need no special cases.
    """
    text = f"btrim({x}, {WHITESPACE_SQL})"
    number = f"CASE WHEN {text} RLIKE '{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    return f"nullif(nullif({number}, CAST('Infinity' AS DOUBLE)), CAST('-Infinity' AS DOUBLE))"


def parse_iso_date_sql(x: str) -> str:
    """SQL turning date text into a date; NULL unless it is a real date written yyyy-MM-dd.

    The pattern admits only the strict 4-2-2 digit form, so the (cheap) cast
    only has to reject impossible days such as ``2019-02-30``.  Its ``$`` also
    matches before a final line feed, which the length rules out.
    """
    return f"CASE WHEN length({x}) = 10 AND {x} RLIKE '{ISO_DATE_PATTERN}' THEN try_cast({x} AS DATE) END"


def is_iso_date_sql(x: str) -> str:
    return f"({parse_iso_date_sql(x)}) IS NOT NULL"


def parse_vintage_end_sql(x: str) -> str:
    """SQL for the vintage end date; the open-ended marker and malformed text give NULL."""
    return f"CASE WHEN {x} <> '{OPEN_VINTAGE_END}' THEN {parse_iso_date_sql(x)} END"


def parse_value(x: str) -> Column:
    """Column form of :func:`parse_value_sql` for a column name or SQL expression."""
    return F.expr(parse_value_sql(x))


def parse_iso_date(x: str) -> Column:
    return F.expr(parse_iso_date_sql(x))


def is_iso_date(x: str) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd; NULL text is not."""
    return F.expr(is_iso_date_sql(x))


def parse_vintage_end(x: str) -> Column:
    return F.expr(parse_vintage_end_sql(x))
