"""Column expressions shared by the operators: parsing, calendars, rounding, hashing.

Each rule is available as Spark SQL text (``*_sql``, for projections and
higher-order functions) and as a Column for a column name or SQL expression.
"""

from tidemark.functions.calendar import (
    allowed_age_days,
    date_parts,
    first_grid_after,
    first_grid_on_or_after,
    grid_dates_between,
    grid_index,
    month_end_after,
    periods_per_year,
)
from tidemark.functions.numeric import growth, round_half_away
from tidemark.functions.parsing import is_iso_date, parse_iso_date, parse_value, parse_vintage_end

__all__ = [
    "allowed_age_days",
    "date_parts",
    "first_grid_after",
    "first_grid_on_or_after",
    "grid_dates_between",
    "grid_index",
    "growth",
    "is_iso_date",
    "month_end_after",
    "parse_iso_date",
    "parse_value",
    "parse_vintage_end",
    "periods_per_year",
    "round_half_away",
]
