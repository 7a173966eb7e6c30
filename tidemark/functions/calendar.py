"""Calendar arithmetic per series frequency.

Frequency codes: ``d`` weekday, ``w`` weekly, ``m`` monthly, ``q`` quarterly,
``a`` annual.  Only ``d``, ``m``, ``q`` and ``a`` have an expected calendar;
every other code has none.  Rules are Spark SQL expression text builders
(``*_sql``, taking the SQL of their inputs) with Column wrappers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods per year by frequency code; any other code counts as monthly (12).
PERIODS_PER_YEAR = {"d": 252, "m": 12, "q": 4, "a": 1}
DEFAULT_PERIODS_PER_YEAR = 12

# Months between calendar dates for the month-based calendars.
GRID_STEP_MONTHS = {"m": 1, "q": 3, "a": 12}
# Unit each month-based calendar starts its periods on.
GRID_PERIOD_UNIT = {"m": "month", "q": "quarter", "a": "year"}

# Largest age in days of a series' last observation before it counts as stale.
ALLOWED_AGE_DAYS = {"d": 7, "w": 14, "m": 62, "q": 190, "a": 550}
DEFAULT_ALLOWED_AGE_DAYS = 62

CALENDAR_FREQUENCIES = ("d", "m", "q", "a")
_EMPTY_DATES = "CAST(array() AS array<date>)"


def _lookup_sql(freq: str, table: dict, default) -> str:
    branches = " ".join(f"WHEN '{code}' THEN {value}" for code, value in table.items())
    return f"CASE {freq} {branches} ELSE {default} END"


def periods_per_year_sql(freq: str) -> str:
    return _lookup_sql(freq, PERIODS_PER_YEAR, DEFAULT_PERIODS_PER_YEAR)


def allowed_age_days_sql(freq: str) -> str:
    return _lookup_sql(freq, ALLOWED_AGE_DAYS, DEFAULT_ALLOWED_AGE_DAYS)


def _step_months_sql(freq: str) -> str:
    branches = " ".join(f"WHEN '{code}' THEN {m}" for code, m in GRID_STEP_MONTHS.items())
    return f"CASE {freq} {branches} END"


def _period_start_sql(d: str, freq: str) -> str:
    branches = " ".join(f"WHEN '{code}' THEN trunc({d}, '{unit}')" for code, unit in GRID_PERIOD_UNIT.items())
    return f"CASE {freq} {branches} END"


def _month_index_sql(d: str) -> str:
    return f"(year({d}) * 12 + month({d}) - 1)"


def first_grid_on_or_after_sql(d: str, freq: str) -> str:
    """First calendar date of the series on or after ``d`` (NULL for codes without a calendar)."""
    start = _period_start_sql(d, freq)
    weekday = f"CASE WHEN weekday({d}) >= 5 THEN date_add({d}, 7 - weekday({d})) ELSE {d} END"
    return (f"CASE WHEN {freq} = 'd' THEN {weekday} "
            f"WHEN {start} < {d} THEN add_months({start}, {_step_months_sql(freq)}) ELSE {start} END")


def first_grid_after_sql(d: str, freq: str) -> str:
    """First calendar date of the series strictly after ``d``."""
    return first_grid_on_or_after_sql(f"date_add({d}, 1)", freq)


def grid_dates_between_sql(lo: str, hi: str, freq: str) -> str:
    """Array of the calendar dates g with ``lo <= g <= hi``; ``lo`` must be on the calendar.

    Empty when ``lo > hi`` or the frequency has no calendar.  The array is built
    from an integer sequence, so it never depends on ``sequence`` accepting a
    reversed range.
    """
    step = _step_months_sql(freq)
    daily = (f"filter(transform(sequence(0, datediff({hi}, {lo})), k -> date_add({lo}, k)), "
             f"g -> weekday(g) < 5)")
    count = f"CAST(floor(({_month_index_sql(hi)} - {_month_index_sql(lo)}) / {step}) AS INT)"
    monthly = f"transform(sequence(0, {count}), k -> add_months({lo}, k * {step}))"
    return (f"CASE WHEN {lo} IS NULL OR {hi} IS NULL OR {lo} > {hi} THEN {_EMPTY_DATES} "
            f"WHEN {freq} = 'd' THEN {daily} "
            f"WHEN {freq} IN ('m', 'q', 'a') THEN {monthly} "
            f"ELSE {_EMPTY_DATES} END")


def grid_index_sql(d: str, freq: str) -> str:
    """Position of an on-grid date in its calendar; consecutive calendar dates differ by 1."""
    # Days since Monday 1970-01-05; weekends never occur for on-grid dates.
    since_monday = f"(unix_date({d}) - 4)"
    weeks = f"floor({since_monday} / 7)"
    daily = f"({weeks} * 5 + ({since_monday} - {weeks} * 7))"
    months = _month_index_sql(d)
    return (f"CASE {freq} WHEN 'd' THEN {daily} WHEN 'm' THEN {months} "
            f"WHEN 'q' THEN floor({months} / 3) WHEN 'a' THEN year({d}) END")


def month_end_after_sql(d: str) -> str:
    """The earliest month-end day strictly after ``d``."""
    return f"last_day(date_add({d}, 1))"


def periods_per_year(freq: str) -> Column:
    return F.expr(periods_per_year_sql(freq))


def allowed_age_days(freq: str) -> Column:
    return F.expr(allowed_age_days_sql(freq))


def first_grid_on_or_after(d: str, freq: str) -> Column:
    return F.expr(first_grid_on_or_after_sql(d, freq))


def first_grid_after(d: str, freq: str) -> Column:
    return F.expr(first_grid_after_sql(d, freq))


def grid_dates_between(lo: str, hi: str, freq: str) -> Column:
    return F.expr(grid_dates_between_sql(lo, hi, freq))


def grid_index(d: str, freq: str) -> Column:
    return F.expr(grid_index_sql(d, freq))


def month_end_after(d: str) -> Column:
    return F.expr(month_end_after_sql(d))


def date_parts(d: str) -> list[Column]:
    """Year, month and a ``yyyy-MM`` label of a date."""
    return [F.expr(f"year({d})").alias("observation_year"), F.expr(f"month({d})").alias("observation_month"),
            F.expr(f"date_format({d}, 'yyyy-MM')").alias("year_month")]
