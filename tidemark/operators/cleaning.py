"""Per-series cleaning: outlier scores, calendar gaps, growth and rolling columns.

Input rows are one per series and date (the latest vintage), so every
per-series group is bounded by the length of its calendar.  All steps are
window functions over ``partitionBy("series_id")``; they share one shuffle,
and the gap rows are generated next to the rows they follow (``lead`` +
``explode``), which keeps that partitioning instead of joining a calendar
back onto the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import (
    first_grid_after_sql,
    first_grid_on_or_after_sql,
    grid_dates_between_sql,
    grid_index,
)

ANOMALY_THRESHOLD = 4.0
MIN_ANOMALY_VALUES = 10
MIN_ROLLING_VALUES = 3



def _by_series() -> Window:
    """The whole series; sums of doubles taken in date order are the same in every run."""
    return _in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _in_order() -> Window:
    return Window.partitionBy("series_id").orderBy("date")


def anomaly_score(value: Column, threshold: float = ANOMALY_THRESHOLD,
                  min_values: int = MIN_ANOMALY_VALUES) -> tuple[Column, Column]:
    """(z-score, flag) columns over the whole series, the scored point included.

    Scored only when the series has at least ``min_values`` non-null values and
    a positive sample standard deviation; otherwise the score is NULL and the
    flag false.
    """
    n = F.count(value).over(_by_series())
    mean = F.avg(value).over(_by_series())
    std = F.stddev_samp(value).over(_by_series())
    z = F.when((n >= min_values) & (std > 0), F.abs(value - mean) / std)
    return z, F.coalesce(z > F.lit(threshold), F.lit(False))


def flag_anomalies(latest: DataFrame, threshold: float = ANOMALY_THRESHOLD,
                   min_values: int = MIN_ANOMALY_VALUES) -> DataFrame:
    z, flag = anomaly_score(F.col("value"), threshold, min_values)
    return latest.select("*", z.alias("anomaly_zscore")).withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_zscore") > F.lit(threshold), F.lit(False)))


def series_stats(latest: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of each series' non-null values."""
    return latest.groupBy("series_id").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def series_bounds(latest: DataFrame) -> DataFrame:
    """First and last date; frequency, category and fetch time of the earliest row."""
    first = F.min(F.struct("date", "frequency", "category", "fetched_at"))
    return latest.groupBy("series_id").agg(first.alias("first"), F.max("date").alias("last_date")).select(
        "series_id",
        F.col("first.date").alias("first_date"),
        "last_date",
        F.col("first.frequency").alias("frequency"),
        F.col("first.category").alias("category"),
        F.col("first.fetched_at").alias("fetched_at"),
    )


def expected_calendar(bounds: DataFrame) -> DataFrame:
    """Every date a series should have between its first and last observation."""
    dates = grid_dates_between_sql(first_grid_on_or_after_sql("first_date", "frequency"), "last_date", "frequency")
    return bounds.select("series_id", F.explode(F.expr(dates)).alias("date"))


def _series_frequency() -> Column:
    # A series' frequency is the one on its earliest-dated row.
    return F.first("frequency").over(_in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


# Calendar dates strictly between a row (``date``) and the next row of its series (``_next``).
_MISSING_AFTER_SQL = grid_dates_between_sql(first_grid_after_sql("date", "_freq"), "date_sub(_next, 1)", "_freq")


def _with_missing(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("_next", F.lead("date").over(_in_order()))
            .withColumn("_missing", F.expr(_MISSING_AFTER_SQL)))


def missing_with_frequency(latest: DataFrame) -> DataFrame:
    """Missing calendar dates with the series frequency (see :func:`missing_dates`)."""
    with_freq = _with_missing(latest.select("series_id", "date", "frequency")
                              .withColumn("_freq", _series_frequency()))
    return with_freq.select("series_id", F.explode("_missing").alias("date"),
                            F.col("_freq").alias("frequency"))


def missing_dates(latest: DataFrame) -> DataFrame:
    """Expected calendar dates without a row.

    Every expected date lies between two consecutive rows of the series (the
    first and last rows bound the calendar), so the gaps are generated from
    each row and its successor, without a join against the calendar.
    """
    return missing_with_frequency(latest).select("series_id", "date")


def fill_gaps(rows: DataFrame, carried: tuple = ("category", "frequency", "fetched_at"),
              nulled: tuple = ("value", "realtime_start", "realtime_end")) -> DataFrame:
    """All rows with ``is_gap`` false plus one NULL-valued row per missing calendar date.

    Gap rows copy the ``carried`` columns from the series' earliest-dated row;
    ``nulled`` and every other column are NULL on them.  Each row emits itself
    and the gap rows up to its successor in one generator, so the series
    partitioning is kept.
    """
    cols = list(rows.columns)
    first_row = _in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prepared = _with_missing(rows.select(
        *cols,
        _series_frequency().alias("_freq"),
        *[F.first(c).over(first_row).alias(f"_first_{c}") for c in carried],
    ))
    types = dict(rows.dtypes)
    fields = [c for c in cols if c != "series_id"]

    def gap_field(c: str) -> str:
        if c == "date":
            return "g"
        if c in carried:
            return f"`_first_{c}`"
        return f"CAST(NULL AS {types[c]})"

    own = ", ".join(f"'{c}', `{c}`" for c in fields)
    gap = ", ".join(f"'{c}', {gap_field(c)}" for c in fields)
    generated = (f"inline(concat(array(named_struct({own}, 'is_gap', false)), "
                 f"transform(_missing, g -> named_struct({gap}, 'is_gap', true))))")
    return prepared.selectExpr("series_id", generated)


_ORDER = "PARTITION BY series_id ORDER BY date"
_WHOLE = f"{_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
# Rows per year of each frequency code for the year-over-year lag; others use 12.
_YEAR_ROWS = (("d", 252), ("m", 12), ("q", 4), ("a", 1))


def add_growth(rows: DataFrame) -> DataFrame:
    """Period change, year-over-year change and trailing one-year mean, by row offsets.

    Offsets count rows, not time: the year is 252 rows for weekday series, 12
    for monthly, 4 for quarterly, 1 for annual and 12 for other codes.  Gap rows
    hold their place.  The rolling mean needs three non-null values in its frame.

    Each series is cut into blocks of one year of rows, with running sums from both
    ends of a block.  A trailing year is the end of one block plus the start of the
    next, so each row costs the same for any year length, nothing is subtracted and
    a huge value has no effect on years without it.
    """
    cols = list(rows.columns)
    spans = sorted({n for _, n in _YEAR_ROWS})

    def by_frequency(template) -> str:
        branches = " ".join(f"WHEN '{code}' THEN {template(n)}" for code, n in _YEAR_ROWS)
        return f"CASE _freq {branches} ELSE {template(12)} END"

    placed = rows.selectExpr(
        "*",
        f"first(frequency) OVER ({_WHOLE}) AS _freq",
        f"lag(value, 1) OVER ({_ORDER}) AS _prev",
        *[f"lag(value, {n}) OVER ({_ORDER}) AS _back{n}" for n in spans],
        f"row_number() OVER ({_ORDER}) - 1 AS _row",
    ).selectExpr("*", f"{by_frequency(str)} AS _year").selectExpr("*", "floor(_row / _year) AS _block")
    start = "PARTITION BY series_id, _block ORDER BY date ROWS UNBOUNDED PRECEDING"
    end = "PARTITION BY series_id, _block ORDER BY date DESC ROWS UNBOUNDED PRECEDING"
    summed = placed.selectExpr(
        "*", *[f"struct(coalesce(sum(value) OVER ({side}), 0.0) AS total, count(value) OVER ({side}) AS n) AS {name}"
               for side, name in ((start, "_start"), (end, "_end"))])
    trailing = by_frequency(lambda n: f"lag(_end, {n - 1}) OVER ({_ORDER})" if n > 1 else "NULL")
    # On the last row of a block the block itself is the trailing year.
    both = summed.selectExpr("*", f"CASE WHEN _row % _year < _year - 1 THEN {trailing} END AS _before")
    count = "(_start.n + coalesce(_before.n, 0))"
    return both.selectExpr(
        *[f"`{c}`" for c in cols],
        "value / nullif(_prev, 0.0) - 1.0 AS value_mom_change",
        f"value / nullif({by_frequency(lambda n: f'_back{n}')}, 0.0) - 1.0 AS value_yoy_change",
        f"CASE WHEN {count} >= {MIN_ROLLING_VALUES} THEN (_start.total + coalesce(_before.total, 0.0)) / {count} END "
        "AS value_rolling_12m",
    )


def gap_episodes(latest: DataFrame) -> DataFrame:
    """Runs of missing dates that are consecutive in the series' calendar.

    Each missing date gets its position in the calendar; position minus rank
    among the missing dates is constant along a run.
    """
    missing = missing_with_frequency(latest).withColumn("_idx", grid_index("date", "frequency"))
    run = F.col("_idx") - F.row_number().over(_in_order())
    return (missing.withColumn("_run", run)
            .groupBy("series_id", "_run")
            .agg(F.min("date").alias("gap_start"), F.max("date").alias("gap_end"),
                 F.count(F.lit(1)).alias("missing_count"))
            .drop("_run"))
