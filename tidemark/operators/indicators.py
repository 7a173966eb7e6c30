"""Staging and the wide monthly indicator panel.

The panel is one row per date that any surviving row of the indicator
categories creates.  Daily categories (yield) are averaged per month start;
the others keep their own dates, and nothing is filled forward.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.presets import INDICATOR_CATEGORIES, INDICATORS, MONTHLY_MEAN_CATEGORIES, IndicatorSpec

INVERSION_SOURCE = "yield_spread_10y2y_avg"


def as_of_literal(as_of) -> Column:
    """The run's audit time as a timestamp literal; the current time when not given."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def drop_null_keys(df: DataFrame, keys=("series_id", "date")) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def category_filter(df: DataFrame, categories) -> DataFrame:
    """Rows of the given categories."""
    return df.where(F.col("category").isin(*categories))


def stage_cleaned(cleaned: DataFrame, as_of=None) -> DataFrame:
    """Staging layer: renamed columns, quality flags defaulted to false, a load time."""
    return drop_null_keys(cleaned).select(
        "series_id",
        F.col("date").cast("date").alias("observation_date"),
        F.col("value").cast("double").alias("value"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
        F.coalesce(F.col("is_gap"), F.lit(False)).alias("is_gap"),
        F.col("anomaly_zscore").cast("double").alias("anomaly_zscore"),
        F.col("value_mom_change").cast("double").alias("value_mom_pct_change"),
        F.col("value_yoy_change").cast("double").alias("value_yoy_pct_change"),
        F.col("value_rolling_12m").cast("double").alias("value_rolling_12m_avg"),
        "category", "frequency", "realtime_start", "realtime_end", "fetched_at",
        as_of_literal(as_of).alias("loaded_at"),
    )


def quality_filter(staged: DataFrame) -> DataFrame:
    """Staged rows that are neither gap rows nor anomalies; published NULL values stay."""
    return staged.where(~F.col("is_gap") & ~F.col("is_anomaly"))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spec_column(spec: IndicatorSpec) -> Column:
    picked = (f"CASE WHEN series_id = {_literal(spec.series_id)} AND category = {_literal(spec.category)} "
              f"THEN {spec.source} END")
    agg = "avg" if spec.statistic == "avg" else "max"
    return F.expr(f"{agg}({picked})").alias(spec.column)


def _panel_key(categories=MONTHLY_MEAN_CATEGORIES) -> Column:
    return F.when(F.col("category").isin(*categories), F.trunc("observation_date", "month")).otherwise(
        F.col("observation_date"))


def inversion_flag(spread: Column) -> Column:
    """True when the monthly mean spread is below zero; false when it is unknown."""
    return F.coalesce(spread < 0, F.lit(False))


def real_rate(policy_rate: Column, inflation_yoy: Column) -> Column:
    """Policy rate minus inflation in percent; NULL when either is NULL."""
    return policy_rate - inflation_yoy * 100


def pivot_group(filtered: DataFrame, category: str, specs=INDICATORS) -> DataFrame:
    """One row per date of the category's rows, one column per indicator of that category."""
    chosen = [s for s in specs if s.category == category]
    rows = filtered.where(F.col("category") == category)
    if category in MONTHLY_MEAN_CATEGORIES:
        rows = rows.withColumn("observation_date", F.trunc("observation_date", "month"))
    return rows.groupBy("observation_date").agg(*[_spec_column(s) for s in chosen])


def pivot_labor(filtered: DataFrame) -> DataFrame:
    return pivot_group(filtered, "labor")


def pivot_inflation(filtered: DataFrame) -> DataFrame:
    return pivot_group(filtered, "inflation")


def pivot_monetary(filtered: DataFrame) -> DataFrame:
    return pivot_group(filtered, "monetary")


def yield_monthly(filtered: DataFrame) -> DataFrame:
    """Monthly means of the daily yield series and the inversion flag."""
    monthly = pivot_group(filtered, "yield")
    return monthly.withColumn("yield_curve_inverted", inversion_flag(F.col(INVERSION_SOURCE)))


def align_indicators(filtered: DataFrame) -> DataFrame:
    """Full outer alignment of the four category pivots on date, with the real policy rate.

    Written as the joins the panel is defined by; :func:`macro_indicators`
    computes the same rows in one aggregate.
    """
    labor, inflation, monetary = (pivot_group(filtered, c) for c in ("labor", "inflation", "monetary"))
    yields = yield_monthly(filtered)
    joined = (labor.join(inflation, "observation_date", "full")
              .join(monetary, "observation_date", "full")
              .join(yields, "observation_date", "full"))
    return joined.select(
        "observation_date", "unemployment_rate", "cpi_yoy", "fed_funds_rate", "yield_spread_10y2y_avg",
        F.coalesce(F.col("yield_curve_inverted"), F.lit(False)).alias("yield_curve_inverted"),
        real_rate(F.col("fed_funds_rate"), F.col("cpi_yoy")).alias("real_fed_funds_rate"),
    )


PANEL_COLUMNS = [
    "observation_date", "unemployment_rate", "nonfarm_payrolls", "job_openings", "unemployment_yoy",
    "cpi", "pce", "core_cpi", "cpi_yoy", "pce_yoy", "fed_funds_rate", "m2_money_supply", "m2_yoy_growth",
    "treasury_10y_avg", "treasury_2y_avg", "yield_spread_10y2y_avg", "yield_curve_inverted",
    "real_fed_funds_rate", "loaded_at",
]


def macro_indicators(staged: DataFrame, as_of=None, specs=INDICATORS,
                     categories=INDICATOR_CATEGORIES) -> DataFrame:
    """The wide indicator panel from staged rows, in one conditional aggregate.

    The key is the month start for daily categories and the row's own date
    otherwise, so the four category pivots and their full outer joins become a
    single shuffle on the date.  Each column reads only rows of its own
    category and series.
    """
    rows = category_filter(quality_filter(staged), categories)
    panel = rows.groupBy(_panel_key().alias("observation_date")).agg(*[_spec_column(s) for s in specs])
    return panel.select(
        *[c for c in panel.columns],
        inversion_flag(F.col(INVERSION_SOURCE)).alias("yield_curve_inverted"),
        real_rate(F.col("fed_funds_rate"), F.col("cpi_yoy")).alias("real_fed_funds_rate"),
        as_of_literal(as_of).alias("loaded_at"),
    ).select(*PANEL_COLUMNS)


def indicator_coverage(panel: DataFrame, specs=INDICATORS) -> DataFrame:
    """Per indicator column and year: panel rows, rows with a value, and rows without one.

    Shows where the wide panel has holes (a series not yet published, a month
    dropped as an outlier) before they reach the dashboard.  The panel is
    unpivoted with ``stack`` and counted per (indicator, year).
    """
    names = [s.column for s in specs]
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    long = panel.selectExpr("year(observation_date) AS year",
                            f"stack({len(names)}, {pairs}) AS (indicator, value)")
    return long.groupBy("indicator", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("with_value"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    )


def default_as_of(landed: DataFrame) -> str:
    """The time of the latest landed fetch: a reproducible audit time for a run over ``landed``.

    Returned as text in the session time zone, ready for :func:`as_of_literal`.
    """
    return landed.agg(F.max("fetched_at").cast("string")).first()[0]
