"""The monthly economic dashboard and the views read from it.

The dashboard is ordered by date and its lags count rows, not months.  After
the indicator aggregate there is one row per date, so the unkeyed windows
here run on a small input; ``panel_keys`` partitions them when several
panels (economies, regions) share one table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_end_after
from tidemark.functions.numeric import round_half_away_sql
from tidemark.sources.presets import RECESSION_PERIODS, recession_periods

# Thresholds of the business-cycle rules.
EXPANSION_MAX_UNEMPLOYMENT = 4.5
EXPANSION_MIN_INFLATION = 0.015
SLOWDOWN_MAX_INFLATION = 0.02
EPISODE_MAX_STEP_DAYS = 50

DASHBOARD_COLUMNS = [
    "observation_date", "observation_year", "observation_month", "year_month", "in_recession",
    "recession_name", "business_cycle_phase", "unemployment_rate", "unemployment_3m_avg",
    "labor_market_trend", "unemployment_rate_1y_ago", "unemployment_yoy_delta", "nonfarm_payrolls",
    "job_openings", "fed_funds_rate", "fed_funds_rate_1y_ago", "fed_funds_yoy_delta",
    "real_fed_funds_rate", "m2_money_supply", "m2_yoy_pct", "cpi", "core_cpi", "pce", "cpi_yoy_pct",
    "pce_yoy_pct", "inflation_3m_avg", "inflation_trend", "treasury_10y_avg", "treasury_2y_avg",
    "yield_spread_10y2y", "yield_curve_inverted", "loaded_at",
]

STORY_COLUMNS = [
    "observation_date", "in_recession", "recession_name", "unemployment_rate", "unemployment_3m_avg",
    "cpi_yoy_pct", "fed_funds_rate", "real_fed_funds_rate", "yield_spread_10y2y",
]


def _ordered(panel_keys=()) -> Window:
    w = Window.partitionBy(*panel_keys) if panel_keys else Window
    return w.orderBy("observation_date")


def tag_intervals(panel: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Left range join of each date to the closed period containing it.

    The periods table is a short list checked on the driver for overlaps, so it
    is broadcast; each date matches at most one period.
    """
    if periods is None:
        periods = recession_periods(panel.sparkSession, RECESSION_PERIODS)
    d = F.col("observation_date")
    joined = panel.join(F.broadcast(periods), d.between(F.col("recession_start"), F.col("recession_end")), "left")
    return joined.withColumn("in_recession", F.col("recession_start").isNotNull()).drop(
        "recession_start", "recession_end")


def cycle_phase_sql(in_recession: str, unemployment: str, inflation: str, spread: str) -> str:
    """SQL for the first matching phase: Recession, Expansion, Slowdown, else Uncertain (NULLs fall through)."""
    return (f"CASE WHEN {in_recession} THEN 'Recession' "
            f"WHEN {unemployment} < {EXPANSION_MAX_UNEMPLOYMENT} AND {inflation} > {EXPANSION_MIN_INFLATION} "
            f"AND {spread} > 0 THEN 'Expansion' "
            f"WHEN {unemployment} >= {EXPANSION_MAX_UNEMPLOYMENT} AND {inflation} < {SLOWDOWN_MAX_INFLATION} "
            f"THEN 'Slowdown' ELSE 'Uncertain' END")


def trend_label_sql(x: str, back: str, lower: str, higher: str) -> str:
    """SQL comparing a value with an earlier one: lower, higher, else Stable (equal or unknown)."""
    return f"CASE WHEN {x} < {back} THEN '{lower}' WHEN {x} > {back} THEN '{higher}' ELSE 'Stable' END"


def tag_recessions(panel: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    tagged = tag_intervals(panel, periods)
    return tagged.selectExpr(
        "observation_date", "in_recession", "recession_name",
        cycle_phase_sql("in_recession", "unemployment_rate", "cpi_yoy", "yield_spread_10y2y_avg")
        + " AS business_cycle_phase",
    )


def moving_average(x: str, w: Window, rows: int = 3) -> Column:
    """Mean of the non-null values over this row and the ``rows - 1`` before it."""
    return F.avg(x).over(w.rowsBetween(1 - rows, 0))


def _with_history(panel: DataFrame, panel_keys=()) -> DataFrame:
    """The panel with the earlier values and moving averages the labels and deltas read."""
    w = _ordered(panel_keys)
    return panel.select(
        "*",
        F.lag("unemployment_rate", 3).over(w).alias("_u_3back"),
        F.lag("cpi_yoy", 3).over(w).alias("_i_3back"),
        F.lag("unemployment_rate", 12).over(w).alias("unemployment_rate_1y_ago"),
        F.lag("fed_funds_rate", 12).over(w).alias("fed_funds_rate_1y_ago"),
        moving_average("unemployment_rate", w).alias("unemployment_3m_avg"),
        moving_average("cpi_yoy", w).alias("inflation_3m_avg"),
    )


_LABOR_TREND_SQL = trend_label_sql("unemployment_rate", "_u_3back", "Improving", "Deteriorating")
_INFLATION_TREND_SQL = trend_label_sql("cpi_yoy", "_i_3back", "Decelerating", "Accelerating")
_UNEMPLOYMENT_DELTA_SQL = round_half_away_sql("unemployment_rate - unemployment_rate_1y_ago", 2)
_FUNDS_DELTA_SQL = round_half_away_sql("fed_funds_rate - fed_funds_rate_1y_ago", 2)


def moving_averages(panel: DataFrame, panel_keys=()) -> DataFrame:
    return _with_history(panel, panel_keys).select(
        *panel_keys, "observation_date", "unemployment_3m_avg", "inflation_3m_avg")


def trend_labels(panel: DataFrame, panel_keys=()) -> DataFrame:
    return _with_history(panel, panel_keys).selectExpr(
        *panel_keys, "observation_date",
        f"{_LABOR_TREND_SQL} AS labor_market_trend", f"{_INFLATION_TREND_SQL} AS inflation_trend")


def year_ago_delta(panel: DataFrame, panel_keys=()) -> DataFrame:
    return _with_history(panel, panel_keys).selectExpr(
        *panel_keys, "observation_date",
        "unemployment_rate_1y_ago", f"{_UNEMPLOYMENT_DELTA_SQL} AS unemployment_yoy_delta",
        "fed_funds_rate_1y_ago", f"{_FUNDS_DELTA_SQL} AS fed_funds_yoy_delta")


def economic_dashboard(panel: DataFrame, periods: DataFrame | None = None, panel_keys=()) -> DataFrame:
    """Indicators with recession tags, cycle phase, trends, moving averages and year-ago deltas.

    Labels use unrounded values; growth rates are shown in percent to two
    places and the spread to three.
    """
    history = _with_history(tag_intervals(panel, periods), panel_keys)
    out = history.selectExpr(
        *panel_keys,
        "observation_date",
        "year(observation_date) AS observation_year",
        "month(observation_date) AS observation_month",
        "date_format(observation_date, 'yyyy-MM') AS year_month",
        "in_recession", "recession_name",
        cycle_phase_sql("in_recession", "unemployment_rate", "cpi_yoy", "yield_spread_10y2y_avg")
        + " AS business_cycle_phase",
        "unemployment_rate", "unemployment_3m_avg",
        f"{_LABOR_TREND_SQL} AS labor_market_trend",
        "unemployment_rate_1y_ago",
        f"{_UNEMPLOYMENT_DELTA_SQL} AS unemployment_yoy_delta",
        "nonfarm_payrolls", "job_openings", "fed_funds_rate", "fed_funds_rate_1y_ago",
        f"{_FUNDS_DELTA_SQL} AS fed_funds_yoy_delta",
        "real_fed_funds_rate", "m2_money_supply",
        f"{round_half_away_sql('m2_yoy_growth * 100', 2)} AS m2_yoy_pct",
        "cpi", "core_cpi", "pce",
        f"{round_half_away_sql('cpi_yoy * 100', 2)} AS cpi_yoy_pct",
        f"{round_half_away_sql('pce_yoy * 100', 2)} AS pce_yoy_pct",
        "inflation_3m_avg",
        f"{_INFLATION_TREND_SQL} AS inflation_trend",
        "treasury_10y_avg", "treasury_2y_avg",
        f"{round_half_away_sql('yield_spread_10y2y_avg', 3)} AS yield_spread_10y2y",
        "yield_curve_inverted", "loaded_at",
    )
    return out.orderBy(*panel_keys, "observation_date")


def story_dataset(dashboard: DataFrame) -> DataFrame:
    """The columns the economic story charts read, in date order."""
    return dashboard.select(*STORY_COLUMNS).orderBy("observation_date")


def inversion_months(dashboard: DataFrame) -> DataFrame:
    """Months with a known spread, split into inverted (below zero) and normal."""
    spread = F.col("yield_spread_10y2y")
    return dashboard.where(spread.isNotNull()).select(
        "observation_date", "yield_spread_10y2y",
        F.when(spread < 0, F.lit("inverted")).otherwise(F.lit("normal")).alias("curve"))


def latest_rows(dashboard: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recent dashboard months (a top-k read, not a sample)."""
    return dashboard.orderBy(F.desc("observation_date")).limit(n).select(
        "observation_date", "business_cycle_phase", "unemployment_rate", "cpi_yoy_pct", "yield_spread_10y2y")


def dashboard_profile(dashboard: DataFrame) -> DataFrame:
    return dashboard.agg(
        F.count(F.lit(1)).alias("months"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.count_if(F.col("in_recession")).alias("recession_months"),
        F.count_if(F.col("yield_curve_inverted")).alias("inverted_months"),
    )


def flag_episodes(rows: DataFrame, flag: str = "in_recession", max_step_days: int = EPISODE_MAX_STEP_DAYS,
                  panel_keys=()) -> DataFrame:
    """Group flagged dates into episodes; a step over ``max_step_days`` starts a new one."""
    w = _ordered(panel_keys)
    d = F.col("observation_date")
    flagged = rows.where(F.col(flag))
    step = F.datediff(d, F.lag(d, 1).over(w))
    starts = flagged.withColumn("_new", F.when(step.isNull() | (step > max_step_days), 1).otherwise(0))
    numbered = starts.withColumn("_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*panel_keys, "_episode")
            .agg(F.min(d).alias("episode_start"), F.max(d).alias("_last"), F.count(F.lit(1)).alias("month_count"))
            .select(*panel_keys, "episode_start", month_end_after("_last").alias("episode_end"),
                    "month_count"))


def recession_episodes(dashboard: DataFrame) -> DataFrame:
    return flag_episodes(dashboard, "in_recession")


def quarterly_dashboard(rows: DataFrame, columns) -> DataFrame:
    """Quarterly means of staged rows; ``columns`` names each output, its series and the staged column.

    A quarter has a row if any of the series has one in it; nothing is filled forward.
    """
    means = [F.avg(F.when(F.col("series_id") == series, F.col(source))).alias(name) for name, series, source in columns]
    return (rows.where(F.col("series_id").isin(*{series for _, series, _ in columns}))
            .groupBy(F.to_date(F.date_trunc("quarter", "observation_date")).alias("quarter")).agg(*means))
