"""Built-in catalog entries, indicator specifications and recession periods."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas


# The fifteen default series, as rows of the registry: id, description, frequency code, category, units.
DEFAULT_SERIES = (
    ("UNRATE", "Unemployment rate", "m", "labor", "lin"),
    ("PAYEMS", "Total nonfarm payroll employment", "m", "labor", "lin"),
    ("JTSJOL", "Job openings, total nonfarm", "m", "labor", "lin"),
    ("CPIAUCSL", "Consumer price index, all urban consumers", "m", "inflation", "lin"),
    ("PCEPI", "Personal consumption expenditures price index", "m", "inflation", "lin"),
    ("CPILFESL", "Consumer price index less food and energy", "m", "inflation", "lin"),
    ("GDP", "Gross domestic product", "q", "gdp", "lin"),
    ("GDPC1", "Real gross domestic product", "q", "gdp", "lin"),
    ("FEDFUNDS", "Effective federal funds rate", "m", "monetary", "lin"),
    ("M2SL", "M2 money stock", "m", "monetary", "lin"),
    ("DGS10", "10-year treasury constant maturity rate", "d", "yield", "lin"),
    ("DGS2", "2-year treasury constant maturity rate", "d", "yield", "lin"),
    ("T10Y2Y", "10-year minus 2-year treasury spread", "d", "yield", "lin"),
    ("MOURN", "Missouri unemployment rate", "m", "regional", "lin"),
    ("MOSTHPI", "Missouri house price index", "q", "regional", "lin"),
)

DEFAULT_OBSERVATION_START = dt.date(2000, 1, 1)

# Named recessions as closed date ranges: start, end, name.
RECESSION_PERIODS = (
    (dt.date(2001, 3, 1), dt.date(2001, 11, 1), "Dot-com recession"),
    (dt.date(2007, 12, 1), dt.date(2009, 6, 1), "Great Financial Crisis"),
    (dt.date(2020, 2, 1), dt.date(2020, 4, 1), "COVID-19 recession"),
)


@dataclass(frozen=True)
class IndicatorSpec:
    """One column of the indicator panel: which series, category and statistic feed it."""

    column: str
    series_id: str
    category: str
    source: str  # "value" or "value_yoy_pct_change"
    statistic: str  # "max" (own date) or "avg" (monthly mean)


# Indicator columns, in panel order: column, series, category, source column, statistic.
INDICATORS = (
    IndicatorSpec("unemployment_rate", "UNRATE", "labor", "value", "max"),
    IndicatorSpec("nonfarm_payrolls", "PAYEMS", "labor", "value", "max"),
    IndicatorSpec("job_openings", "JTSJOL", "labor", "value", "max"),
    IndicatorSpec("unemployment_yoy", "UNRATE", "labor", "value_yoy_pct_change", "max"),
    IndicatorSpec("cpi", "CPIAUCSL", "inflation", "value", "max"),
    IndicatorSpec("pce", "PCEPI", "inflation", "value", "max"),
    IndicatorSpec("core_cpi", "CPILFESL", "inflation", "value", "max"),
    IndicatorSpec("cpi_yoy", "CPIAUCSL", "inflation", "value_yoy_pct_change", "max"),
    IndicatorSpec("pce_yoy", "PCEPI", "inflation", "value_yoy_pct_change", "max"),
    IndicatorSpec("fed_funds_rate", "FEDFUNDS", "monetary", "value", "max"),
    IndicatorSpec("m2_money_supply", "M2SL", "monetary", "value", "max"),
    IndicatorSpec("m2_yoy_growth", "M2SL", "monetary", "value_yoy_pct_change", "max"),
    IndicatorSpec("treasury_10y_avg", "DGS10", "yield", "value", "avg"),
    IndicatorSpec("treasury_2y_avg", "DGS2", "yield", "value", "avg"),
    IndicatorSpec("yield_spread_10y2y_avg", "T10Y2Y", "yield", "value", "avg"),
)

# Columns of the quarterly dashboard: name, series and the staged column whose quarterly mean it holds.
QUARTERLY_INDICATORS = (
    ("gdp", "GDP", "value"),
    ("real_gdp", "GDPC1", "value"),
    ("real_gdp_yoy", "GDPC1", "value_yoy_pct_change"),
    ("unemployment_rate", "UNRATE", "value"),
    ("regional_unemployment_rate", "MOURN", "value"),
    ("house_price_index", "MOSTHPI", "value"),
    ("house_price_yoy", "MOSTHPI", "value_yoy_pct_change"),
    ("cpi", "CPIAUCSL", "value"),
    ("cpi_yoy", "CPIAUCSL", "value_yoy_pct_change"),
    ("fed_funds_rate", "FEDFUNDS", "value"),
    ("yield_spread_10y2y", "T10Y2Y", "value"),
)

INDICATOR_CATEGORIES = ("labor", "inflation", "monetary", "yield")
# Categories whose daily rows are averaged per month before alignment.
MONTHLY_MEAN_CATEGORIES = ("yield",)


def default_registry(spark: SparkSession) -> DataFrame:
    """The default catalog as a DataFrame (registry schema)."""
    return spark.createDataFrame(DEFAULT_SERIES, schemas.SERIES_REGISTRY)


def catalog_or_default(registry: DataFrame) -> DataFrame:
    """``registry``, or the default catalog if it has no rows."""
    missing = registry.agg(F.count(F.lit(1)).alias("listed")).where("listed = 0")
    return registry.unionByName(default_registry(registry.sparkSession).join(missing, how="left_semi"))


def check_periods(periods) -> list:
    """Validate recession periods: start <= end and no two ranges overlap."""
    rows = sorted(list(periods), key=lambda p: p[0])
    for start, end, name in rows:
        if start > end:
            raise ValueError(f"period {name!r} ends before it starts")
    for (s1, e1, n1), (s2, _e2, n2) in zip(rows, rows[1:]):
        if s2 <= e1:
            raise ValueError(f"periods {n1!r} and {n2!r} overlap")
    return rows


def recession_periods(spark: SparkSession, periods=RECESSION_PERIODS) -> DataFrame:
    """Closed recession ranges as a small DataFrame; overlapping ranges are refused."""
    return spark.createDataFrame(check_periods(periods), schemas.RECESSION_PERIODS)
