"""Named jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding ``observations``,
``series_registry``, ``api_responses`` and ``fingerprints`` (one Parquet file
or folder each) and returns a DataFrame.  Jobs that store results write them
below a fresh run folder in the shared checkpoint folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (cleaning, dashboard, fingerprints, indicators, monitoring, outlook, parse, recession_risk as risk, revisions,
                                summaries, versions, vintages)
from tidemark.plans import clean as clean_plan
from tidemark.plans import ingest as ingest_plan
from tidemark.schemas import CLEANED, CLEANED_COLUMNS
from tidemark.session import checkpoint_dir, state_folder
from tidemark.sources import payloads, warehouse
from tidemark.sources.presets import DEFAULT_OBSERVATION_START, INDICATOR_CATEGORIES, QUARTERLY_INDICATORS
from tidemark.sources.tables import (
    read_fingerprints,
    read_observations,
    read_raw_layer,
    read_registry,
    read_responses,
)

# The prior snapshot of the revision jobs: records fetched before this time.
DEFAULT_REVISION_CUTOFF = "2026-01-01 00:00:00"
# The day of the point-in-time snapshot job.
DEFAULT_SNAPSHOT_DATE = "2020-01-01"
# Embedded in-memory warehouse used when no JDBC URL is given.
DEFAULT_WAREHOUSE_URL = "jdbc:derby:memory:tidemark_warehouse;create=true"
WAREHOUSE_TABLE = "cleaned_observations"
STAGING_VIEW = "staged_observations"
DASHBOARD_TABLE = "economic_dashboard"


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for one run's stored outputs, below the shared checkpoint folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark)}/tidemark-runs/{kind}-{stamp}-{uuid.uuid4().hex[:8]}"


def _inputs(spark, data_dir, spread=False):
    # Jobs that reduce the rows to one per series date deal them out themselves.
    return read_observations(spark, data_dir, spread), read_registry(spark, data_dir)


# ---- parsing and validation -------------------------------------------------------------

def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed records of accepted catalog series, one row per record."""
    return parse.parse_observations(*_inputs(spark, data_dir, spread=True))


def standardize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed records of every series whose dates all parse; no catalog join."""
    return parse.standardize_types(read_observations(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed series: malformed date and vintage-start counts, pass or fail."""
    return parse.validate_observations(read_observations(spark, data_dir))


def quarantine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed series set aside, with the first matching reason and their row count."""
    return parse.quarantine_series(*_inputs(spark, data_dir, spread=True))


def select_series(spark: SparkSession, data_dir: str, series_ids=None,
                  observation_start=DEFAULT_OBSERVATION_START) -> DataFrame:
    """Parsed records of the requested series (all catalog series by default) from a start date on."""
    landed, registry = _inputs(spark, data_dir, spread=True)
    return parse.select_series(parse.parse_observations(landed, registry), registry, series_ids,
                               observation_start)


# ---- latest vintage and per-series figures ------------------------------------------------

def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted series and date: the latest published vintage."""
    return vintages.dedup_latest(*_inputs(spark, data_dir))


def asof_snapshot(spark: SparkSession, data_dir: str, as_of_date=DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Each accepted series as it was published on ``as_of_date``."""
    return vintages.asof_snapshot(*_inputs(spark, data_dir), as_of_date)


def vintage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and date: vintages, first and latest value and the total revision."""
    return vintages.vintage_history(*_inputs(spark, data_dir))


def build_vintage_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every value each series date ever had, with the days on which it was the published one, stored whole."""
    path = out_root or run_folder(spark, "vintages")
    versions.vintage_table(*_inputs(spark, data_dir, spread=True)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def realtime_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series and month end, the newest value known on that day, to train and test models without hindsight."""
    return versions.realtime_panel(*_inputs(spark, data_dir, spread=True))


def release_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series should publish next, and which releases are late or not yet fetched."""
    return monitoring.release_monitor(*_inputs(spark, data_dir, spread=True))


def series_revision_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and fetch month: share of dates whose value changed between consecutive fetches, and a rank."""
    return monitoring.series_revision_rate(*_inputs(spark, data_dir, spread=True))


def revision_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: days from observation date to the first and to the latest published value."""
    return summaries.revision_lag(vintage_history(spark, data_dir))


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of each series' latest values."""
    return cleaning.series_stats(dedup_latest(spark, data_dir))


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of each series, with attributes of its earliest row."""
    return cleaning.series_bounds(dedup_latest(spark, data_dir))


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier z-score of every latest value against its whole series, flagged above 4."""
    return cleaning.flag_anomalies(dedup_latest(spark, data_dir)).select(
        "series_id", "date", "value", "anomaly_zscore", "is_anomaly")


def expected_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates each series should have between its first and last observation."""
    return cleaning.expected_calendar(parse.accepted_date_range(*_inputs(spark, data_dir, spread=True)))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calendar dates without an observation."""
    return cleaning.missing_dates(dedup_latest(spark, data_dir))


def gap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing calendar dates per series."""
    return cleaning.gap_episodes(dedup_latest(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-vintage rows plus a marked empty row for each missing calendar date."""
    return cleaning.fill_gaps(dedup_latest(spark, data_dir))


def _growth(spark, data_dir, column):
    return cleaning.add_growth(cleaning.fill_gaps(dedup_latest(spark, data_dir))).select("series_id", "date", column)


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each value over the previous row of its series."""
    return _growth(spark, data_dir, "value_mom_change")


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each value over the value one year of rows earlier."""
    return _growth(spark, data_dir, "value_yoy_change")


def rolling_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-year mean over rows, needing three values."""
    return _growth(spark, data_dir, "value_rolling_12m")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each series' latest values."""
    return summaries.approx_value_quantiles(dedup_latest(spark, data_dir))


def approx_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct dates and (date, vintage start) pairs per landed series."""
    return summaries.approx_distinct_dates(read_observations(spark, data_dir))


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated records, fetches and dates per landed series."""
    return summaries.landing_duplicates(read_observations(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str, as_of_date=None) -> DataFrame:
    """Series whose latest observation is older than their frequency allows on ``as_of_date``."""
    landed, registry = _inputs(spark, data_dir, spread=True)
    if as_of_date is None:
        latest_fetch = _default_as_of(spark, data_dir)
        as_of_date = latest_fetch and latest_fetch[:10]
    return summaries.stale_series(parse.accepted_date_range(landed, registry), as_of_date)


# ---- cleaning -----------------------------------------------------------------------------

def clean_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every landed series and store the cleaned dataset, the rejected series and the quality counts.

    Returns the stored cleaned rows; when no series survives nothing is written
    and the result is empty.
    """
    out = run_folder(spark, "clean")
    written = clean_plan.write_cleaned(spark, *_inputs(spark, data_dir), out)
    if "cleaned" not in written:
        return spark.createDataFrame([], CLEANED)
    return spark.read.schema(CLEANED).parquet(written["cleaned"]).select(*CLEANED_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted series: parsed rows, duplicates dropped, anomalies, gaps, NULL values, clean rows."""
    return clean_plan.quality_report(*_inputs(spark, data_dir))


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard row per catalog series: missing, rejected or ok, with bounds, statistics and counts."""
    landed, registry = _inputs(spark, data_dir)
    cleaned, faults = clean_plan.clean_with_faults(landed, registry)
    return summaries.series_health(registry, faults, cleaned)


def category_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and month: series reporting and the exact median year-over-year growth."""
    return summaries.category_month_summary(clean_plan.clean_all_series(*_inputs(spark, data_dir)))


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and year: are its growth rates distributed differently from all earlier years?"""
    return monitoring.drift_monitor(clean_plan.clean_all_series(*_inputs(spark, data_dir)))


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which series announce changes in unemployment, how many months ahead and how reliably."""
    return outlook.leading_indicators(clean_plan.clean_all_series(*_inputs(spark, data_dir)))


def activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly score of the economy: the common movement behind the growth of all monthly series."""
    return outlook.activity_index(clean_plan.clean_all_series(*_inputs_for(spark, data_dir, frequencies=["m"])))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly and quarterly series a year ahead, with its error beside that of repeating the last value."""
    return outlook.forecast_series(clean_plan.clean_all_series(*_inputs_for(spark, data_dir, frequencies=["m", "q"])))


# ---- staging, indicators, dashboard ------------------------------------------------------

def _inputs_for(spark, data_dir, categories=None, frequencies=None):
    """Landed rows and catalog limited to the series a job can use.

    Rejection, outlier statistics and gaps are all per series, so dropping
    the other series' rows before any work changes no result; the semi join
    against the (small) catalog runs before parsing and the first shuffle.
    """
    landed, registry = _inputs(spark, data_dir)
    if categories:
        registry = registry.where(F.col("category").isin(*categories))
    if frequencies:
        registry = registry.where(F.col("frequency").isin(*frequencies))
    if categories or frequencies:
        landed = landed.join(registry.select("series_id"), "series_id", "left_semi")
    return landed, registry


def _default_as_of(spark, data_dir):
    # A plain scan: the maximum needs no spreading, only partial aggregation.
    return indicators.default_as_of(read_observations(spark, data_dir, spread=False).select("fetched_at"))


def _staged(spark, data_dir, as_of=None, categories=None, frequencies=None):
    landed, registry = _inputs_for(spark, data_dir, categories, frequencies)
    if as_of is None:
        as_of = _default_as_of(spark, data_dir)
    return indicators.stage_cleaned(clean_plan.clean_all_series(landed, registry), as_of), as_of


def stage_cleaned(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The staging layer over the cleaned rows, published as a view."""
    staged, _ = _staged(spark, data_dir, as_of)
    warehouse.publish_view(staged, STAGING_VIEW)
    return staged


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows that are neither gap rows nor outliers."""
    staged, _ = _staged(spark, data_dir)
    return indicators.quality_filter(staged).select(
        "series_id", "observation_date", "value", "category", "value_yoy_pct_change")


def _filtered(spark, data_dir, categories=None, frequencies=None):
    staged, _ = _staged(spark, data_dir, None, categories, frequencies)
    return indicators.quality_filter(staged)


def pivot_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labor indicators, one row per date."""
    return indicators.pivot_labor(_filtered(spark, data_dir, ["labor"]))


def pivot_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflation indicators, one row per date."""
    return indicators.pivot_inflation(_filtered(spark, data_dir, ["inflation"]))


def pivot_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary indicators, one row per date."""
    return indicators.pivot_monetary(_filtered(spark, data_dir, ["monetary"]))


def yield_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the daily yield series and the inversion flag."""
    return indicators.yield_monthly(_filtered(spark, data_dir, ["yield"]))


def align_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four indicator groups joined on date, with the real policy rate."""
    return indicators.align_indicators(_filtered(spark, data_dir, INDICATOR_CATEGORIES))


def monthly_downsample_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean, minimum, maximum and counts of every daily or weekly series."""
    return summaries.monthly_downsample(_filtered(spark, data_dir, None, summaries.DOWNSAMPLED_FREQUENCIES))


def macro_indicators(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The wide indicator panel, one row per date."""
    staged, as_of = _staged(spark, data_dir, as_of, INDICATOR_CATEGORIES)
    return indicators.macro_indicators(staged, as_of)


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and year, how many panel rows carry a value."""
    return indicators.indicator_coverage(macro_indicators(spark, data_dir))


def economic_dashboard(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The monthly economic dashboard."""
    return dashboard.economic_dashboard(macro_indicators(spark, data_dir, as_of))


def tag_recessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recession tags and business-cycle phase of each indicator date."""
    return dashboard.tag_recessions(macro_indicators(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row moving averages of unemployment and inflation."""
    return dashboard.moving_averages(macro_indicators(spark, data_dir))


def trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labor and inflation trends against three rows earlier."""
    return dashboard.trend_labels(macro_indicators(spark, data_dir))


def year_ago_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment and policy rate twelve rows earlier, and the rounded changes."""
    return dashboard.year_ago_delta(macro_indicators(spark, data_dir))


def story_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine dashboard columns in date order, for the story charts."""
    return dashboard.story_dataset(economic_dashboard(spark, data_dir))


def inversion_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard months split into inverted and normal yield curves."""
    return dashboard.inversion_months(economic_dashboard(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most recent dashboard months."""
    return dashboard.latest_rows(economic_dashboard(spark, data_dir))


def dashboard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, date range, recession and inversion months of the dashboard."""
    return dashboard.dashboard_profile(economic_dashboard(spark, data_dir))


def recession_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a recession twelve months after each dashboard month, and what came."""
    return risk.recession_risk(economic_dashboard(spark, data_dir))


def quarterly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output, jobs, house prices and rates per quarter, with the regional series that the monthly dashboard leaves out."""
    landed, registry = _inputs(spark, data_dir)
    wanted = F.col("series_id").isin(*sorted({source for _, source, _ in QUARTERLY_INDICATORS}))
    staged = indicators.stage_cleaned(clean_plan.clean_all_series(landed.where(wanted), registry.where(wanted)), None)
    return dashboard.quarterly_dashboard(indicators.quality_filter(staged), QUARTERLY_INDICATORS)


def recession_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recession months grouped into episodes with a month-end stop date."""
    return dashboard.recession_episodes(economic_dashboard(spark, data_dir))


# ---- fingerprints and revisions -----------------------------------------------------------

def series_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 fingerprint of each series' latest (date, value) pairs."""
    return fingerprints.series_fingerprint(dedup_latest(spark, data_dir))


def detect_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fingerprints against the stored ones: revised or not."""
    return fingerprints.detect_revisions(series_fingerprint(spark, data_dir), read_fingerprints(spark, data_dir))


def update_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this run's hashes into the stored ones and write the result as a new store version."""
    store = read_fingerprints(spark, data_dir)
    new_store = fingerprints.update_fingerprints(series_fingerprint(spark, data_dir), store)
    root = run_folder(spark, "fingerprints")
    out = run_folder(spark, "fingerprint-changes")
    new_store.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    fingerprints.write_store_version(stored.where(F.col("hash").isNotNull()), root, "v1")
    return stored


def summarize_revisions(spark: SparkSession, data_dir: str, cutoff=DEFAULT_REVISION_CUTOFF) -> DataFrame:
    """Per series: revisions between the prior and current snapshot, largest change, ten earliest."""
    return revisions.summarize_revisions(vintages.snapshot_pairs(*_inputs(spark, data_dir), cutoff))


def revised_values(spark: SparkSession, data_dir: str, cutoff=DEFAULT_REVISION_CUTOFF) -> DataFrame:
    """Every value changed between the prior and the current snapshot."""
    return revisions.revised_values(vintages.snapshot_pairs(*_inputs(spark, data_dir), cutoff))


# ---- payloads and ingest ------------------------------------------------------------------

def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every successful observations response."""
    return payloads.scan_payloads(read_responses(spark, data_dir))


def scan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first metadata object of every successful metadata response, as a map."""
    return payloads.scan_metadata(read_responses(spark, data_dir))


def ingest_observations(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Run one ingest: manifest first, then raw partitions, then a new fingerprint store version.

    With ``store_root`` the fingerprints are kept there: the run compares with the
    newest version, or with the landed fingerprints while there is none.
    """
    root = run_folder(spark, "ingest")
    store = read_fingerprints(spark, data_dir)
    if store_root:
        store = fingerprints.read_latest_store(spark, store_root, first=store)
    return ingest_plan.run_ingest(
        spark, read_responses(spark, data_dir), read_registry(spark, data_dir), store,
        run_root=root, raw_root=f"{root}/raw", store_root=store_root or f"{root}/fingerprints")


def ingest_backlog(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Ingest the response days that earlier runs have not finished, in day order; manifest rows of all days.

    The ledger of finished days, the fingerprint store and the raw rows stay in
    ``store_root``, by default a folder that later runs over ``data_dir`` find again.
    It is a new one if the landed fingerprints, with which the store begins, have changed.
    """
    from tidemark.plans import backlog
    store = read_fingerprints(spark, data_dir)
    if store_root is None:
        begin = store.agg(F.bit_xor(F.xxhash64("series_id", "hash"))).first()[0]
        store_root = state_folder(spark, "ingest-backlog", data_dir, str(begin))
    return backlog.ingest_backlog(spark, read_responses(spark, data_dir), read_registry(spark, data_dir), store, store_root)


def write_raw_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed rows partitioned by series and read them back with the raw schema."""
    root = run_folder(spark, "raw")
    ingest_plan.write_raw_by_series(parse_observations(spark, data_dir), root)
    return read_raw_layer(spark, root)


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates that are missing, extra or different in the landed rows, compared with what the API last sent."""
    from tidemark.plans import reconcile
    return reconcile.reconcile_landing(read_responses(spark, data_dir), *_inputs(spark, data_dir))


# ---- warehouse and published layers -------------------------------------------------------

def load_warehouse(spark: SparkSession, data_dir: str, url: str = DEFAULT_WAREHOUSE_URL) -> DataFrame:
    """Replace the warehouse table with the cleaned rows and read it back, checking the row count."""
    stored = clean_all_series(spark, data_dir)
    warehouse.replace_table(stored, url, WAREHOUSE_TABLE)
    back = warehouse.read_table(spark, url, WAREHOUSE_TABLE)
    expected, got = stored.count(), back.count()
    if expected != got:
        raise RuntimeError(f"warehouse table holds {got} rows, expected {expected}")
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in stored.columns])


def publish_layers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Staging as a view, the dashboard as a stored table; the indicator layer stays unstored."""
    staged, as_of = _staged(spark, data_dir, as_of)
    warehouse.publish_view(staged, STAGING_VIEW)
    board = dashboard.economic_dashboard(indicators.macro_indicators(spark.table(STAGING_VIEW), as_of))
    table = warehouse.publish_table(board, DASHBOARD_TABLE, run_folder(spark, "dashboard-table"))
    return table.select("observation_date", "business_cycle_phase", "unemployment_rate")


# ---- composite runs, replay and streams ---------------------------------------------------

def full_refresh(spark: SparkSession, data_dir: str, as_of=None, series_ids=None,
                 out_root: str | None = None) -> DataFrame:
    from tidemark.plans import refresh
    return refresh.full_refresh(
        spark, read_responses(spark, data_dir), read_registry(spark, data_dir),
        read_fingerprints(spark, data_dir), read_observations(spark, data_dir, spread=False),
        out_root or run_folder(spark, "refresh"), as_of=as_of, series_ids=series_ids)


def replay_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fetch runs replayed in time order against a fingerprint store."""
    from tidemark.plans import replay
    return replay.replay_ingest_runs(*_inputs(spark, data_dir, spread=True))


def stream_latest_values(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The latest-vintage table maintained by a stream over landed records."""
    from tidemark.streaming import latest_values
    return latest_values.stream_latest_values(spark, data_dir, read_registry(spark, data_dir),
                                              out_root or run_folder(spark, "stream-latest"))


def stream_monthly_yield(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly yield means maintained by a stream over landed records."""
    from tidemark.streaming import live
    return live.stream_monthly_yield(spark, data_dir, read_registry(spark, data_dir), out_root or run_folder(spark, "stream-yield"))


def live_dashboard(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The monthly economic dashboard maintained by a stream over landed records."""
    from tidemark.streaming import live
    return live.live_dashboard(spark, data_dir, read_registry(spark, data_dir), out_root or run_folder(spark, "live-dashboard"))


def stream_revision_alerts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Series dates whose landed records hold two or more distinct values, from a stream."""
    from tidemark.streaming import latest_values
    return latest_values.stream_revision_alerts(spark, data_dir, read_registry(spark, data_dir),
                                                out_root or run_folder(spark, "stream-alerts"))


def stream_ingest_responses(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The ingest manifest produced by a stream over landed responses."""
    from tidemark.streaming import ingest_responses
    return ingest_responses.stream_ingest_responses(
        spark, data_dir, read_registry(spark, data_dir), read_fingerprints(spark, data_dir),
        out_root or run_folder(spark, "stream-ingest"))
