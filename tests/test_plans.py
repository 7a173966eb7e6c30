"""Plan shape checks: no Python evaluation on the data path, and the expected shuffles."""

import contextlib
import io
import re

import pytest

from tidemark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def shuffles(text: str) -> int:
    tree = text.split("\n\n")[0]
    return len(re.findall(r"\bExchange \(", tree)) - len(re.findall(r"BroadcastExchange", tree))


@pytest.mark.parametrize("name", ["dedup_latest", "clean_all_series", "economic_dashboard", "series_fingerprint",
                                  "summarize_revisions", "ingest_observations", "replay_ingest_runs",
                                  "category_month_summary", "landing_duplicates"])
def test_no_python_evaluation(spark, sf_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_vintage_shuffles(spark, sf_dir):
    # One shuffle for the reduction on (series, date) and one on the series for
    # the whole-series rejection window; the catalog is broadcast.
    text = plan_text(jobs.dedup_latest(spark, sf_dir("sf0.001")))
    assert shuffles(text) <= 2
    assert "BroadcastHashJoin" in text


def test_cleaning_adds_no_shuffle_after_the_series_exchange(spark, sf_dir):
    from tidemark.operators import vintages
    from tidemark.plans.clean import clean_series
    from tidemark.sources.tables import read_observations, read_registry

    d = sf_dir("sf0.001")
    latest = vintages.dedup_latest(read_observations(spark, d), read_registry(spark, d))
    assert shuffles(plan_text(clean_series(latest))) == shuffles(plan_text(latest))


def test_indicator_panel_is_one_aggregate(spark, sf_dir):
    text = plan_text(jobs.macro_indicators(spark, sf_dir("sf0.001")))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin LeftOuter" not in text


def test_hot_series_is_spread_over_reducers(spark):
    """A series with a third of all records is reduced by many tasks, not one."""
    import datetime as dt

    from pyspark.sql import functions as F

    from tests.helpers import landed
    from tidemark.operators.vintages import reduce_landed

    rows = []
    start = dt.date(2010, 1, 1)
    for i in range(600):
        d = (start + dt.timedelta(days=i)).isoformat()
        for fetch in range(2):
            rows.append(("HOT", d, str(i), d, "9999-12-31", dt.datetime(2024, 1, 1 + fetch)))
        for s in range(4):
            rows.append((f"S{s}", d, str(i), d))
    # Small test data would otherwise be merged into one partition by adaptive
    # execution; the point here is where the keys go.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        reduced = reduce_landed(landed(spark, rows).repartition(8))
        hot = reduced.where(F.col("series_id") == "HOT")
        spread = hot.select(F.spark_partition_id().alias("p")).distinct().count()
        assert spread > 1
        assert hot.count() == 600
    finally:
        spark.conf.set(key, before)


def test_tasks_follow_the_rows(spark, monkeypatch):
    """More rows make more tasks, not larger ones, however few bytes they take."""
    from tests.helpers import landed, monthly, registry
    from tidemark import session
    from tidemark.operators import monitoring, vintages
    from tidemark.plans.clean import clean_series

    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(vintages, "LANDED_PER_TASK", 10)
    monkeypatch.setattr(monitoring, "GROWTHS_PER_TASK", 15)
    names = [f"S{i}" for i in range(40)]
    rows = landed(spark, [r for n in names for r in monthly(n, [1, 2, 4, 7, 11] * 5)])
    catalog = registry(spark, [(n, "m", "labor") for n in names])
    assert vintages.reduce_landed(rows).rdd.getNumPartitions() == 100
    latest = vintages.dedup_latest(rows, catalog)
    assert latest.rdd.getNumPartitions() == 50
    # A series has 9 rows: four different growth rates in each of two years, and one in the month of the third.
    assert monitoring.drift_monitor(clean_series(latest)).rdd.getNumPartitions() == 40 * 9 / 15


def test_a_task_gets_few_enough_rows_for_its_memory(spark):
    """Windows over cleaned rows take about 2 KB a row, and several tasks share the memory of an executor."""
    from tidemark.session import deal_out

    assert deal_out(spark.range(1), 100_000_000, "id").rdd.getNumPartitions() >= 500


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """A folder of landed tables with 25 months of every series of the quarterly dashboard and of 20 more."""
    from tests.helpers import FETCHED, landed, monthly, registry
    from tidemark import schemas
    from tidemark.sources.presets import QUARTERLY_INDICATORS

    folder = str(tmp_path_factory.mktemp("tables"))
    names = [*sorted({source for _, source, _ in QUARTERLY_INDICATORS}), *[f"S{i}" for i in range(20)]]
    # A response made up for the test.
    body = '{"observations": [{"date": "2020-01-01", "value": "7", "realtime_start": "2020-01-01", "realtime_end": "9999-12-31"}]}'
    for table, df in {
        "observations": landed(spark, [r for n in names for r in monthly(n, range(1, 26))]),
        "series_registry": registry(spark, [(n, "m", "labor") for n in names]),
        "api_responses": spark.createDataFrame([(1, "series/observations", "S0", FETCHED, 200, body)], schemas.API_RESPONSES),
        "fingerprints": spark.createDataFrame([], schemas.FINGERPRINT_STORE),
    }.items():
        df.write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "clean_all_series",
    "full_refresh",
    "stage_cleaned",
    "rolling_year_mean",
    "quarterly_dashboard",
    "approx_value_quantiles",
    "asof_snapshot",
    "detect_revisions",
    "flag_anomalies",
    "reconcile_landing",
    "revised_values",
    "series_bounds",
    "series_fingerprint",
    "series_stats",
    "summarize_revisions",
    "update_fingerprints",
])
def test_jobs_take_more_tasks_for_more_rows(spark, small_tables, monkeypatch, name):
    from tidemark.operators import vintages

    monkeypatch.setattr(vintages, "LANDED_PER_TASK", 5)
    spark.sparkContext.setJobGroup(name, name)
    try:
        getattr(jobs, name)(spark, small_tables).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(j).stageIds]
    # Eight shuffle partitions are the default of these tests.
    assert max(s.numTasks for s in stages if s) >= 25
