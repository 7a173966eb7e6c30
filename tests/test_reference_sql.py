"""Each job against its DuckDB reference SQL on the landed test tables."""

import pytest

from tests.compare import assert_same_rows
from tidemark.operators import reference_sql as ref
from tidemark.plans import jobs

CASES = {
    "parse_observations": ref.PARSE_OBSERVATIONS_SQL,
    "standardize_types": ref.STANDARDIZE_TYPES_SQL,
    "dedup_latest": ref.DEDUP_LATEST_SQL,
    "series_stats": ref.SERIES_STATS_SQL,
    "series_bounds": ref.SERIES_BOUNDS_SQL,
    "flag_anomalies": ref.FLAG_ANOMALIES_SQL,
    "expected_calendar": ref.EXPECTED_CALENDAR_SQL,
    "missing_dates": ref.MISSING_DATES_SQL,
    "fill_gaps": ref.FILL_GAPS_SQL,
    "period_change": ref.PERIOD_CHANGE_SQL,
    "yoy_change": ref.YOY_CHANGE_SQL,
    "rolling_year_mean": ref.ROLLING_YEAR_MEAN_SQL,
    "clean_all_series": ref.CLEAN_ALL_SERIES_SQL,
    "quality_report": ref.QUALITY_REPORT_SQL,
    "stage_cleaned": ref.STAGE_CLEANED_SQL,
    "quality_filter": ref.QUALITY_FILTER_SQL,
    "series_fingerprint": ref.SERIES_FINGERPRINT_SQL,
    "detect_revisions": ref.DETECT_REVISIONS_SQL,
    "quarantine_series": ref.QUARANTINE_SERIES_SQL,
    "validate_observations": ref.VALIDATE_OBSERVATIONS_SQL,
    "landing_duplicates": ref.LANDING_DUPLICATES_SQL,
    "vintage_history": ref.VINTAGE_HISTORY_SQL,
    "asof_snapshot": ref.ASOF_SNAPSHOT_SQL,
    "revised_values": ref.REVISED_VALUES_SQL,
    "stale_series": ref.STALE_SERIES_SQL,
    "monthly_downsample_all": ref.MONTHLY_DOWNSAMPLE_ALL_SQL,
    "category_month_summary": ref.CATEGORY_MONTH_SUMMARY_SQL,
    "scan_payloads": ref.SCAN_PAYLOADS_SQL,
    "scan_metadata": ref.SCAN_METADATA_SQL,
    "select_series": ref.SELECT_SERIES_SQL,
    "write_raw_by_series": ref.WRITE_RAW_BY_SERIES_SQL,
    "load_warehouse": ref.LOAD_WAREHOUSE_SQL,
    "stream_latest_values": ref.STREAM_LATEST_VALUES_SQL,
    "summarize_revisions": ref.SUMMARIZE_REVISIONS_SQL,
    "update_fingerprints": ref.UPDATE_FINGERPRINTS_SQL,
    "ingest_observations": ref.INGEST_OBSERVATIONS_SQL,
    "stream_ingest_responses": ref.STREAM_INGEST_RESPONSES_SQL,
    "gap_episodes": ref.GAP_EPISODES_SQL,
    "series_health": ref.SERIES_HEALTH_SQL,
    "replay_ingest_runs": ref.REPLAY_INGEST_RUNS_SQL,
    "stream_revision_alerts": ref.STREAM_REVISION_ALERTS_SQL,
    "revision_lag": ref.REVISION_LAG_SQL,
    "build_vintage_table": ref.BUILD_VINTAGE_TABLE_SQL,
    "realtime_panel": ref.REALTIME_PANEL_SQL,
    "release_monitor": ref.RELEASE_MONITOR_SQL,
    "series_revision_rate": ref.SERIES_REVISION_RATE_SQL,
    "drift_monitor": ref.DRIFT_MONITOR_SQL,
    "quarterly_dashboard": ref.QUARTERLY_DASHBOARD_SQL,
    "reconcile_landing": ref.RECONCILE_LANDING_SQL,
    "leading_indicators": ref.LEADING_INDICATORS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf_dir, name, scale):
    data_dir = sf_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])
