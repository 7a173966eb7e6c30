import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_half_away
from tidemark.operators import dashboard, indicators
from tidemark.sources.presets import check_periods, recession_periods

PANEL_SCHEMA = ("observation_date date, unemployment_rate double, cpi_yoy double, fed_funds_rate double, "
                "yield_spread_10y2y_avg double")


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (None,), (2.675,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.01, -1.01, None, 2.68, 0.13]


def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_recession_intervals_are_inclusive(spark):
    dates = [dt.date(2001, 2, 1), dt.date(2001, 3, 1), dt.date(2001, 11, 1), dt.date(2001, 12, 1)]
    tagged = dashboard.tag_recessions(panel(spark, [(d, 5.0, 0.01, 1.0, 0.5) for d in dates]))
    got = {r["observation_date"]: (r["in_recession"], r["recession_name"]) for r in tagged.collect()}
    assert [got[d][0] for d in dates] == [False, True, True, False]
    assert got[dates[1]][1] == "Dot-com recession" and got[dates[0]][1] is None


def test_overlapping_periods_are_refused(spark):
    with pytest.raises(ValueError):
        check_periods([(dt.date(2001, 1, 1), dt.date(2001, 6, 1), "a"), (dt.date(2001, 6, 1), dt.date(2001, 9, 1), "b")])
    assert recession_periods(spark).count() == 3


@pytest.mark.parametrize("unemployment,inflation,spread,phase", [
    (4.5, 0.019, 1.0, "Slowdown"), (4.5, 0.02, 1.0, "Uncertain"), (4.5, None, 1.0, "Uncertain"),
    (4.0, 0.02, 0.5, "Expansion"), (4.0, 0.02, None, "Uncertain"), (None, 0.01, 1.0, "Uncertain"),
])
def test_cycle_phase(spark, unemployment, inflation, spread, phase):
    df = dashboard.tag_recessions(panel(spark, [(dt.date(2015, 1, 1), unemployment, inflation, 0.0, spread)]))
    assert df.first()["business_cycle_phase"] == phase


def test_phase_in_recession(spark):
    df = dashboard.tag_recessions(panel(spark, [(dt.date(2008, 1, 1), 4.0, 0.02, 0.0, 1.0)]))
    assert df.first()["business_cycle_phase"] == "Recession"


def test_labels_moving_averages_and_deltas(spark):
    base = dt.date(2010, 1, 1)
    rows = []
    for i in range(15):
        u = [5.0, 5.0, 5.0, 4.0, 6.0, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0, 5.5, 5.0, 5.0][i]
        rows.append((dt.date(base.year + i // 12, i % 12 + 1, 1), u, 0.01 * (i % 4), 1.0 + i * 0.1, 0.5))
    p = panel(spark, rows)
    trends = [r["labor_market_trend"] for r in dashboard.trend_labels(p).orderBy("observation_date").collect()]
    assert trends[:6] == ["Stable", "Stable", "Stable", "Improving", "Deteriorating", "Stable"]
    assert trends[9] == "Stable"  # three rows back is NULL
    ma = [r["unemployment_3m_avg"] for r in dashboard.moving_averages(p).orderBy("observation_date").collect()]
    assert ma[0] == 5.0 and ma[4] == 5.0 and ma[7] == 5.0 and ma[6] == 5.5
    deltas = dashboard.year_ago_delta(p).orderBy("observation_date").collect()
    assert deltas[11]["unemployment_rate_1y_ago"] is None
    assert deltas[12]["unemployment_rate_1y_ago"] == 5.0 and deltas[12]["unemployment_yoy_delta"] == 0.5
    assert deltas[12]["fed_funds_yoy_delta"] == 1.2


def test_episodes(spark):
    rows = [(dt.date(2024, 1, 1), True), (dt.date(2024, 2, 20), True), (dt.date(2024, 3, 1), False),
            (dt.date(2024, 4, 11), True)]
    df = spark.createDataFrame(rows, "observation_date date, in_recession boolean")
    got = sorted(tuple(r) for r in dashboard.recession_episodes(df).collect())
    assert got == [(dt.date(2024, 1, 1), dt.date(2024, 2, 29), 2), (dt.date(2024, 4, 11), dt.date(2024, 4, 30), 1)]


STAGED_SCHEMA = ("series_id string, observation_date date, value double, is_anomaly boolean, is_gap boolean, "
                 "value_yoy_pct_change double, category string")


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def test_alignment_keeps_own_dates_and_month_starts(spark):
    rows = [
        ("DGS10", dt.date(2020, 5, 4), 1.0, False, False, None, "yield"),
        ("DGS10", dt.date(2020, 5, 5), 2.0, False, False, None, "yield"),
        ("T10Y2Y", dt.date(2020, 5, 5), -0.5, False, False, None, "yield"),
        ("UNRATE", dt.date(2020, 6, 1), 4.0, False, False, 0.1, "labor"),
        ("UNRATE", dt.date(2020, 6, 15), 4.2, False, False, None, "labor"),
        ("UNRATE", dt.date(2020, 7, 1), 99.0, True, False, None, "labor"),
        ("PAYEMS", dt.date(2020, 8, 1), 1.0, False, False, None, "labor"),
        ("FEDFUNDS", dt.date(2020, 6, 1), 1.5, False, False, None, "monetary"),
        ("CPIAUCSL", dt.date(2020, 6, 1), 250.0, False, False, 0.02, "inflation"),
        # A default series filed under another category feeds no column.
        ("UNRATE", dt.date(2020, 9, 1), 7.0, False, False, None, "regional"),
    ]
    s = staged(spark, rows)
    fused = indicators.macro_indicators(s.withColumn("loaded_at", F.lit(None).cast("timestamp")), None)
    got = {r["observation_date"]: r for r in fused.collect()}
    assert sorted(got) == [dt.date(2020, 5, 1), dt.date(2020, 6, 1), dt.date(2020, 6, 15), dt.date(2020, 8, 1)]
    may = got[dt.date(2020, 5, 1)]
    assert may["treasury_10y_avg"] == 1.5 and may["yield_curve_inverted"] and may["unemployment_rate"] is None
    june = got[dt.date(2020, 6, 1)]
    assert june["real_fed_funds_rate"] == 1.5 - 2.0 and june["yield_curve_inverted"] is False
    joined = {r["observation_date"]: r for r in indicators.align_indicators(indicators.quality_filter(s)).collect()}
    assert sorted(joined) == sorted(got)
    for d, r in joined.items():
        assert all(r[c] == got[d][c] for c in r.asDict())


def test_same_as_of_gives_identical_staging(spark):
    rows = [("UNRATE", dt.date(2020, 1, 1), 4.0, None, None, None, "labor")]
    cleaned = spark.createDataFrame(
        [(r[0], r[1], r[2], None, None, "labor", "m", None, None, None, None, None, None, None) for r in rows],
        "series_id string, date date, value double, realtime_start date, realtime_end date, category string, "
        "frequency string, fetched_at timestamp, is_anomaly boolean, anomaly_zscore double, is_gap boolean, "
        "value_mom_change double, value_yoy_change double, value_rolling_12m double")
    a = indicators.stage_cleaned(cleaned, "2024-01-01 00:00:00").collect()
    b = indicators.stage_cleaned(cleaned, "2024-01-01 00:00:00").collect()
    assert a == b and a[0]["is_gap"] is False and a[0]["is_anomaly"] is False
    assert a[0]["loaded_at"] == dt.datetime(2024, 1, 1)


def test_every_dashboard_column(spark):
    """Three months of a made-up panel, with all columns worked out by hand."""
    unemployment = [3.6, 3.6, 3.7, 3.7, 3.5, 3.6, 3.5, 3.5, 3.6, 3.5, 4.4, 14.7, 13.3]
    inflation = [0.018, 0.016, 0.018, 0.017, 0.017, 0.0176, 0.021, 0.023, 0.0249, 0.0233, 0.0154, None, 0.00115]
    loaded = dt.datetime(2020, 7, 1)
    rows = [(dt.date(2019 + (i + 4) // 12, (i + 4) % 12 + 1, 1), u, 150.0 + i, 7.0, 0.1, 250.0 + i, 110.0, 260.0, c, 0.005, 2.39 if i == 0 else 0.05, 15000.0,
             0.21345, 0.7, 0.2, 0.5005, False, -0.065, loaded) for i, (u, c) in enumerate(zip(unemployment, inflation))]
    panel = spark.createDataFrame(rows, "observation_date date, " + ", ".join(
        f"{c} {'boolean' if c == 'yield_curve_inverted' else 'timestamp' if c == 'loaded_at' else 'double'}" for c in indicators.PANEL_COLUMNS[1:]))
    board = dashboard.economic_dashboard(panel)
    got = {r["year_month"]: r.asDict() for r in board.collect()}
    same = dict(job_openings=7.0, fed_funds_rate=0.05, real_fed_funds_rate=-0.065, m2_money_supply=15000.0, m2_yoy_pct=21.35, core_cpi=260.0, pce=110.0,
                pce_yoy_pct=0.5, treasury_10y_avg=0.7, treasury_2y_avg=0.2, yield_spread_10y2y=0.501, yield_curve_inverted=False, loaded_at=loaded,
                observation_year=2020)
    no_year_ago = dict(unemployment_rate_1y_ago=None, unemployment_yoy_delta=None, fed_funds_rate_1y_ago=None, fed_funds_yoy_delta=None)
    expected = {
        "2020-01": dict(observation_date=dt.date(2020, 1, 1), observation_month=1, in_recession=False, recession_name=None, business_cycle_phase="Expansion",
                        unemployment_rate=3.6, unemployment_3m_avg=10.6 / 3, labor_market_trend="Stable", nonfarm_payrolls=158.0, cpi=258.0,
                        cpi_yoy_pct=2.49, inflation_3m_avg=0.0689 / 3, inflation_trend="Accelerating", **no_year_ago),
        "2020-04": dict(observation_date=dt.date(2020, 4, 1), observation_month=4, in_recession=True, recession_name="COVID-19 recession",
                        business_cycle_phase="Recession", unemployment_rate=14.7, unemployment_3m_avg=22.6 / 3, labor_market_trend="Deteriorating",
                        nonfarm_payrolls=161.0, cpi=261.0, cpi_yoy_pct=None, inflation_3m_avg=0.01935, inflation_trend="Stable", **no_year_ago),
        "2020-05": dict(observation_date=dt.date(2020, 5, 1), observation_month=5, in_recession=False, recession_name=None, business_cycle_phase="Slowdown",
                        unemployment_rate=13.3, unemployment_3m_avg=10.8, labor_market_trend="Deteriorating", nonfarm_payrolls=162.0, cpi=262.0,
                        cpi_yoy_pct=0.12, inflation_3m_avg=0.008275, inflation_trend="Decelerating", unemployment_rate_1y_ago=3.6,
                        unemployment_yoy_delta=9.7, fed_funds_rate_1y_ago=2.39, fed_funds_yoy_delta=-2.34),
    }
    assert len(got) == 13 and len(board.columns) == 32
    for month, values in expected.items():
        wanted = {"year_month": month, **same, **values}
        assert wanted.keys() == got[month].keys()
        for column, value in wanted.items():
            assert got[month][column] == (pytest.approx(value) if isinstance(value, float) else value), (month, column)
