import datetime as dt
import math

import pytest

from tests.helpers import by_date, landed, monthly, registry
from tidemark.operators import cleaning, vintages
from tidemark.plans.clean import clean_all_series, quality_report

LABOR = [("UNRATE", "m", "labor")]


def latest(spark, rows, reg=LABOR):
    return vintages.dedup_latest(landed(spark, rows), registry(spark, reg))


def test_dedup_keeps_latest_vintage(spark):
    f1, f2 = dt.datetime(2024, 1, 10), dt.datetime(2024, 6, 10)
    rows = [
        ("UNRATE", "2024-01-01", "3.7", "2024-01-01", "2024-05-31", f1),
        ("UNRATE", "2024-01-01", "3.9", "2024-06-01", "9999-12-31", f2),
        # The newest vintage has no value: it still wins.
        ("UNRATE", "2024-02-01", "4.0", "2024-02-01", "2024-05-31", f1),
        ("UNRATE", "2024-02-01", ".", "2024-06-01", "9999-12-31", f2),
        # Same vintage twice: the later fetch wins, then the larger value.
        ("UNRATE", "2024-03-01", "5.0", "2024-03-01", "9999-12-31", f1),
        ("UNRATE", "2024-03-01", "4.5", "2024-03-01", "9999-12-31", f2),
        ("UNRATE", "2024-04-01", "1.0", "2024-04-01", "9999-12-31", f2),
        ("UNRATE", "2024-04-01", "2.0", "2024-04-01", "9999-12-31", f2),
        ("UNRATE", "2024-04-01", ".", "2024-04-01", "9999-12-31", f2),
        # Exact repeats count once.
        ("UNRATE", "2024-05-01", "7.0", "2024-05-01", "9999-12-31", f1),
        ("UNRATE", "2024-05-01", "7.0", "2024-05-01", "9999-12-31", f1),
    ]
    got = by_date(latest(spark, rows), "value")
    assert got == {"2024-01-01": 3.9, "2024-02-01": None, "2024-03-01": 4.5, "2024-04-01": 2.0,
                   "2024-05-01": 7.0}


def test_dedup_three_dates(spark):
    assert latest(spark, monthly("UNRATE", [1, 2, 3])).count() == 3


def scores(spark, values):
    df = cleaning.flag_anomalies(latest(spark, monthly("UNRATE", values)))
    return sorted(df.collect(), key=lambda r: r["date"])


def test_normal_series_has_no_flags(spark):
    rows = scores(spark, [10, 14, 12, 16] * 6)
    assert not any(r["is_anomaly"] for r in rows)


def test_outlier_is_flagged(spark):
    # One of n values that differs lies (n - 1) / sqrt(n) standard deviations from the mean.
    rows = scores(spark, [2.0] * 24 + [7.0])
    assert rows[-1]["is_anomaly"] and math.isclose(rows[-1]["anomaly_zscore"], 24 / 5, abs_tol=1e-9)
    assert sum(r["is_anomaly"] for r in rows) == 1


@pytest.mark.parametrize("values", [[8.25] * 30, [1, 2]])
def test_constant_or_short_series_not_scored(spark, values):
    rows = scores(spark, values)
    assert all(r["anomaly_zscore"] is None and r["is_anomaly"] is False for r in rows)


def test_spike_needs_eighteen_values(spark):
    r17 = scores(spark, [1.0] * 16 + [50.0])[-1]
    r18 = scores(spark, [1.0] * 17 + [50.0])[-1]
    assert math.isclose(r17["anomaly_zscore"], 16 / math.sqrt(17), rel_tol=1e-9) and not r17["is_anomaly"]
    assert math.isclose(r18["anomaly_zscore"], 17 / math.sqrt(18), rel_tol=1e-9) and r18["is_anomaly"]


def gaps(spark, rows, reg):
    return sorted(r["date"].isoformat() for r in cleaning.missing_dates(latest(spark, rows, reg)).collect())


def test_complete_series_has_no_gaps(spark):
    assert gaps(spark, monthly("UNRATE", list(range(48))), LABOR) == []


def test_missing_month_gives_one_gap_row(spark):
    filled = cleaning.fill_gaps(latest(spark, monthly("UNRATE", list(range(1, 13)), skip={2})))
    gap = [r for r in filled.collect() if r["is_gap"]]
    assert len(gap) == 1 and gap[0]["date"] == dt.date(2020, 3, 1) and gap[0]["value"] is None
    assert gap[0]["category"] == "labor" and gap[0]["frequency"] == "m" and gap[0]["realtime_start"] is None


def test_daily_gap_skips_weekend(spark):
    rows = [("D", "2024-01-05", "1", "2024-01-05"), ("D", "2024-01-09", "2", "2024-01-09")]
    assert gaps(spark, rows, [("D", "d", "yield")]) == ["2024-01-08"]


def test_mid_month_rows(spark):
    rows = [("M", "2024-01-15", "1", "2024-01-15"), ("M", "2024-03-15", "2", "2024-03-15")]
    assert gaps(spark, rows, [("M", "m", "labor")]) == ["2024-02-01", "2024-03-01"]
    assert latest(spark, rows, [("M", "m", "labor")]).count() == 2


def test_single_quarterly_row_and_weekly_series(spark):
    assert gaps(spark, [("Q", "2024-02-10", "1", "2024-02-10")], [("Q", "q", "gdp")]) == []
    weekly = [("W", "2024-01-01", "1", "2024-01-01"), ("W", "2024-03-01", "1", "2024-03-01")]
    assert gaps(spark, weekly, [("W", "w", "trade")]) == []


def test_gap_forms_agree(spark):
    rows = (monthly("UNRATE", list(range(30)), skip={3, 4, 10})
            + [("D", "2024-01-05", "1", "2024-01-05"), ("D", "2024-01-19", "2", "2024-01-19")])
    reg = LABOR + [("D", "d", "yield")]
    lat = latest(spark, rows, reg)
    by_join = cleaning.expected_calendar(cleaning.series_bounds(lat)).join(lat, ["series_id", "date"], "left_anti")
    assert sorted(by_join.collect()) == sorted(cleaning.missing_dates(lat).collect())
    episodes = sorted((r["series_id"], r["gap_start"].isoformat(), r["gap_end"].isoformat(), r["missing_count"])
                      for r in cleaning.gap_episodes(lat).collect())
    assert episodes == [("D", "2024-01-08", "2024-01-18", 9), ("UNRATE", "2020-04-01", "2020-05-01", 2),
                        ("UNRATE", "2020-11-01", "2020-11-01", 1)]


def growth(spark, rows, reg=LABOR):
    return cleaning.add_growth(cleaning.fill_gaps(latest(spark, rows, reg)))


def test_period_change(spark):
    got = by_date(growth(spark, monthly("UNRATE", [8, 10, 5])), "value_mom_change")
    assert got == {"2020-01-01": None, "2020-02-01": 0.25, "2020-03-01": -0.5}


def test_zero_and_missing_bases_give_null(spark):
    got = by_date(growth(spark, monthly("UNRATE", [0, 5, "NaN", 4])), "value_mom_change")
    assert list(got.values()) == [None, None, None, None]


def test_year_over_year_counts_rows(spark):
    got = by_date(growth(spark, monthly("UNRATE", list(range(1, 14)), skip={5})), "value_yoy_change")
    assert got["2021-01-01"] == 12.0


def test_gap_row_gets_rolling_mean(spark):
    got = by_date(growth(spark, monthly("UNRATE", [1, 2, 3, 4, 5], skip={3})), "value_rolling_12m")
    assert got["2020-04-01"] == 2.0


def test_annual_series(spark):
    rows = [("A", f"{y}-01-01", str(v), f"{y}-01-01") for y, v in ((2020, 100), (2021, 110), (2022, 121))]
    df = growth(spark, rows, [("A", "a", "gdp")])
    yoy = by_date(df, "value_yoy_change")
    assert yoy["2020-01-01"] is None
    assert math.isclose(yoy["2021-01-01"], 0.1) and math.isclose(yoy["2022-01-01"], 0.1)
    assert set(by_date(df, "value_rolling_12m").values()) == {None}


def test_rolling_mean_is_that_of_the_last_twelve_rows(spark):
    values = [(7 * i) % 31 for i in range(40)]
    got = list(by_date(growth(spark, monthly("UNRATE", values)), "value_rolling_12m").values())
    assert got[:2] == [None, None]
    for i in range(2, 40):
        last = values[max(0, i - 11):i + 1]
        assert math.isclose(got[i], sum(last) / len(last))


@pytest.mark.parametrize("huge, usual", [([1e12], 0.1), ([1e17], 1.0), ([1e308, 1e308], 1.0)])
def test_rolling_mean_forgets_a_huge_value(spark, huge, usual):
    got = list(by_date(growth(spark, monthly("UNRATE", huge + [usual] * 14)), "value_rolling_12m").values())
    assert math.isclose(got[-1], usual)


def test_daily_rolling_window_is_252_rows(spark):
    days, d = [], dt.date(2020, 1, 6)
    while len(days) < 300:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    rows = [("D", x.isoformat(), str(i + 1), x.isoformat()) for i, x in enumerate(days)]
    got = list(by_date(growth(spark, rows, [("D", "d", "yield")]), "value_rolling_12m").values())
    assert got[299] == sum(range(49, 301)) / 252
    yoy = list(by_date(growth(spark, rows, [("D", "d", "yield")]), "value_yoy_change").values())
    assert yoy[251] is None and math.isclose(yoy[252], 253 / 1 - 1)


def test_cleaning_together_equals_each_alone(spark):
    a = monthly("UNRATE", [3.5] * 20 + [99.0], skip={4})
    b = [("D", "2024-01-05", "1", "2024-01-05"), ("D", "2024-01-10", "2", "2024-01-10")]
    reg = registry(spark, LABOR + [("D", "d", "yield")])
    both = clean_all_series(landed(spark, a + b), reg).collect()
    alone = clean_all_series(landed(spark, a), reg).collect() + clean_all_series(landed(spark, b), reg).collect()
    assert sorted(both) == sorted(alone)


def test_quality_report_counts(spark):
    rows = monthly("UNRATE", [3.5] * 20 + [99.0, None], skip={4})
    rows = rows + [rows[0]]
    rep = quality_report(landed(spark, rows), registry(spark, LABOR)).first()
    assert (rep["input_rows"], rep["duplicates_dropped"], rep["anomalies"], rep["gaps"], rep["null_values"],
            rep["clean_rows"]) == (22, 1, 1, 1, 1, 22)
