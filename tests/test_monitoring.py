"""Release calendar, revision rates, drift test, recession model and quarterly dashboard, with rows worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from tests.helpers import landed, registry
from tidemark import schemas
from tidemark.operators import monitoring
from tidemark.operators.dashboard import quarterly_dashboard
from tidemark.operators.recession_risk import PENALTY, recession_risk
from tidemark.sources.presets import QUARTERLY_INDICATORS


def plain(df):
    return sorted(tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect())


def at(day, month=6, hour=12):
    return dt.datetime(2024, month, day, hour)


def release(series, dates, lag, fetched):
    day = dt.date.fromisoformat
    return [(series, d, ".", (day(d) + dt.timedelta(days=lag + i % 2)).isoformat(), "9999-12-31", fetched) for i, d in enumerate(dates)]


def test_releases_are_due_by_their_own_past(spark):
    # Made-up series, each last fetched on the given day of June 2024; lags alternate between `lag` and one day more.
    rows = [
        *release("DAILY", ["2024-06-12", "2024-06-13", "2024-06-14"], 1, at(30)),            # a Friday: next is Monday
        *release("MONTHLY", ["2024-03-01", "2024-04-15"], 10, at(30)),                       # mid-month date
        *release("UNFETCHED", ["2024-03-01", "2024-04-01"], 10, at(11)),                     # fetched on the due date itself
        *release("QUARTERLY", ["2024-01-01", "2024-04-01"], 30, at(20)),
        *release("ANNUAL", ["2023-01-01"], 400, at(20)),
        *release("WEEKLY", ["2024-05-01", "2024-05-08", "2024-05-15", "2024-05-29", "2024-06-12"], 2, at(20)),
        *release("ONCE", ["2024-06-05"], 2, at(20)),
        # A series that is rejected still tells the day of the latest fetch.
        ("BAD", "2024-13-01", "1", "2024-05-01", "9999-12-31", at(1, month=7, hour=0)),
    ]
    catalog = registry(spark, [("DAILY", "d", "x"), ("MONTHLY", "m", "x"), ("UNFETCHED", "m", "x"), ("QUARTERLY", "q", "x"), ("ANNUAL", "a", "x"),
                               ("WEEKLY", "w", "x"), ("ONCE", "bw", "x"), ("BAD", "m", "x")])
    assert plain(monitoring.release_monitor(landed(spark, rows), catalog)) == [
        ("ANNUAL", "2023-01-01", "2024-01-01", 400, "2025-02-04", "2024-06-20", "scheduled"),
        ("DAILY", "2024-06-14", "2024-06-17", 1, "2024-06-18", "2024-06-30", "late"),
        ("MONTHLY", "2024-04-15", "2024-05-01", 10, "2024-05-11", "2024-06-30", "late"),
        ("ONCE", "2024-06-05", None, 2, None, "2024-06-20", "unknown"),
        ("QUARTERLY", "2024-04-01", "2024-07-01", 30, "2024-07-31", "2024-06-20", "scheduled"),
        ("UNFETCHED", "2024-04-01", "2024-05-01", 10, "2024-05-11", "2024-06-11", "late"),
        # Distances 7, 7, 14, 14: the shortest of the commonest.
        ("WEEKLY", "2024-06-12", "2024-06-19", 2, "2024-06-21", "2024-06-20", "unfetched"),
    ]


def test_only_neighbouring_fetches_are_compared(spark):
    fetch = lambda series, when, values: [(series, f"2024-0{i}-01", v, "2024-05-01", "9999-12-31", when) for i, v in enumerate(values, 1) if v]
    rows = [
        *fetch("A", at(1), ["1", "2", "3", "4"]),
        *fetch("A", at(2), ["1", "9", None, "."]),        # one of three changed; a value that goes does not count
        *fetch("A", at(3), ["1", "2", "8", "5"]),         # the second date again; the third has no neighbour
        *fetch("A", at(1, month=7), ["7", "2", "8", "5"]),
        *fetch("A", at(1, month=7), ["7", "2", "8", "5"]),
        *fetch("B", at(1), ["1", "2"]), *fetch("B", at(5), ["1", "2"]), *fetch("B", at(6, month=7), ["5", "2", "1", "1"]),
        *fetch("C", at(1), ["1", "2"]), *fetch("C", at(5), ["1", "2"]),
        *fetch("ONCE", at(1), ["1", "2"]),
    ]
    catalog = registry(spark, [(s, "m", "x") for s in ("A", "B", "C", "ONCE")])
    assert plain(monitoring.series_revision_rate(landed(spark, rows[::-1]), catalog)) == [
        ("A", "2024-06-01", 3, 1, 1 / 3, 1), ("A", "2024-07-01", 4, 1, 0.25, 2),
        ("B", "2024-06-01", 2, 0, 0.0, 2), ("B", "2024-07-01", 2, 1, 0.5, 1), ("C", "2024-06-01", 2, 0, 0.0, 2)]


def cleaned(spark, rows):
    """rows: series, date, value, growth, yearly growth, gap, anomaly."""
    full = [{"series_id": s, "date": dt.date.fromisoformat(d), "value": v, "value_mom_change": g, "value_yoy_change": y, "is_gap": gap, "is_anomaly": odd}
            for s, d, v, g, y, gap, odd in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.CLEANED.fieldNames()) for r in full], schemas.CLEANED)


def test_drift_is_the_largest_distance_of_the_distributions(spark):
    growth = lambda year, values, gap=False, odd=False: [("A", f"{year}-{i // 28 + 1:02d}-{i % 28 + 1:02d}", 1.0, g, None, gap, odd) for i, g in enumerate(values)]
    rows = [
        *growth(2019, [0.1, 0.2, 0.2, 0.4]), *growth(2019, [5.0] * 3, gap=True), *growth(2019, [6.0], odd=True), *growth(2019, [None]),
        *growth(2021, [0.2, 0.3]),
        *growth(2022, [9.0] * 4),
        ("B", "2022-01-01", 1.0, 0.5, None, False, False),
    ]
    got = plain(monitoring.drift_monitor(cleaned(spark, rows)))
    # 2021: up to 0.1 a quarter against none, up to 0.2 three quarters against half, up to 0.3 three quarters against all.
    assert [r[:4] + r[5:] for r in got] == [("A", 2021, 2, 4, False), ("A", 2022, 4, 6, True)]
    assert [r[4] for r in got] == pytest.approx([0.25, 1.0])


def board(spark, rows):
    return spark.createDataFrame(rows, "observation_date date, in_recession boolean, yield_spread_10y2y double, fed_funds_rate double")


def made_up_board(months=60):
    rng = np.random.default_rng(2)
    spread, rate = rng.normal(1, 1, months), rng.normal(3, 2, months)
    day = lambda i: dt.date(2000 + i // 12, i % 12 + 1, 1)
    return [(day(i), bool(i >= 12 and spread[i - 12] + rng.normal(0, 1) < 0.7), float(spread[i]), float(rate[i])) for i in range(months)]


def test_recession_probabilities_are_at_the_minimum(spark):
    rows = made_up_board()
    rows[5] = (*rows[5][:2], None, 1.0)
    # Rows may be missing: this one leaves the row a year before without an outcome.
    del rows[30]
    got = {r["observation_date"]: r for r in recession_risk(board(spark, rows)).collect()}
    inputs = {d: (1.0, s, r) for d, _, s, r in rows if s is not None}
    ahead = {d: flag for d, flag, _, _ in rows}
    later = {d: ahead.get(d.replace(year=d.year + 1)) for d in inputs}
    assert {d: r["recession_ahead"] for d, r in got.items()} == later
    known = [d for d in sorted(inputs) if later[d] is not None]
    x, y, p = (np.array([f(d) for d in known], dtype=float) for f in (inputs.get, later.get, lambda d: got[d]["probability"]))
    x[:, 1:] = (x[:, 1:] - x[:, 1:].mean(axis=0)) / x[:, 1:].std(axis=0, ddof=1)
    # The probabilities are those of a linear model, and its slope vanishes.
    weights, rest = np.linalg.lstsq(x, np.log(p / (1 - p)), rcond=None)[:2]
    assert rest < 1e-18
    assert x.T @ (p - y) / len(y) + 2 * PENALTY * np.array([0, *weights[1:]]) == pytest.approx(np.zeros(3), abs=1e-11)
    assert len(got) == 58 and sum(r["recession_ahead"] is None for r in got.values()) == 13


def test_recessions_that_can_be_told_apart_and_constant_rates(spark):
    rows = [(dt.date(2000 + i // 12, i % 12 + 1, 1), 12 <= i < 15, -5.0 if i < 3 else 2.0, 4.0) for i in range(24)]
    found = [r["probability"] for r in recession_risk(board(spark, rows)).orderBy("observation_date").collect()]
    assert min(found[:3]) > 0.5 > max(found[3:]) and all(map(math.isfinite, found))


def test_one_outcome_gives_no_probability(spark):
    rows = [(d, False, s, r) for d, _, s, r in made_up_board(30)]
    got = recession_risk(board(spark, rows)).collect()
    assert len(got) == 30 and all(r["probability"] is None for r in got)
    assert recession_risk(board(spark, rows).limit(0)).count() == 0


def test_quarters_are_means_over_rows(spark):
    staged = spark.createDataFrame(
        [("UNRATE", dt.date(2020, 1, 1), 3.0, 0.5), ("UNRATE", dt.date(2020, 2, 15), 4.0, None), ("UNRATE", dt.date(2020, 4, 1), None, None),
         ("GDPC1", dt.date(2020, 1, 1), 100.0, 0.02), ("MOSTHPI", dt.date(2020, 7, 1), 7.0, 0.1), ("OTHER", dt.date(2021, 1, 1), 1.0, 1.0)],
        "series_id string, observation_date date, value double, value_yoy_pct_change double")
    got = [r.asDict() for r in quarterly_dashboard(staged, QUARTERLY_INDICATORS).orderBy("quarter").collect()]
    filled = [{k: v for k, v in r.items() if v is not None} for r in got]
    assert filled == [{"quarter": dt.date(2020, 1, 1), "unemployment_rate": 3.5, "real_gdp": 100.0, "real_gdp_yoy": 0.02},
                      {"quarter": dt.date(2020, 4, 1)}, {"quarter": dt.date(2020, 7, 1), "house_price_index": 7.0, "house_price_yoy": 0.1}]
    assert len(got[0]) == 12
