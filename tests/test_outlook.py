"""Leading indicators, activity index, forecasts and the comparison with the API, against plain searches and rows worked out by hand."""

import datetime as dt
import json

import numpy as np
import pytest

from tests.helpers import landed, registry
from tidemark import schemas
from tidemark.operators import outlook
from tidemark.plans.reconcile import reconcile_landing


def month(i):
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def cleaned(spark, rows):
    """rows: dicts of the cleaned columns; the flags are false unless given."""
    full = [{"is_gap": False, "is_anomaly": False, "frequency": "m", **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.CLEANED.fieldNames()) for r in full], schemas.CLEANED)


def growth(series, values, column, start=0, **more):
    return [{"series_id": series, "date": month(start + i), column: None if v is None else float(v), **more} for i, v in enumerate(values)]


def test_leads_are_found_with_their_sign(spark):
    # Made-up growth: EARLY goes against unemployment five months ahead, TWIN is a copy of it.
    jobs = np.random.default_rng(1).normal(size=80)
    y = "value_yoy_change"
    early = [-2 * v + 1 for v in jobs[5:]]
    rows = [*growth("UNRATE", jobs, y), *growth("EARLY", early, y), *growth("TWIN", early, y),
            *growth("FLAT", [0.5 + 1e-12 * i for i in range(80)], y), *growth("SHORT", jobs[:36], y, start=45),
            *growth("NOISE", np.random.default_rng(2).normal(size=80), y),
            # Neither gaps nor outliers count.
            *growth("EARLY", [99.0] * 80, y, is_gap=True), *growth("EARLY", [99.0] * 80, y, is_anomaly=True)]
    got = {r["series_id"]: r for r in outlook.leading_indicators(cleaned(spark, rows)).collect()}
    assert set(got) == {"EARLY", "TWIN", "NOISE"}
    assert [got[s]["rank"] for s in ("EARLY", "TWIN", "NOISE")] == [1, 1, 3]
    assert tuple(got["EARLY"])[1:3] == (5, 75) and got["EARLY"]["correlation"] == pytest.approx(-1)


def test_constant_growth_leads_nothing(spark):
    y = "value_yoy_change"
    jobs = np.random.default_rng(1).normal(size=80)
    rows = [*growth("UNRATE", jobs, y), *growth("STILL", [0.5] * 80, y), *growth("NOISE", np.random.default_rng(2).normal(size=80), y)]
    assert [r["series_id"] for r in outlook.leading_indicators(cleaned(spark, rows)).collect()] == ["NOISE"]
    still = [*growth("UNRATE", [0.5] * 80, y), *growth("NOISE", jobs, y)]
    assert outlook.leading_indicators(cleaned(spark, still)).count() == 0


def test_activity_is_the_first_principal_component(spark):
    rng = np.random.default_rng(3)
    common = rng.normal(size=70)
    table = {name: common * pull + rng.normal(size=70) for name, pull in
             [("PAYEMS", -1.0), ("B", 1.0), ("C", 0.7), *[(f"S{i}", 0.3) for i in range(30)]]}
    table["B"] = table["B"][:65]                      # five months without growth
    m = "value_mom_change"
    rows = [r for name, values in table.items() for r in growth(name, values, m)]
    rows += growth("FEW", rng.normal(size=59), m) + growth("FLAT", [1.0] * 70, m) + growth("QUARTERLY", rng.normal(size=70), m, frequency="q")
    got = outlook.activity_index(cleaned(spark, rows)).orderBy("month").collect()
    scores = np.array([np.r_[(v - v.mean()) / v.std(ddof=1), np.zeros(70 - len(v))] for v in table.values()])
    weights = np.linalg.svd(scores, full_matrices=False)[0][:, 0]
    sums = np.sign(weights[0]) * weights @ scores
    assert [r["month"] for r in got] == [month(i) for i in range(70)]
    assert [r["series"] for r in got] == [33] * 65 + [32] * 5
    assert [r["activity"] for r in got] == pytest.approx(sums / sums.std(ddof=1), abs=1e-9)


def test_activity_without_series(spark):
    assert outlook.activity_index(cleaned(spark, growth("A", [1, 2, 3], "value_mom_change"))).count() == 0


def smoothed(values):
    """Error, weights, level and trend of the best pair, one value after the other."""
    found = []
    for a in outlook.SMOOTHING:
        for b in outlook.SMOOTHING:
            level, trend, misses = values[1], values[1] - values[0], []
            for v in values[2:]:
                guess = level + trend
                misses.append((v - guess) ** 2)
                before, level = level, a * v + (1 - a) * guess
                trend = b * (level - before) + (1 - b) * trend
            found.append((np.sqrt(np.mean(misses)), a, b, level, trend))
    return min(found)


def test_forecasts_take_the_best_smoothing(spark):
    values = [float(v) for v in 50 + np.cumsum(np.random.default_rng(4).normal(0.3, 1, size=40))]
    rows = [*growth("A", values, "value"), *growth("A", [None], "value", start=40), *growth("LINE", range(24), "value"),
            *growth("SHORT", range(23), "value"), *growth("DAILY", range(50), "value", frequency="d"),
            *[{"series_id": "Q", "date": month(3 * i + 1), "value": float(i % 4), "frequency": "q"} for i in range(24)]]
    got = {}
    for r in outlook.forecast_series(cleaned(spark, rows[::-1])).orderBy("date").collect():
        got.setdefault(r["series_id"], []).append(tuple(r)[1:])
    assert set(got) == {"A", "LINE", "Q"}
    error, _, _, level, trend = smoothed(values)
    naive = np.sqrt(np.mean(np.diff(values)[1:] ** 2))
    assert [r[0] for r in got["A"]] == [month(40 + h) for h in range(12)]
    assert np.array([r[1:] for r in got["A"]]) == pytest.approx(np.array([(level + h * trend, error, naive) for h in range(1, 13)]))
    assert [r[1:] for r in got["LINE"]] == [(23.0 + h, 0.0, 1.0) for h in range(1, 13)]
    assert [r[0] for r in got["Q"]] == [month(72 + 3 * h) for h in range(4)]


def test_landed_rows_are_compared_with_the_last_response(spark):
    element = lambda date, value, start="2024-02-01": {"date": date, "value": value, "realtime_start": start, "realtime_end": "9999-12-31"}
    # Made-up responses; the last date of A is sent twice.
    bodies = {"A": [element("2024-01-02", "1"), element("2024-01-03", "2"), element("2024-01-04", "3"), element("2024-01-05", "."),
                    element("2024-01-06", "."), element("2024-01-07", "7"), element("2024-01-08", "8", "2024-01-09"), element("2024-01-08", "9")],
              "BAD": [element("2024-01-01", "1")], "NEW": [element("2024-01-01", ".")], "EMPTY": []}
    at = dt.datetime(2024, 6, 1)
    rows = [{"response_id": i, "series_id": s, "endpoint": "series/observations", "requested_at": at, "http_status": 200,
             "body": json.dumps({"observations": b})} for i, (s, b) in enumerate(bodies.items())]
    fields = schemas.API_RESPONSES
    responses = spark.createDataFrame([tuple(r.get(f) for f in fields.fieldNames()) for r in rows], fields)
    held = landed(spark, [("A", "2024-01-01", "5", "2024-02-01"), ("A", "2024-01-02", "1", "2024-01-20"), ("A", "2024-01-03", "4", "2024-02-01"),
                          ("A", "2024-01-04", "4", "2024-03-01"), ("A", "2024-01-05", ".", "2024-03-01"), ("A", "2024-01-06", "6", "2024-02-01"),
                          ("A", "2024-01-08", "9", "2024-02-01"), ("A", "2024-01-09", "1", "2024-02-01"),
                          ("BAD", "2024-01-01", "1", "2024-02-01"), ("BAD", "2024-13-01", "1", "2024-02-01"), ("EMPTY", "2024-01-01", "1", "2024-02-01")])
    catalog = registry(spark, [(s, "d", "x") for s in bodies])
    got = sorted((r["series_id"], str(r["date"]), *tuple(r)[2:]) for r in reconcile_landing(responses, held, catalog).collect())
    assert got == [("A", "2024-01-03", "conflict", 2.0, 4.0), ("A", "2024-01-04", "other_vintage", 3.0, 4.0), ("A", "2024-01-06", "conflict", None, 6.0),
                   ("A", "2024-01-07", "not_landed", 7.0, None), ("A", "2024-01-09", "not_sent", None, 1.0),
                   ("BAD", "2024-01-01", "not_landed", 1.0, None), ("NEW", "2024-01-01", "not_landed", None, None)]
