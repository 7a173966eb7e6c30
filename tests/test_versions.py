"""Vintage table and real-time panel, with rows worked out by hand."""

import datetime as dt
import random

from tests.helpers import landed, registry
from tidemark.operators.versions import realtime_panel, vintage_table
from tidemark.operators.vintages import asof_snapshot

CATALOG = [("A", "m", "labor"), ("B", "m", "labor"), ("BAD", "m", "labor")]
FETCHED, LATE = dt.datetime(2020, 6, 29, 1), dt.datetime(2020, 6, 30, 1)

# Made-up records: series, date, value, vintage start, vintage end, fetch.
ROWS = [
    ("A", "2020-01-01", "1", "2020-02-10"),
    ("A", "2020-01-01", "1", "2020-02-10"),                              # exact repeat
    ("A", "2020-01-01", "1.0", "2020-03-10", "2020-03-31"),              # same value: no new version
    ("A", "2020-01-01", "2", "2020-04-10"),
    ("A", "2020-01-01", "1", "2020-05-10", "9999-12-31", LATE),          # returns: a new version
    ("A", "2020-01-01", "9", "2020-05-10"),                              # same vintage, older fetch
    ("A", "2020-02-01", "5", "2020-03-10"),
    ("A", "2020-02-01", ".", "2020-04-15"),                              # withdrawn
    ("A", "2020-02-01", "n/a", "2020-04-20"),                            # still nothing
    ("A", "2020-02-01", "6", "2020-07-01"),                              # starts after the last month end
    ("B", "2020-03-01", ".", "2020-03-31"),
    ("BAD", "2020-01-01", "1", "2020-02-10"),
    ("BAD", "2020-02-30", "1", "2020-02-10"),
    ("UNLISTED", "2020-01-01", "1", "2020-02-10"),
]
ROWS = [(*r, *("9999-12-31", FETCHED)[len(r) - 4:]) for r in ROWS]


def rows(df):
    return sorted(tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect())


def test_versions(spark):
    got = rows(vintage_table(landed(spark, ROWS[::-1]), registry(spark, CATALOG)))
    assert got == [
        ("A", "2020-01-01", 1, 1.0, "2020-02-10", "2020-04-09"),
        ("A", "2020-01-01", 2, 2.0, "2020-04-10", "2020-05-09"),
        ("A", "2020-01-01", 3, 1.0, "2020-05-10", None),
        ("A", "2020-02-01", 1, 5.0, "2020-03-10", "2020-04-14"),
        ("A", "2020-02-01", 2, None, "2020-04-15", "2020-06-30"),
        ("A", "2020-02-01", 3, 6.0, "2020-07-01", None),
        ("B", "2020-03-01", 1, None, "2020-03-31", None),
    ]


def test_the_valid_version_is_what_a_snapshot_shows(spark):
    data, catalog = landed(spark, ROWS), registry(spark, CATALOG)
    versions = vintage_table(data, catalog).cache()
    for day in ("2020-02-09", "2020-02-10", "2020-04-09", "2020-04-10", "2020-04-17", "2020-05-09", "2020-06-30", "2021-01-01"):
        valid = versions.where(f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to >= '{day}')").select("series_id", "date", "value")
        assert rows(valid) == rows(asof_snapshot(data, catalog, day).select("series_id", "date", "value")), day


def test_panel_knows_only_what_was_published(spark):
    assert rows(realtime_panel(landed(spark, ROWS), registry(spark, CATALOG))) == [
        ("A", "2020-02-29", "2020-01-01", 1.0, 59, 1.0),
        ("A", "2020-03-31", "2020-02-01", 5.0, 59, 6.0),
        ("A", "2020-04-30", "2020-01-01", 2.0, 120, 1.0),                # the newer value was withdrawn
        ("A", "2020-05-31", "2020-01-01", 1.0, 151, 1.0),
        ("A", "2020-06-30", "2020-01-01", 1.0, 181, 1.0),
    ]


def test_panel_over_long_ranges(spark):
    """Values that are known for months, years or decades, some withdrawn, against a plain search."""
    rng = random.Random(5)
    records = []
    for i in range(60):
        month = rng.randrange(0, 400)
        date = f"{1980 + month // 12}-{month % 12 + 1:02d}-01"
        for later in sorted(rng.sample(range(1, 200), rng.randint(1, 3))):
            start = month + later
            value = rng.choice([".", str(rng.randint(1, 9)), str(rng.randint(1, 9))])
            records.append(("A", date, value, f"{1980 + start // 12}-{start % 12 + 1:02d}-{rng.choice([1, 15, 28]):02d}"))
    data, catalog = landed(spark, records), registry(spark, CATALOG)
    versions = [(r["date"], r["value"], r["valid_from"], r["valid_to"] or dt.date.max) for r in vintage_table(data, catalog).collect()]
    month, expected = min(v[2] for v in versions).replace(day=1), {}
    while (after := (month + dt.timedelta(days=32)).replace(day=1)) <= dt.date(2024, 6, 1):
        end = after - dt.timedelta(days=1)
        known = [(d, v) for d, v, a, b in versions if a <= end <= b and v is not None]
        if known:
            expected[end] = max(known)
        month = after
    got = {r["month_end"]: (r["last_date"], r["value"]) for r in realtime_panel(data, catalog).collect()}
    assert got == expected and len(got) > 200


def test_no_records(spark):
    data, catalog = landed(spark, ROWS).limit(0), registry(spark, CATALOG)
    assert vintage_table(data, catalog).count() == 0 and realtime_panel(data, catalog).count() == 0
