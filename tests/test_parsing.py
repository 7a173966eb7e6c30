import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import landed, registry
from tidemark.functions.parsing import parse_iso_date, parse_value, parse_vintage_end
from tidemark.operators import parse

VALUE_CASES = [
    (".", None), (" 4 ", 4.0), ("13 ", 13.0), ("n/a", None), ("#N/A", None), ("", None), (" ", None),
    ("NaN", None), ("inf", None), ("1.2.3", None), ("--", None),
    # A Unicode minus sign, as some feeds send it: not an ASCII number.
    ("−0.5", None),
    ("1e5", 100000.0), ("+5", 5.0), ("-0.33", -0.33), ("5.", None), (".5", None), ("1d", None),
    ("2.5E-3", 0.0025), ("1e400", None), (None, None),
]


@pytest.mark.parametrize("text,expected", VALUE_CASES)
def test_parse_value(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_value("v").alias("x")).first()["x"]
    assert got == expected


DATE_CASES = [
    ("2024-01-05", dt.date(2024, 1, 5)), ("2019-02-30", None), ("2019-2-5", None), ("20190205", None),
    ("2019/02/05", None), ("0000-00-00", None), ("2020-13-01", None), ("", None), ("N/A", None),
    (" 2024-01-05", None), ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_parse_iso_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(parse_iso_date("d").alias("x")).first()["x"]
    assert got == expected


def test_open_vintage_end_is_null(spark):
    df = spark.createDataFrame([("9999-12-31",), ("2024-03-01",), ("bad",)], "e string")
    got = [r["x"] for r in df.select(parse_vintage_end("e").alias("x")).collect()]
    assert got == [None, dt.date(2024, 3, 1), None]


def test_records_are_typed(spark):
    rows = [("UNRATE", "2021-05-01", "-12.5", "2021-06-04"), ("UNRATE", "2021-06-01", "1e2", "2021-07-02"),
            ("UNRATE", "2021-07-01", ".", "2021-08-06")]
    out = parse.parse_observations(landed(spark, rows), registry(spark, [("UNRATE", "m", "labor")]))
    got = sorted(out.collect(), key=lambda r: r["date"])
    assert [r["value"] for r in got] == [-12.5, 100.0, None]
    assert all(r["realtime_end"] is None and r["category"] == "labor" and r["frequency"] == "m" for r in got)
    assert dict(out.dtypes) == {"series_id": "string", "date": "date", "value": "double",
                                "realtime_start": "date", "realtime_end": "date", "category": "string",
                                "frequency": "string", "fetched_at": "timestamp"}


def test_a_date_with_a_line_feed_is_malformed(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "e string")
    assert [r["x"] for r in df.select(parse_iso_date("e").alias("x")).collect()] == [dt.date(2024, 1, 1), None]


def test_bad_date_rejects_whole_series_bad_value_does_not(spark):
    rows = [("A", "2024-01-01", "1", "2024-01-01"), ("A", "2024-02-30", "2", "2024-03-01"),
            ("B", "2024-01-01", "n/a", "2024-01-01"), ("B", "2024-02-01", "2", "2024-02-01"),
            ("B", "2024-02-01", "2", "2024-02-01"),
            ("C", "2024-01-01", "1", "2024-01-01"),
            ("D", "2024-01-01", "1", "2020-13-01")]
    reg = registry(spark, [("A", "m", "labor"), ("B", "m", "labor"), ("D", "m", "labor")])
    out = parse.parse_observations(landed(spark, rows), reg).collect()
    assert {r["series_id"] for r in out} == {"B"}
    assert len(out) == 3  # repeats are kept
    assert sorted((r["value"] is None) for r in out) == [False, False, True]
    q = {r["series_id"]: (r["reason"], r["rows"]) for r in parse.quarantine_series(landed(spark, rows), reg).collect()}
    assert q == {"A": ("bad_date", 2), "C": ("not_in_registry", 1), "D": ("bad_realtime_start", 1)}


def test_validate_observations(spark):
    rows = [("A", "2024-01-01", "1", "2024-01-01"), ("B", "2024-02-30", "2", "bad"),
            ("B", "2024-03-01", "2", "2024-03-01")]
    out = {r["series_id"]: r for r in parse.validate_observations(landed(spark, rows)).collect()}
    assert out["A"]["passed"] and out["A"]["missing_columns"] == []
    assert (out["B"]["null_dates"], out["B"]["bad_vintage_starts"], out["B"]["passed"]) == (1, 1, False)
    assert parse.validate_observations(landed(spark, [])).count() == 0


def test_validate_missing_columns(spark):
    df = landed(spark, [("A", "2024-01-01", "1", "2024-01-01")]).select("series_id", "value")
    row = parse.validate_observations(df).first()
    assert row["missing_columns"] == ["date", "realtime_end", "realtime_start"]
    assert row["passed"] is False


def test_select_series(spark):
    rows = [("A", "1999-12-01", "1", "1999-12-01"), ("A", "2000-01-01", "2", "2000-01-01"),
            ("B", "2001-01-01", "3", "2001-01-01"), ("a", "2001-01-01", "3", "2001-01-01")]
    reg = registry(spark, [("A", "m", "labor"), ("B", "m", "labor"), ("a", "m", "labor")])
    parsed = parse.parse_observations(landed(spark, rows), reg)
    assert {(r["series_id"], r["value"]) for r in parse.select_series(parsed, reg, ["A"]).collect()} == {("A", 2.0)}
    assert parse.select_series(parsed, reg, []).count() == 3
    later = parse.select_series(parsed, reg, None, dt.date(2001, 1, 1)).select("series_id").collect()
    assert sorted(r[0] for r in later) == ["B", "a"]


def test_type_landed_flags(spark):
    df = parse.type_landed(landed(spark, [("A", "2024-13-01", "1", "2024-01-01")]))
    row = df.first()
    assert row["bad_date"] and not row["bad_start"] and row["date"] is None
    assert df.where(F.col("value") == 1.0).count() == 1
