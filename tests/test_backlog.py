"""Strict reading of responses, and ingest days that build on each other."""

import datetime as dt
import json

import pytest

from tests.helpers import registry
from tests.test_revisions import brute_force_hash
from tidemark import schemas
from tidemark.plans import jobs

DAY1, DAY2, DAY3 = (dt.datetime(2024, 5, d, 23, 59) for d in (1, 2, 3))
CATALOG = [("UNRATE", "m", "labor"), ("PAYEMS", "m", "labor"), ("GDP", "q", "gdp")]
BODIES = [
    ('{"observations": []}', "empty"),
    ("{}", "empty"),
    ("[]", "empty"),
    ('{"observations": {"date": "2024-01-01"}}', "empty"),
    ('{"observations": [], "x": NaN}', "failed"),
    ('{"observations": []},"x":1', "failed"),
    ('{"observations": []}, {}', "failed"),
    ('{"observations": []}] x', "failed"),
    ('{"observations": []}} x', "failed"),
    ("", "failed"),
    (None, "failed"),
    ('{"observations": [1, 2]}', "rejected"),
]


def responses(spark, rows):
    """rows: (id, series, time, status, body)."""
    return spark.createDataFrame([(i, "series/observations", *r) for i, *r in rows], schemas.API_RESPONSES)


def first_store(spark):
    return spark.createDataFrame([("UNRATE", "a" * 64, DAY1), ("GONE", "b" * 64, DAY1)], schemas.FINGERPRINT_STORE)


ONE, TWO = brute_force_hash([("2024-01-01", 1.0)]), brute_force_hash([("2024-01-01", 2.0)])
EXPECTED = [
    ("2024-05-01", "PAYEMS", "failed", 0, None, None, False),
    ("2024-05-01", "UNRATE", "ok", 1, ONE, "a" * 64, True),
    ("2024-05-02", "PAYEMS", "ok", 1, ONE, None, False),
    ("2024-05-02", "UNRATE", "empty", 0, "", ONE, True),
    ("2024-05-03", "GDP", "ok", 1, ONE, None, False),
    ("2024-05-03", "PAYEMS", "rejected", 0, None, ONE, False),
    ("2024-05-03", "UNRATE", "ok", 1, TWO, ONE, True),
]


def plain(df):
    return sorted((str(r[0]), *r[1:]) for r in df.collect())


def files(path):
    return {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}


def test_the_job_finds_its_folder_again(spark, sf_dir):
    first, second = (plain(jobs.ingest_backlog(spark, sf_dir("sf0.01"))) for _ in range(2))
    assert first == second and len({r[0] for r in first}) > 1
