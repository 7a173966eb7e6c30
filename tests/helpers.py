"""Builders of small landed tables for unit tests."""

import datetime as dt

from tidemark import schemas

FETCHED = dt.datetime(2024, 6, 1, 12, 0, 0)


def landed(spark, rows):
    """rows: (series_id, date, value, realtime_start[, realtime_end[, fetched_at]]) as text."""
    full = []
    for r in rows:
        sid, date, value, start = r[:4]
        end = r[4] if len(r) > 4 else "9999-12-31"
        fetched = r[5] if len(r) > 5 else FETCHED
        full.append((sid, date, value, start, end, fetched))
    return spark.createDataFrame(full, schemas.LANDED_OBSERVATIONS)


def registry(spark, entries):
    """entries: (series_id, frequency, category)."""
    return spark.createDataFrame([(s, f"{s} test series", f, c, "lin") for s, f, c in entries],
                                 schemas.SERIES_REGISTRY)


def monthly(sid, values, start_year=2020, start_month=1, skip=()):
    """Monthly rows from ``start``; positions in ``skip`` are left out (calendar gaps)."""
    rows = []
    y, m = start_year, start_month
    for i, v in enumerate(values):
        if i not in skip:
            d = f"{y:04d}-{m:02d}-01"
            rows.append((sid, d, None if v is None else str(v), d))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return rows


def by_date(df, column):
    return {r["date"].isoformat(): r[column] for r in df.collect()}
