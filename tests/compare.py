"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("observations", "series_registry", "api_responses", "fingerprints")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        return (1, str(v))
    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(norm(v) for v in r) for r in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not close(g, e)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
