import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import summaries, vintages
from tidemark.plans import jobs
from tidemark.sources.tables import read_observations, read_registry


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, sf_dir, scale):
    d = sf_dir(scale)
    latest = vintages.dedup_latest(read_observations(spark, d), read_registry(spark, d))
    approx = {r["series_id"]: r for r in summaries.approx_value_quantiles(latest).collect()}
    values = {}
    for r in latest.where(F.col("value").isNotNull()).select("series_id", "value").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(values)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[sid]["n"] == n
        for q, name in zip((0.01, 0.25, 0.5, 0.75, 0.99), ("p01", "p25", "p50", "p75", "p99")):
            got = approx[sid][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (sid, name, got)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (sid, name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_counts_within_five_percent(spark, sf_dir, scale):
    d = sf_dir(scale)
    landed = read_observations(spark, d)
    exact = {r[0]: (r[1], r[2]) for r in landed.groupBy("series_id").agg(
        F.count_distinct("date"), F.count_distinct("date", "realtime_start")).collect()}
    for r in summaries.approx_distinct_dates(landed).collect():
        dates, vintages_ = exact[r["series_id"]]
        assert abs(r["dates"] - dates) <= 0.05 * dates and r["dates"] >= 1
        assert abs(r["vintages"] - vintages_) <= 0.05 * vintages_ and r["vintages"] >= 1


def test_warehouse_round_trip(spark, sf_dir):
    d = sf_dir("sf0.001")
    url = "jdbc:derby:memory:tidemark_test;create=true"
    first = jobs.load_warehouse(spark, d, url=url).collect()
    second = jobs.load_warehouse(spark, d, url=url).collect()
    assert len(first) == jobs.clean_all_series(spark, d).count()
    assert sorted(first) == sorted(second)


def test_publish_layers(spark, sf_dir):
    d = sf_dir("sf0.001")
    rows = jobs.publish_layers(spark, d).collect()
    assert spark.catalog.tableExists(jobs.DASHBOARD_TABLE)
    assert jobs.STAGING_VIEW in [t.name for t in spark.catalog.listTables()]
    board = jobs.economic_dashboard(spark, d).select("observation_date", "business_cycle_phase", "unemployment_rate")
    assert sorted(rows) == sorted(board.collect())


def test_full_refresh_is_repeatable(spark, sf_dir, tmp_path):
    d = sf_dir("sf0.001")
    out = str(tmp_path / "refresh")
    first = jobs.full_refresh(spark, d, as_of="2026-12-31 00:00:00", out_root=out).collect()
    second = jobs.full_refresh(spark, d, as_of="2026-12-31 00:00:00", out_root=out).collect()
    assert first and sorted(first) == sorted(second)
    assert spark.read.parquet(f"{out}/warehouse").count() == spark.read.parquet(f"{out}/clean/cleaned").count()


def test_exact_median_with_ties_and_even_counts(spark):
    import random
    rng = random.Random(3)
    rows = []
    for g in range(4):
        n = [1, 2, 5001, 20000][g]
        for i in range(n):
            v = rng.choice([0.0, 0.0, 0.0, rng.uniform(-1, 1)]) if g == 3 else rng.uniform(-5, 5)
            rows.append((g, v))
        rows.append((g, None))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in summaries.exact_median(df, ["g"], "v").collect()}
    for g in range(4):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        a, b = vals[(n + 1) // 2 - 1], vals[n // 2]
        assert math.isclose(got[g], a + (b - a) * 0.5, rel_tol=1e-12, abs_tol=1e-15), g
    assert 9 not in got
