import datetime as dt
import random

from tests.helpers import landed, monthly, registry
from tidemark import schemas

REG = [("UNRATE", "m", "labor"), ("BAD", "m", "labor")]


def records(spark):
    rows = []
    for k, fetched in enumerate([dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 1)]):
        vals = [1.0 + k * 0.5 if i == 2 else float(i) for i in range(6)]
        rows += [(r[0], r[1], r[2], f"2024-0{k + 1}-01", "9999-12-31", fetched) for r in monthly("UNRATE", vals)]
    rows += [r + ("9999-12-31", dt.datetime(2024, 1, 1)) for r in monthly("BAD", [1, 2, 3])]
    rows.append(rows[0])
    return rows


def land_in_chunks(spark, rows, folder, chunks):
    for i, chunk in enumerate(chunks):
        landed(spark, [rows[j] for j in chunk]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def write_file(spark, rows, path):
    landed(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)


def _move_parquet(spark, folder, target):
    """Copy the single data file Spark wrote in ``folder`` to ``target`` (a file name the stream picks up)."""
    import glob
    import shutil
    part = glob.glob(f"{folder}/part-*.parquet")[0]
    shutil.copyfile(part, target)
    assert spark.read.schema(schemas.LANDED_OBSERVATIONS).parquet(target).count() > 0


def test_monthly_yield_stream_matches_batch(spark, tmp_path):
    from tidemark.operators import indicators
    from tidemark.plans.clean import clean_all_series
    from tidemark.streaming.live import stream_monthly_yield

    days = []
    d = dt.date(2021, 1, 4)
    while len(days) < 60:
        if d.weekday() < 5:
            days.append(d.isoformat())
        d += dt.timedelta(days=1)
    rows = []
    for i, day in enumerate(days):
        rows.append(("T10Y2Y", day, str(round(0.5 - i * 0.02, 2)), day, "9999-12-31", dt.datetime(2024, 1, 1)))
        rows.append(("DGS10", day, str(1.0 + i * 0.01), day, "9999-12-31", dt.datetime(2024, 1, 1)))
    # A late vintage revises an old value after the first run.
    late = [("T10Y2Y", days[3], "-3.0", "2024-02-01", "9999-12-31", dt.datetime(2024, 2, 1))]
    reg = registry(spark, [("T10Y2Y", "d", "yield"), ("DGS10", "d", "yield"), ("UNRATE", "m", "labor")])
    src = tmp_path / "landing"
    src.mkdir()
    write_file(spark, rows, str(tmp_path / "s1"))
    _move_parquet(spark, str(tmp_path / "s1"), f"{src}/observations-1.parquet")
    out = str(tmp_path / "out")
    stream_monthly_yield(spark, str(src), reg, out)
    write_file(spark, late, str(tmp_path / "s2"))
    _move_parquet(spark, str(tmp_path / "s2"), f"{src}/observations-2.parquet")
    result = sorted(stream_monthly_yield(spark, str(src), reg, out).collect())
    staged = indicators.stage_cleaned(clean_all_series(landed(spark, rows + late), reg), None)
    batch = sorted(indicators.yield_monthly(indicators.quality_filter(staged)).collect())
    assert result == batch and len(result) == 3
    assert any(r["yield_curve_inverted"] for r in result)


def _copy_first(folder, target):
    import glob
    import shutil
    shutil.copyfile(glob.glob(f"{folder}/part-*.parquet")[0], target)


def test_dashboard_follows_files_that_land_while_the_stream_runs(spark, tmp_path):
    """Made-up series: news, a withdrawn value, a late vintage, and a malformed date that sets a series aside."""
    import time

    from tidemark.plans.clean import clean_all_series
    from tidemark.operators import dashboard, indicators
    from tidemark.streaming.live import CleanedSeries, live_dashboard, read_published

    reg = registry(spark, [("UNRATE", "m", "labor"), ("PAYEMS", "m", "labor"), ("CPIAUCSL", "m", "inflation"), ("FEDFUNDS", "m", "monetary"), ("GDP", "q", "gdp")])
    first = [*monthly("UNRATE", [4, 5, 6, 7]), *monthly("PAYEMS", [1, 2, 3]), *monthly("CPIAUCSL", range(100, 115)), *monthly("GDP", [1, 2, 3])]
    lands = [first,
             [("UNRATE", "2020-03-01", ".", "2020-06-01"), ("UNRATE", "2020-02-01", "5.5", "2020-06-01"), ("UNRATE", "2020-02-01", "9", "2019-01-01")],
             [("PAYEMS", "2020-02-31", "9", "2020-06-01"), *monthly("FEDFUNDS", [1, 1, 2])]]

    def expected(rows):
        staged = indicators.stage_cleaned(clean_all_series(landed(spark, rows), reg))
        return dashboard.economic_dashboard(indicators.macro_indicators(staged)).drop("loaded_at").collect()

    def land(i):
        write_file(spark, lands[i], str(tmp_path / f"staged{i}"))
        _move_parquet(spark, str(tmp_path / f"staged{i}"), f"{src}/observations-{i}.parquet")

    src, out = tmp_path / "landing", str(tmp_path / "out")
    src.mkdir()
    land(0)
    query = live_dashboard(spark, str(src), reg, out, available_now=False, processing_time="1 second")
    try:
        for i in range(2):
            if i:
                land(i)
            goal, until, got = expected(sum(lands[:i + 1], [])), time.time() + 60, None
            while got != goal and time.time() < until and query.isActive:
                board = read_published(spark, out)
                got = board and board.drop("loaded_at").orderBy("observation_date").collect()
                time.sleep(0.5)
            assert got == goal, query.exception()
    finally:
        query.stop()
    # What lands after a stop is taken in by the next start.
    land(2)
    board = live_dashboard(spark, str(src), reg, out).drop("loaded_at").orderBy("observation_date")
    assert board.collect() == expected(sum(lands, []))
    assert board.where("nonfarm_payrolls IS NOT NULL").count() == 0
    assert [tuple(r) for r in CleanedSeries(out, reg).quarantine(spark).collect()] == [("PAYEMS", "bad_date")]
    # The last batch worked only on the series that it changed.
    batches = spark.read.parquet(f"{out}/series")
    last = batches.where(batches.batch_id == batches.agg({"batch_id": "max"}).first()[0])
    assert {r["series_id"] for r in last.collect()} == {"PAYEMS", "FEDFUNDS"}
