import datetime as dt

from tests.helpers import landed, monthly, registry
from tidemark import schemas
from tidemark.plans.clean import clean_all_series, union_series
from tidemark.sources.presets import DEFAULT_SERIES, default_registry
from tidemark.sources.tables import read_cleaned, read_raw_layer


def test_default_registry(spark):
    rows = default_registry(spark).collect()
    ids = [r["series_id"] for r in rows]
    assert len(ids) == 15 and len(set(ids)) == 15
    assert {"UNRATE", "CPIAUCSL", "FEDFUNDS", "T10Y2Y"} <= set(ids)
    assert all(r["units"] == "lin" and r["frequency"] in ("d", "m", "q") for r in rows)
    assert {row[3] for row in DEFAULT_SERIES} == {"labor", "inflation", "gdp", "monetary", "yield", "regional"}


def test_raw_layer_keeps_string_ids(spark, tmp_path):
    rows = [("001", dt.date(2024, 1, 1), 1.0, dt.date(2024, 1, 1), None, "labor", "m", dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, schemas.RAW)
    df.write.partitionBy("series_id").parquet(str(tmp_path / "raw"))
    back = read_raw_layer(spark, str(tmp_path / "raw"))
    assert back.columns == schemas.RAW_COLUMNS and back.first()["series_id"] == "001"


def test_cleaned_round_trip_and_union(spark, tmp_path):
    reg = registry(spark, [("A", "m", "labor"), ("B", "m", "labor")])
    a = clean_all_series(landed(spark, monthly("A", [1, 2, 3])), reg)
    b = clean_all_series(landed(spark, monthly("B", [4, 5])), reg)
    both = union_series([a, b])
    both.write.parquet(str(tmp_path / "cleaned"))
    back = read_cleaned(spark, str(tmp_path / "cleaned"))
    assert sorted(back.collect()) == sorted(both.collect()) and back.count() == 5
    partial = union_series([a.select("series_id", "date"), b])
    assert partial.where("series_id = 'A'").first()["value"] is None
