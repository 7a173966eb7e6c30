"""Cleaning of every landed series at once, and its quality counts.

Plan shape: one aggregate keyed on ``(series_id, date)`` keeps the latest
vintage; after the catalog join one shuffle on ``series_id`` feeds every
per-series window (rejection, outlier statistics, gap generation, lags and
rolling means).  Groups after the first aggregate are bounded by the
calendar length of a series, however often it was fetched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import add_growth, fill_gaps, flag_anomalies
from tidemark.operators.parse import quarantine_from_faults
from tidemark.session import cut_lineage
from tidemark.operators.vintages import dedup_latest, faults_from_reduced, latest_from_reduced, reduce_landed
from tidemark.schemas import CLEANED_COLUMNS


def clean_series(latest: DataFrame) -> DataFrame:
    """Clean rows that are already one per series and date (raw-layer columns)."""
    flagged = flag_anomalies(latest)
    filled = fill_gaps(flagged)
    return add_growth(filled).select(*CLEANED_COLUMNS)


def union_series(frames) -> DataFrame:
    """Stack per-series or per-source results, matching columns by name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def clean_all_series(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse, keep the latest vintage, flag outliers, add gap rows, growth and rolling columns."""
    return clean_series(dedup_latest(landed, registry))


def clean_with_faults(landed: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows and per-series fault counts from one scan of the landed rows."""
    reduced = cut_lineage(reduce_landed(landed))
    return clean_series(latest_from_reduced(reduced, registry)), faults_from_reduced(reduced)


def cleaning_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("series_id").agg(
        F.count_if(~F.col("is_gap")).alias("kept_rows"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("is_gap")).alias("gaps"),
        F.count_if(~F.col("is_gap") & F.col("value").isNull()).alias("null_values"),
        F.count(F.lit(1)).alias("clean_rows"),
    )


def quality_report(landed: DataFrame, registry: DataFrame, cleaned: DataFrame | None = None,
                   faults: DataFrame | None = None) -> DataFrame:
    """Per accepted series: parsed rows, duplicates dropped, anomalies, gaps, NULL values, clean rows."""
    if cleaned is None or faults is None:
        cleaned, faults = clean_with_faults(landed, registry)
    counts = cleaning_counts(cleaned)
    parsed = faults.select("series_id", F.col("rows").alias("input_rows"))
    return counts.join(parsed, "series_id", "inner").select(
        "series_id", "input_rows",
        (F.col("input_rows") - F.col("kept_rows")).alias("duplicates_dropped"),
        "anomalies", "gaps", "null_values", "clean_rows",
    )


def write_cleaned(spark, landed: DataFrame, registry: DataFrame, output_path: str) -> dict:
    """Clean everything and store the result, the rejected series and the quality counts.

    The cleaned dataset under ``output_path/cleaned`` is overwritten whole; when
    no series survives nothing is written.  Returns the paths written.
    """
    out = output_path.rstrip("/")
    written = {}
    # The landed rows are read and reduced once; the reduced table (one row per
    # series and date) is stored in the checkpoint folder and feeds the
    # rejects, the survivor check, the cleaning and the quality counts.
    reduced = cut_lineage(reduce_landed(landed))
    faults = cut_lineage(faults_from_reduced(reduced))
    quarantine_from_faults(faults, registry).write.mode("overwrite").parquet(f"{out}/rejected")
    written["rejected"] = f"{out}/rejected"
    good = faults.where((F.col("bad_dates") == 0) & (F.col("bad_starts") == 0)).select("series_id")
    if registry.select("series_id").join(good, "series_id", "left_semi").limit(1).count() == 0:
        return written
    cleaned_path = f"{out}/cleaned"
    (clean_series(latest_from_reduced(reduced, registry))
     .sortWithinPartitions("series_id", "date")
     .write.mode("overwrite").parquet(cleaned_path))
    written["cleaned"] = cleaned_path
    stored = spark.read.parquet(cleaned_path)
    quality_report(landed, registry, stored, faults).write.mode("overwrite").parquet(f"{out}/quality")
    written["quality"] = f"{out}/quality"
    return written
