"""Latest-vintage selection, point-in-time snapshots and vintage histories.

All of these reduce landed rows with a grouped aggregate keyed on
``(series_id, date)``.  The shuffle spreads a heavily fetched series over many
tasks because the date is part of the key, and comes before the aggregate,
which sorts its rows: a scan task can hold far too many for that.  Whole-series
rejection and catalog attributes are applied afterwards, on the reduced rows.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.parse import registry_attributes, reject_bad_series, type_landed
from tidemark.schemas import RAW_COLUMNS
from tidemark.session import deal_out

# Order of preference between records of one series and date: the latest
# vintage start wins, then the latest fetch, then the larger value (NULL
# loses); the vintage end only makes the choice deterministic.
_LATEST_FIELDS = ("realtime_start", "fetched_at", "value", "realtime_end")


def latest_record(condition: Column | None = None) -> Column:
    """Aggregate: the preferred record of a group as a struct (optionally among rows meeting ``condition``)."""
    rec = F.struct(*[F.col(c) for c in _LATEST_FIELDS])
    if condition is not None:
        rec = F.when(condition, rec)
    return F.max(rec)


def earliest_record() -> Column:
    """Aggregate: the first published record (earliest vintage, earliest fetch, smaller value, NULL last)."""
    return F.min(F.struct(
        F.col("realtime_start"), F.col("fetched_at"),
        F.col("value").isNull().alias("value_missing"), F.col("value")))


# The text is kept of malformed dates only: it spreads the rows of a series full of them.
_DATE_KEYS = ("series_id", "date_text", "date")
# Landed rows that one task reduces; they are sorted once, and narrower than the rows of later steps.
LANDED_PER_TASK = 1_000_000


def by_date(landed: DataFrame, rows: int) -> DataFrame:
    """Typed landed rows, dealt out so that each series date is in one task."""
    typed = type_landed(landed).withColumn("date_text", F.when(F.col("bad_date"), F.col("date_text")))
    return deal_out(typed, rows, *_DATE_KEYS, rows_per_task=LANDED_PER_TASK)


def _bad_row() -> Column:
    return F.col("bad_date") | F.col("bad_start")


def _attach_and_reject(reduced: DataFrame, registry: DataFrame, rows: int) -> DataFrame:
    """Rows of accepted series with catalog attributes, each series in one task; ``rows`` is at least their number."""
    return reject_bad_series(deal_out(reduced, rows, "series_id").join(registry_attributes(registry), "series_id", "inner"), "bad")


def _expand_latest(df: DataFrame, col: str = "latest") -> DataFrame:
    return df.select(
        "series_id", "date",
        F.col(f"{col}.value").alias("value"),
        F.col(f"{col}.realtime_start").alias("realtime_start"),
        F.col(f"{col}.realtime_end").alias("realtime_end"),
        "category", "frequency",
        F.col(f"{col}.fetched_at").alias("fetched_at"),
    )


def reduce_landed(landed: DataFrame, rows: int | None = None) -> DataFrame:
    """Landed records reduced to one row per series and date.

    Columns: ``series_id``, ``date_text`` (of a malformed date), ``date``, ``latest``
    (preferred record), ``rows`` (landed rows), ``bad_dates`` and ``bad_starts`` (rows
    with a malformed date or vintage start).  Every per-series check and the latest-vintage table can
    be read from this much smaller table instead of the landed rows.
    """
    return by_date(landed, landed.count() if rows is None else rows).groupBy(*_DATE_KEYS).agg(
        latest_record().alias("latest"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bad_date")).alias("bad_dates"),
        F.count_if(F.col("bad_start")).alias("bad_starts"),
    )


def latest_from_reduced(reduced: DataFrame, registry: DataFrame, rows: int | None = None) -> DataFrame:
    """Latest-vintage rows of accepted catalog series from :func:`reduce_landed` output.

    ``rows`` spares the count where ``reduced`` is not stored.
    """
    flagged = reduced.select("series_id", "date", "latest", ((F.col("bad_dates") > 0) | (F.col("bad_starts") > 0)).alias("bad"))
    return _expand_latest(_attach_and_reject(flagged, registry, reduced.count() if rows is None else rows)).select(*RAW_COLUMNS)


def faults_from_reduced(reduced: DataFrame) -> DataFrame:
    """Per-series row counts and malformed-date counts (as ``series_faults``) from reduced rows."""
    return reduced.groupBy("series_id").agg(
        F.sum("rows").alias("rows"), F.sum("bad_dates").alias("bad_dates"), F.sum("bad_starts").alias("bad_starts"))


def dedup_latest(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per accepted series and date: its latest published vintage.

    The latest vintage wins even when its value is NULL; exact repeats count once.
    """
    rows = landed.count()
    return latest_from_reduced(reduce_landed(landed, rows), registry, rows)


def asof_snapshot(landed: DataFrame, registry: DataFrame, as_of_date: dt.date | str) -> DataFrame:
    """Each accepted series as published on ``as_of_date``: latest vintage starting on or before it."""
    cutoff = F.lit(as_of_date).cast("date")
    rows = landed.count()
    reduced = by_date(landed, rows).groupBy(*_DATE_KEYS).agg(
        latest_record(F.col("realtime_start") <= cutoff).alias("latest"),
        F.max(_bad_row()).alias("bad"))
    kept = _attach_and_reject(reduced.drop("date_text"), registry, rows).where(F.col("latest").isNotNull())
    return _expand_latest(kept).select(*RAW_COLUMNS)


def vintage_history(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per accepted series and date: vintage count, first and latest value and their difference."""
    rows = landed.count()
    reduced = by_date(landed, rows).groupBy(*_DATE_KEYS).agg(
        F.count_distinct("realtime_start").alias("vintages"),
        earliest_record().alias("first"),
        latest_record().alias("latest"),
        F.min("realtime_start").alias("first_published"),
        F.max("realtime_start").alias("last_published"),
        F.max(_bad_row()).alias("bad"),
    )
    kept = _attach_and_reject(reduced.drop("date_text"), registry, rows)
    return kept.select(
        "series_id", "date", "vintages",
        F.col("first.value").alias("first_value"),
        F.col("latest.value").alias("latest_value"),
        (F.col("latest.value") - F.col("first.value")).alias("total_revision"),
        "first_published", "last_published",
    )


def snapshot_pairs(landed: DataFrame, registry: DataFrame, cutoff) -> DataFrame:
    """Current and prior latest value of every accepted series and date in one pass.

    The prior snapshot keeps only records fetched before ``cutoff``; both are
    taken in the same aggregate, so no join between the snapshots is needed.
    ``value_prior`` is NULL and ``in_prior`` false where the prior lacks the date.
    """
    cut = F.lit(cutoff).cast("timestamp")
    rows = landed.count()
    reduced = by_date(landed, rows).groupBy(*_DATE_KEYS).agg(
        latest_record().alias("current"),
        latest_record(F.col("fetched_at") < cut).alias("prior"),
        F.max(_bad_row()).alias("bad"),
    )
    kept = _attach_and_reject(reduced.drop("date_text"), registry, rows)
    return kept.select(
        "series_id", "date",
        F.col("prior.value").alias("value_prior"),
        F.col("current.value").alias("value_current"),
        F.col("prior").isNotNull().alias("in_prior"),
    )
