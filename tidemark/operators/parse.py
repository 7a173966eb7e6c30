"""Typing, validation and quarantine of landed observation records.

A series is accepted only when every one of its rows carries a valid
``date`` and ``realtime_start``; one malformed date sets the whole series
aside while the other series go on.  Bad values and bad vintage ends only
become NULL.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import is_iso_date_sql, parse_iso_date_sql, parse_value_sql, parse_vintage_end_sql
from tidemark.schemas import RAW_COLUMNS
from tidemark.session import cut_lineage

REQUIRED_COLUMNS = ("date", "value", "realtime_start", "realtime_end")

REASON_NOT_IN_REGISTRY = "not_in_registry"
REASON_BAD_DATE = "bad_date"
REASON_BAD_REALTIME_START = "bad_realtime_start"


def type_landed(landed: DataFrame) -> DataFrame:
    """Typed columns plus ``bad_date`` / ``bad_start`` flags for each landed row.

    Each text field is parsed once; the flags are derived from the parsed
    columns in a second projection instead of parsing again.  ``date_text``
    keeps the date as landed: a valid date has exactly one text form, so
    grouping on the text as well as the parsed date changes no group but lets
    a reduction reuse a partitioning made on the landed columns.
    """
    typed = landed.selectExpr(
        "series_id",
        "date AS date_text",
        f"{parse_iso_date_sql('date')} AS date",
        f"{parse_value_sql('value')} AS value",
        f"{parse_iso_date_sql('realtime_start')} AS realtime_start",
        f"{parse_vintage_end_sql('realtime_end')} AS realtime_end",
        "fetched_at",
    )
    return typed.selectExpr("*", "date IS NULL AS bad_date", "realtime_start IS NULL AS bad_start")


def registry_attributes(registry: DataFrame) -> DataFrame:
    return registry.select("series_id", "category", "frequency")


def series_faults(landed: DataFrame) -> DataFrame:
    """Per landed series: row count and counts of malformed dates and vintage starts.

    A grouped aggregate with map-side partial aggregation, so a series holding a
    large share of all rows does not overload one task.
    """
    return landed.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"count_if(NOT {is_iso_date_sql('date')})").alias("bad_dates"),
        F.expr(f"count_if(NOT {is_iso_date_sql('realtime_start')})").alias("bad_starts"),
    )


def accepted_date_range(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """First and last date and catalog frequency of every accepted series.

    Reads only the series id and the two date columns; equal to the bounds of
    the latest-vintage rows, since every record's date is one of those rows' dates.
    """
    typed = landed.selectExpr("series_id", f"{parse_iso_date_sql('date')} AS date",
                              f"{is_iso_date_sql('realtime_start')} AS start_ok")
    ranges = typed.groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(F.col("date").isNull() | ~F.col("start_ok")).alias("_bad"))
    return (ranges.where(F.col("_bad") == 0).drop("_bad")
            .join(registry_attributes(registry), "series_id", "inner"))


def accepted_series(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Catalog attributes of every landed, listed series without malformed dates."""
    faults = series_faults(landed).where((F.col("bad_dates") == 0) & (F.col("bad_starts") == 0))
    return registry_attributes(registry).join(faults.select("series_id"), "series_id", "inner")


def parse_observations(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Typed raw rows of accepted series with catalog category and frequency.

    One output row per input row of every accepted series (repeats kept).  The
    accepted-series table has one row per series; it is stored once in the
    checkpoint folder, so Spark knows its size when it chooses the join and
    broadcasts it only when it is small.
    """
    accepted = cut_lineage(accepted_series(landed, registry))
    typed = type_landed(landed).drop("bad_date", "bad_start", "date_text")
    return typed.join(accepted, "series_id", "inner").select(*RAW_COLUMNS)


def standardize_types(landed: DataFrame) -> DataFrame:
    """Typed rows of every series whose dates and vintage starts all parse; no catalog join."""
    good = cut_lineage(
        series_faults(landed)
        .where((F.col("bad_dates") == 0) & (F.col("bad_starts") == 0))
        .select("series_id"))
    typed = type_landed(landed).drop("bad_date", "bad_start", "date_text")
    return typed.join(good, "series_id", "left_semi").select(
        "series_id", "date", "value", "realtime_start", "realtime_end", "fetched_at")


def validate_observations(landed: DataFrame) -> DataFrame:
    """Per landed series: malformed date counts, missing required columns, pass or fail."""
    missing = sorted(c for c in REQUIRED_COLUMNS if c not in landed.columns)
    if missing:
        # Without the columns nothing can be parsed: every series fails on schema.
        return (landed.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
                .select("series_id",
                        F.lit(None).cast("bigint").alias("null_dates"),
                        F.lit(None).cast("bigint").alias("bad_vintage_starts"),
                        F.array(*[F.lit(c) for c in missing]).alias("missing_columns"),
                        F.lit(False).alias("passed")))
    faults = series_faults(landed)
    return faults.select(
        "series_id",
        F.col("bad_dates").alias("null_dates"),
        F.col("bad_starts").alias("bad_vintage_starts"),
        F.array().cast("array<string>").alias("missing_columns"),
        ((F.col("bad_dates") == 0) & (F.col("bad_starts") == 0)).alias("passed"),
    )


def quarantine_series(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Landed series that are set aside, with the first matching reason and their row count."""
    return quarantine_from_faults(series_faults(landed), registry)


def quarantine_from_faults(faults: DataFrame, registry: DataFrame) -> DataFrame:
    """:func:`quarantine_series` from an already computed :func:`series_faults` table."""
    listed = registry.select("series_id", F.lit(True).alias("listed"))
    faults = faults.join(listed, "series_id", "left")
    reason = (F.when(F.col("listed").isNull(), F.lit(REASON_NOT_IN_REGISTRY))
              .when(F.col("bad_dates") > 0, F.lit(REASON_BAD_DATE))
              .when(F.col("bad_starts") > 0, F.lit(REASON_BAD_REALTIME_START)))
    return (faults.select("series_id", reason.alias("reason"), "rows")
            .where(F.col("reason").isNotNull()))


def select_series(parsed: DataFrame, registry: DataFrame, series_ids=None,
                  observation_start: dt.date | str = dt.date(2000, 1, 1)) -> DataFrame:
    """Rows of the requested series from ``observation_start`` on.

    An empty or missing list means every catalog series.  Ids match exactly.
    """
    if series_ids:
        wanted = parsed.sparkSession.createDataFrame([(s,) for s in series_ids], "series_id string")
        kept = parsed.join(F.broadcast(wanted.distinct()), "series_id", "left_semi")
    else:
        kept = parsed.join(registry.select("series_id"), "series_id", "left_semi")
    return kept.where(F.col("date") >= F.lit(observation_start).cast("date")).select(*RAW_COLUMNS)


def reject_bad_series(rows: DataFrame, flag: str = "bad") -> DataFrame:
    """Drop every row of a series in which any row carries ``flag``.

    A window over the series; use it on reduced data (one row per series and
    date), whose groups are bounded by the calendar.
    """
    w = Window.partitionBy("series_id")
    return (rows.withColumn("_series_bad", F.max(F.col(flag)).over(w))
            .where(~F.col("_series_bad")).drop(flag, "_series_bad"))
