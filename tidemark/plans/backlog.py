"""Catching up on missed ingest days, with a fingerprint store that outlives every run.

Everything a later run needs lies below one folder:

- ``ledger/run_date=<day>``: the manifest rows of each finished day, with a checksum of its responses;
- ``fingerprints/run_date=<day>``: the whole fingerprint store as that day left it;
- ``raw``: parsed rows by series, each from its last day with a good response;
- ``rejected/run_date=<day>``: series set aside on that day, with the reason.

Days depend on each other only through the hashes of a series, so all open days are
worked out at once: what a day finds in the store is the last hash that an earlier
day put there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans.ingest import (MANIFEST_COLUMNS, STATUS_OK, ingested_rows, manifest_inputs, rejected_series, revision_detected, with_hashes,
                                   write_raw_by_series)
from tidemark.session import cut_lineage, read_if_stored
from tidemark.sources.payloads import data_responses
from tidemark.sources.presets import catalog_or_default

DAY = "run_date"
KEYS = (DAY, "series_id")
LEDGER = "series_id string, status string, observation_count bigint, current_hash string, prior_hash string, revision_detected boolean, day_checksum bigint, run_date date"
STORE = "series_id string, hash string, stored_at timestamp, run_date date"


def _write_days(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by day; other days stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def first_open_day(days: DataFrame, ledger: DataFrame) -> dt.date | None:
    """The first day that is not finished, or whose responses are no longer those it was finished with.

    Later days build on it, so they are open as well.  None if nothing is to do.
    """
    done = ledger.groupBy(DAY).agg(F.first("day_checksum").alias("done_checksum"))
    return days.join(done, DAY, "left").where("done_checksum IS NULL OR done_checksum <> day_checksum").agg(F.min(DAY)).first()[0]


def day_checksums(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """One checksum a day over the responses of catalog series; their order does not matter.

    It reads no bodies: a landed response keeps its id and never changes.
    """
    header = F.xxhash64("response_id", "series_id", "requested_at", "http_status")
    return responses.join(registry.select("series_id"), "series_id", "left_semi").groupBy(DAY).agg(F.bit_xor(header).alias("day_checksum"))


def with_prior_hashes(runs: DataFrame, store: DataFrame) -> DataFrame:
    """``prior_hash`` of each run: the last hash that an earlier run of the series stored, else that of ``store``."""
    earlier = Window.partitionBy("series_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    kept = F.last(F.nullif(F.col("current_hash"), F.lit("")), ignorenulls=True).over(earlier)
    return (runs.join(store.select("series_id", F.col("hash").alias("_stored")), "series_id", "left")
            .withColumn("prior_hash", F.coalesce(kept, "_stored")).drop("_stored"))


def store_versions(runs: DataFrame, store: DataFrame) -> DataFrame:
    """The whole fingerprint store after each day of ``runs``: replaced hashes, and all others as they were."""
    changes = runs.select("series_id", DAY, F.nullif(F.col("current_hash"), F.lit("")).alias("hash")).where("hash IS NOT NULL")
    changes = changes.withColumn("stored_at", F.col(DAY).cast("timestamp")).unionByName(
        store.select("series_id", F.lit(None).cast("date").alias(DAY), "hash", "stored_at"))
    # A stored hash holds from its day until the series' next one.
    until = F.lead(DAY).over(Window.partitionBy("series_id").orderBy(F.col(DAY).asc_nulls_first()))
    held = changes.withColumn("until", until).withColumnRenamed(DAY, "since")
    days = runs.select(DAY).distinct()
    inside = F.coalesce(F.col("since") <= F.col(DAY), F.lit(True)) & F.coalesce(F.col(DAY) < F.col("until"), F.lit(True))
    return held.join(F.broadcast(days), inside).select("series_id", "hash", "stored_at", DAY)


def ingest_backlog(spark: SparkSession, responses: DataFrame, registry: DataFrame, first_store: DataFrame, root: str) -> DataFrame:
    """Ingest every day of ``responses`` that ``root`` does not hold yet; returns the manifest rows of all days.

    A run takes the responses of one UTC day.  It compares each series with the hash
    that the days before left in the store, which begins as ``first_store``, and then
    replaces the hashes of series that sent something.  An empty ``registry`` stands
    for the default catalog.

    The ledger is written last.  Started again after a stop, or when more responses
    have landed, the job does the unfinished days only.  A response that lands late for
    a finished day opens that day and all later ones again, so the order in which
    responses land makes no difference.
    """
    root = root.rstrip("/")
    registry = cut_lineage(catalog_or_default(registry))
    dated = data_responses(responses, ok_only=False).withColumn(DAY, F.to_date("requested_at"))
    ledger = read_if_stored(spark, f"{root}/ledger", LEDGER)
    checksums = cut_lineage(day_checksums(dated, registry))
    start = first_open_day(checksums, ledger)
    if start is not None:
        store = _store_before(spark, root, first_store, start)
        inputs = cut_lineage(with_hashes(manifest_inputs(dated.where(F.col(DAY) >= F.lit(start)), registry, KEYS)))
        runs = cut_lineage(with_prior_hashes(inputs.drop("observations"), store).select(DAY, *MANIFEST_COLUMNS[:-1], revision_detected()))
        _write_days(rejected_series(runs, KEYS), f"{root}/rejected")
        last = inputs.where(F.col("status") == STATUS_OK).groupBy("series_id").agg(F.max(DAY).alias(DAY))
        write_raw_by_series(ingested_rows(inputs.join(last, list(KEYS), "left_semi"), registry), f"{root}/raw", bounded_series=True)
        _write_days(store_versions(runs, store), f"{root}/fingerprints")
        _write_days(runs.join(checksums, DAY).select(*MANIFEST_COLUMNS, "day_checksum", DAY), f"{root}/ledger")
    return read_if_stored(spark, f"{root}/ledger", LEDGER).select(DAY, *MANIFEST_COLUMNS)


def _store_before(spark: SparkSession, root: str, first_store: DataFrame, day: dt.date) -> DataFrame:
    """The fingerprint store that the run of ``day`` finds."""
    earlier = read_if_stored(spark, f"{root}/fingerprints", STORE).where(F.col(DAY) < F.lit(day))
    newest = earlier.agg(F.max(DAY)).first()[0]
    store = first_store if newest is None else earlier.where(F.col(DAY) == F.lit(newest))
    return cut_lineage(store.select(*schemas.FINGERPRINT_STORE.fieldNames()))


def latest_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint store as the last finished day below ``root`` left it."""
    versions = read_if_stored(spark, f"{root.rstrip('/')}/fingerprints", STORE)
    newest = versions.agg(F.max(DAY)).first()[0]
    return versions.where(F.col(DAY) == F.lit(newest)).drop(DAY)
