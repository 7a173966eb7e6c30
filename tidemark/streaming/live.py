"""Results that follow the landed records while a stream runs.

Cleaning a series needs all of its values, but no other series.  So each batch cleans
only the series that it brought news of, and puts their rows in place of the old ones.
A result is written to a folder of its own and then announced, so readers see either
the old or the new one, also when a batch is done again after a stop.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import dashboard, indicators
from tidemark.plans.clean import clean_series
from tidemark.session import cut_lineage, read_if_stored
from tidemark.sources.presets import INDICATOR_CATEGORIES
from tidemark.streaming.latest_values import KEYS, STATE_SCHEMA, latest_table, quarantine_from_state, state_updates
from tidemark.streaming.state import BATCH_COLUMN, ChangeLog, landed_stream, run_stream

SERIES_SCHEMA = ("series_id string, reason string, "
                 "rows array<struct<observation_date:date,value:double,value_yoy_pct_change:double,category:string>>")


class CleanedSeries:
    """Staged rows of good quality of every series of ``registry``, kept below ``root`` batch by batch."""

    def __init__(self, root: str, registry: DataFrame):
        self.registry = registry
        self.values = ChangeLog(f"{root}/changes", KEYS)
        self.series = ChangeLog(f"{root}/series", ["series_id"])

    def update(self, changes: DataFrame, batch_id: int) -> bool:
        """Take in the changed series dates of a batch; whether there were any."""
        spark = changes.sparkSession
        self.values.write(changes, batch_id)
        written = read_if_stored(spark, self.values.root, f"{STATE_SCHEMA}, {BATCH_COLUMN} bigint")
        touched = cut_lineage(written.where(F.col(BATCH_COLUMN) == batch_id).select("series_id").distinct())
        if touched.isEmpty():
            return False
        current = cut_lineage(self.values.current(spark, STATE_SCHEMA).join(touched, "series_id", "left_semi"))
        staged = indicators.quality_filter(indicators.stage_cleaned(clean_series(latest_table(current, self.registry))))
        # One series has at most one row a day.
        rows = staged.groupBy("series_id").agg(
            F.collect_list(F.struct("observation_date", "value", "value_yoy_pct_change", "category")).alias("rows"))
        reasons = quarantine_from_state(current, self.registry)
        self.series.write(touched.join(reasons, "series_id", "left").join(rows, "series_id", "left"), batch_id)
        return True

    def rows(self, spark: SparkSession) -> DataFrame:
        """The staged rows as of the last batch."""
        return self.series.current(spark, SERIES_SCHEMA).select(
            "series_id", F.inline("rows"), F.lit(False).alias("is_gap"), F.lit(False).alias("is_anomaly"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Series that are set aside, with the reason."""
        return self.series.current(spark, SERIES_SCHEMA).where("reason IS NOT NULL").select("series_id", "reason")


def publish(result: DataFrame, root: str, batch_id: int) -> None:
    """Write ``result`` to a new folder and announce it when it is complete."""
    path = f"{root}/results/{batch_id}-{uuid.uuid4().hex}"
    result.write.parquet(path)
    notice = result.sparkSession.createDataFrame([(batch_id, path)], "batch bigint, path string")
    notice.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/published")


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The result announced last below ``root``; None before the first one."""
    notices = read_if_stored(spark, f"{root.rstrip('/')}/published", "batch bigint, path string, at timestamp")
    path = notices.agg(F.max_by("path", F.struct("batch", "at"))).first()[0]
    return path and spark.read.parquet(path)


def follow(spark: SparkSession, source_dir: str, registry: DataFrame, out_root: str, build, max_files_per_trigger: int | None = None,
           available_now: bool = True, processing_time: str | None = None):
    """Keep ``build(staged rows)`` current while records of the series in ``registry`` land in ``source_dir``.

    By default what has landed is taken in, and the result is returned.  Otherwise the
    running query is returned, and :func:`read_published` gives its newest result.
    Started again with the same ``out_root``, the job goes on where it stopped.
    """
    root = out_root.rstrip("/")
    registry = cut_lineage(registry)
    state = CleanedSeries(root, registry)
    stream = landed_stream(spark, source_dir, "observations", schemas.LANDED_OBSERVATIONS, max_files_per_trigger)

    def on_batch(changes: DataFrame, batch_id: int) -> None:
        if state.update(changes, batch_id):
            publish(build(state.rows(changes.sparkSession)), root, batch_id)

    updates = state_updates(stream.join(registry.select("series_id"), "series_id", "left_semi"))
    query = run_stream(updates, f"{root}/checkpoint", on_batch, available_now, processing_time)
    if not available_now:
        return query
    result = read_published(spark, root)
    return build(state.rows(spark)) if result is None else result


def live_dashboard(spark: SparkSession, source_dir: str, registry: DataFrame, out_root: str, **options):
    """The monthly economic dashboard, kept current while fetches land; see :func:`follow` for the options.

    A series in which a malformed date turns up leaves the dashboard again.
    """
    board = lambda rows: dashboard.economic_dashboard(indicators.macro_indicators(rows))
    return follow(spark, source_dir, registry.where(F.col("category").isin(*INDICATOR_CATEGORIES)), out_root, board, **options)


def stream_monthly_yield(spark: SparkSession, source_dir: str, registry: DataFrame, out_root: str, **options):
    """Monthly means of the yield series, kept current while late vintages land; see :func:`follow` for the options."""
    return follow(spark, source_dir, registry.where("category = 'yield'"), out_root, indicators.yield_monthly, **options)
