"""The full refresh: ingest, clean, load, stage, indicators and dashboard as one run.

Every layer is written to its own folder below ``out_root`` before the next
layer reads it back, with overwrite semantics, so a run stopped at any step
can simply be started again with the same arguments: finished layers are
rewritten with identical content and nothing is appended twice.  The
fingerprint store is updated only after the raw data was written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dashboard, indicators
from tidemark.plans.clean import write_cleaned
from tidemark.plans.ingest import run_ingest
from tidemark.schemas import CLEANED
from tidemark.sources import warehouse


def _version_name(as_of: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in str(as_of))


def full_refresh(spark: SparkSession, responses: DataFrame, registry: DataFrame, store: DataFrame,
                 landed: DataFrame, out_root: str, as_of=None, series_ids=None,
                 warehouse_url: str | None = None, warehouse_table: str = "cleaned_observations",
                 staging_view: str = "staged_observations") -> DataFrame:
    """Run every layer in order with one ``as_of``; returns the stored dashboard rows.

    ``series_ids`` limits the catalog to the listed series (all when empty).
    Without ``warehouse_url`` the warehouse layer is the Parquet folder
    ``out_root/warehouse``.
    """
    root = out_root.rstrip("/")
    if series_ids:
        wanted = spark.createDataFrame([(s,) for s in series_ids], "series_id string")
        registry = registry.join(F.broadcast(wanted.distinct()), "series_id", "left_semi")
    if as_of is None:
        as_of = indicators.default_as_of(landed.select("fetched_at"))
    run_ingest(spark, responses, registry, store, run_root=f"{root}/ingest", raw_root=f"{root}/raw",
               store_root=f"{root}/fingerprints", version=_version_name(as_of), stored_at=as_of)
    written = write_cleaned(spark, landed, registry, f"{root}/clean")
    cleaned = (spark.read.parquet(written["cleaned"]) if "cleaned" in written
               else spark.createDataFrame([], CLEANED))
    if warehouse_url:
        warehouse.replace_table(cleaned, warehouse_url, warehouse_table)
    else:
        cleaned.write.mode("overwrite").parquet(f"{root}/warehouse")
    indicators.stage_cleaned(cleaned, as_of).write.mode("overwrite").parquet(f"{root}/staged")
    staged = spark.read.parquet(f"{root}/staged")
    warehouse.publish_view(staged, staging_view)
    indicators.macro_indicators(staged, as_of).write.mode("overwrite").parquet(f"{root}/indicators")
    panel = spark.read.parquet(f"{root}/indicators")
    dashboard.economic_dashboard(panel).write.mode("overwrite").parquet(f"{root}/dashboard")
    return spark.read.parquet(f"{root}/dashboard")
