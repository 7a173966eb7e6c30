"""Session helpers: building a session for command-line runs and locating the checkpoint folder."""

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Rows that one task sorts at most, give or take the luck of the hash.
ROWS_PER_TASK = 200_000


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the pipeline relies on: UTC, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming progress, versioned stores and lineage cuts all live below it, so
    on a cluster it must be a folder every executor can reach.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that keep state")
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a Parquet table in the shared checkpoint folder and return the stored copy.

    Later stages read the stored table instead of recomputing the plan, and a
    lost executor no longer sends the work back to the original inputs.  A
    written table is used rather than ``DataFrame.checkpoint`` because the
    columnar files are smaller and faster to write and read than serialized rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tidemark-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def deal_out(df: DataFrame, rows: int, *keys: str, rows_per_task: int | None = None) -> DataFrame:
    """Shuffle ``df``, which has about ``rows`` rows, by ``keys`` into as many tasks as these need.

    Adaptive execution sizes tasks by their compressed bytes, and well compressed rows
    can be many.  Here the number of tasks follows the rows, so the memory of one does not grow.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // (rows_per_task or ROWS_PER_TASK)))
    return df.repartition(tasks, *keys)


def state_folder(spark: SparkSession, kind: str, *names: str) -> str:
    """The folder below the shared checkpoint folder where a job finds what its earlier runs over ``names`` left."""
    return f"{checkpoint_dir(spark)}/tidemark-state/{kind}-{hashlib.sha256('|'.join(names).encode()).hexdigest()[:16]}"


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
