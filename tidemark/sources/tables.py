"""Readers for the landed input tables, each with an explicit schema.

Every reader takes the folder that holds ``<name>.parquet``; nothing here
names a particular location.  Explicit schemas keep types stable (a series
id such as ``001`` stays a string) and let Spark prune columns and push
filters into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas

# Columns whose hash spreads a coarse scan; observations are spread on the
# key their first reduction groups by, so that reduction needs no second shuffle.
_SPREAD_KEYS = {
    "observations": ("series_id", "date"),
    "api_responses": ("response_id",),
}

_SCHEMAS = {
    "observations": schemas.LANDED_OBSERVATIONS,
    "series_registry": schemas.SERIES_REGISTRY,
    "api_responses": schemas.API_RESPONSES,
    "fingerprints": schemas.FINGERPRINT_STORE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one landed table by name with its declared schema.

    A fact-table scan coarser than the cluster (a file with a single large
    row group gives one task) is hash-spread over the default parallelism, so
    the per-row parsing that follows uses every core.  Scans that already
    have enough splits, as on large inputs, and the small catalog and store
    tables are left as they are.
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if spread and name in _SPREAD_KEYS:
        return spread_coarse_scan(df, _SPREAD_KEYS[name])
    return df


def spread_coarse_scan(df: DataFrame, keys=()) -> DataFrame:
    """Hash-spread ``df`` over the default parallelism when its scan has too few splits."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)


def read_observations(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_table(spark, data_dir, "observations", spread)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_registry")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def read_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fingerprints")


def read_raw_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw layer written partitioned by series, with the raw schema and column order.

    The explicit schema keeps ids such as ``001`` as strings; the partition
    column comes back last from the folder names, so columns are reselected.
    """
    from tidemark.schemas import RAW, RAW_COLUMNS
    return spark.read.schema(RAW).parquet(path).select(*RAW_COLUMNS)


def read_cleaned(spark: SparkSession, path_or_table: str) -> DataFrame:
    """Read the cleaned dataset from a Parquet folder, or from a catalog table when given a table name."""
    from tidemark.schemas import CLEANED, CLEANED_COLUMNS
    if "/" in path_or_table:
        return spark.read.schema(CLEANED).parquet(path_or_table).select(*CLEANED_COLUMNS)
    return spark.table(path_or_table).select(*CLEANED_COLUMNS)
