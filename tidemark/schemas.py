"""Explicit schemas used at every boundary of the pipeline."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landed observation records, every field as text except the fetch time.
LANDED_OBSERVATIONS = StructType(
    [
        StructField("series_id", StringType()),
        StructField("date", StringType()),
        StructField("value", StringType()),
        StructField("realtime_start", StringType()),
        StructField("realtime_end", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

SERIES_REGISTRY = StructType(
    [
        StructField("series_id", StringType()),
        StructField("description", StringType()),
        StructField("frequency", StringType()),
        StructField("category", StringType()),
        StructField("units", StringType()),
    ]
)

API_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("series_id", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

FINGERPRINT_STORE = StructType(
    [
        StructField("series_id", StringType()),
        StructField("hash", StringType()),
        StructField("stored_at", TimestampType()),
    ]
)

# Typed observations with catalog attributes: the raw layer.
RAW = StructType(
    [
        StructField("series_id", StringType()),
        StructField("date", DateType()),
        StructField("value", DoubleType()),
        StructField("realtime_start", DateType()),
        StructField("realtime_end", DateType()),
        StructField("category", StringType()),
        StructField("frequency", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

CLEANED_COLUMNS = RAW_COLUMNS + [
    "is_anomaly",
    "anomaly_zscore",
    "is_gap",
    "value_mom_change",
    "value_yoy_change",
    "value_rolling_12m",
]

CLEANED = StructType(
    RAW.fields
    + [
        StructField("is_anomaly", BooleanType()),
        StructField("anomaly_zscore", DoubleType()),
        StructField("is_gap", BooleanType()),
        StructField("value_mom_change", DoubleType()),
        StructField("value_yoy_change", DoubleType()),
        StructField("value_rolling_12m", DoubleType()),
    ]
)

STAGED_COLUMNS = [
    "series_id",
    "observation_date",
    "value",
    "is_anomaly",
    "is_gap",
    "anomaly_zscore",
    "value_mom_pct_change",
    "value_yoy_pct_change",
    "value_rolling_12m_avg",
    "category",
    "frequency",
    "realtime_start",
    "realtime_end",
    "fetched_at",
    "loaded_at",
]

# One element of the observations array of a data response.
PAYLOAD_OBSERVATION = StructType(
    [
        StructField("realtime_start", StringType()),
        StructField("realtime_end", StringType()),
        StructField("date", StringType()),
        StructField("value", StringType()),
    ]
)
OBSERVATIONS_PAYLOAD = StructType(
    [StructField("observations", ArrayType(PAYLOAD_OBSERVATION))]
)

METADATA_PAYLOAD = StructType(
    [StructField("seriess", ArrayType(MapType(StringType(), StringType())))]
)

REVISION_DETAIL = StructType(
    [
        StructField("date", DateType()),
        StructField("value_prior", DoubleType()),
        StructField("value_current", DoubleType()),
        StructField("absolute_change", DoubleType()),
    ]
)

RECESSION_PERIODS = StructType(
    [
        StructField("recession_start", DateType()),
        StructField("recession_end", DateType()),
        StructField("recession_name", StringType()),
    ]
)
