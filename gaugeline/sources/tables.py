"""Batch and streaming readers for the plant's Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.columns import floor_divide
from gaugeline.session import get_parallelism
from gaugeline.sources.folders import Location

_BROKER_RECORD_SCHEMA = "record_id bigint, partition_no int, msg_key binary, payload binary, received_at timestamp"

SCHEMAS = {
    "device_readings": (
        "reading_id bigint, event_time timestamp, device_id string, metric_name string, "
        "metric_value double, received_at timestamp"
    ),
    "device_messages": _BROKER_RECORD_SCHEMA,
    "sensor_messages": _BROKER_RECORD_SCHEMA,
    "gateway_messages": _BROKER_RECORD_SCHEMA,
    "dead_letters": "record_id bigint, msg_key binary, payload binary, received_at timestamp",
    "sensor_metrics": (
        "insert_id bigint, event_time timestamp, device_id string, metric_name string, "
        "metric_value double, moving_avg double, moving_stddev double, z_score double, "
        "is_spc_anomaly int"
    ),
    "anomaly_alerts": (
        "alert_id string, event_time timestamp, device_id string, metric_name string, "
        "observed_value double, ucl double, lcl double, anomaly_type string"
    ),
    "reading_labels": "reading_id bigint, fault_kind string",
    "metric_specs": "metric_name string, unit string, lsl double, usl double",
    # ``ts`` is stored without a time zone; declaring it as ``timestamp`` reads it as UTC.
    "events": (
        "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, "
        "props string"
    ),
}

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
# Keep adjacent rows together when repartitioning, since they tend to share aggregation keys.
_CONSECUTIVE_ROWS = 256


def read_table(
    spark: SparkSession, base_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, which may be a single file or a directory.

    Set ``spread`` when per-row processing is expensive. It repartitions a table that is too small
    to give every task an input split, and has no effect on larger tables.
    """
    location = Location(spark, f"{base_dir}/{name}.parquet")
    df = spark.read.schema(SCHEMAS[name]).parquet(location.path)
    if spread and location.size() < get_parallelism(spark) * _MIN_SPLIT_BYTES:
        chunk_id = floor_divide(col("_metadata.row_index"), _CONSECUTIVE_ROWS)
        return df.repartition(get_parallelism(spark), chunk_id)
    return df


def stream_table(
    spark: SparkSession, base_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as an unordered stream, for stateless jobs.

    Each micro-batch reads one file per task, or all available files if ``at_once`` is set.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if not at_once:
        reader = reader.option("maxFilesPerTrigger", get_parallelism(spark))
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{base_dir}/{{{name}.parquet}}")
