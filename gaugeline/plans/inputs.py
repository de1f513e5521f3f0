"""Input readers and helpers shared by the queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeline.functions.columns import is_finite
from gaugeline.functions.payloads import ANOMALY_FORMAT, NAME_FIELDS
from gaugeline.functions.times import DAY
from gaugeline.operators.baselines import is_scorable
from gaugeline.operators.decoding import decode
from gaugeline.operators.relational import get_latest_per_key
from gaugeline.session import new_scratch_path
from gaugeline.settings import DEVICE_CHART
from gaugeline.sources.metrics_store import STORE_KEY, MetricsStore
from gaugeline.sources.tables import read_table

# Default cutoffs for before/after splits of the live feeds and the stored history.
FEED_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
HISTORY_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)
# History is bulk loaded, so it uses longer time slices than a store written by a stream.
HISTORY_SLICE = 7 * DAY
# The two metrics that multivariate detectors monitor jointly.
MULTIVARIATE_METRICS = ("temperature", "voltage")


def is_usable() -> Column:
    """Return a predicate for readings with an event time, device, metric and finite value."""
    return is_scorable(DEVICE_CHART)


def read_usable_readings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the readings that can be charted, including late arrivals and duplicates."""
    return read_table(spark, data_dir, "device_readings", spread).filter(is_usable())


def read_raw_records(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of broker records, distributed across all tasks because decoding is expensive."""
    return read_table(spark, data_dir, table_name, spread=True)


def read_store_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full insert history of the metrics store."""
    inserts = read_table(spark, data_dir, "sensor_metrics")
    return inserts.withColumn("is_spc_anomaly", col("is_spc_anomaly").cast("bigint"))


def open_history_store(
    spark: SparkSession, path: str | None = None, **column_options: tuple
) -> MetricsStore:
    """Open a metrics store configured for months of history, by default in a new scratch directory."""
    path = path or new_scratch_path(spark, "metrics-store")
    return MetricsStore(spark, path, slice_length=HISTORY_SLICE, **column_options)


def read_current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest inserted version of each key in the metrics store."""
    return get_latest_per_key(
        read_store_inserts(spark, data_dir), STORE_KEY, ("insert_id",)
    )


def read_finite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current metrics store rows that have a finite value."""
    return read_current_metrics(spark, data_dir).filter(is_finite("metric_value"))


def read_known_device_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alerts that have a non-empty device ID."""
    return read_table(spark, data_dir, "anomaly_alerts").filter(col("device_id") != "")


def decode_archived_anomalies(entries: DataFrame, *columns: str) -> DataFrame:
    """Decode the statistics and flags in the payloads of archive entries.

    Each field adds decoding cost even if unused, so pass ``columns`` to decode only those needed.
    """
    fields = (field for field in ANOMALY_FORMAT if field not in NAME_FIELDS)
    return decode(
        entries, [field for field in fields if not columns or field.column in columns]
    )


def union_with_dead_letters(
    scored_df: DataFrame, dead_letter_df: DataFrame
) -> DataFrame:
    """Union a sensor job's scored and dead-letter outputs, labelled by a ``route`` column."""
    combined_df = scored_df.withColumn("route", lit("output")).unionByName(
        dead_letter_df.withColumn("route", lit("dead_letter")), allowMissingColumns=True
    )
    leading_cols = ("record_id", "win_start", "route")
    return combined_df.select(
        *leading_cols, *(name for name in scored_df.columns if name not in leading_cols)
    )
