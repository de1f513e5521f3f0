"""Metrics store maintenance jobs and dashboard queries."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from gaugeline.batch import retention
from gaugeline.batch.maintenance import upsert_readings
from gaugeline.functions.columns import finite_or_null, flag
from gaugeline.functions.detectors import control_limits
from gaugeline.functions.payloads import ANOMALY_FORMAT
from gaugeline.functions.times import MILLISECOND, floor_time
from gaugeline.operators import history
from gaugeline.operators.decoding import build_message_columns
from gaugeline.operators.ordered import compute_ntile_bounds
from gaugeline.operators.relational import get_latest_per_key
from gaugeline.plans.inputs import (
    read_current_metrics,
    read_finite_history,
    open_history_store,
    read_store_inserts,
    read_usable_readings,
)
from gaugeline.session import materialise
from gaugeline.settings import Z_THRESHOLD
from gaugeline.sources.metrics_store import (
    STORE_KEY,
    STORE_SCHEMA,
    STORE_VALUE_COLUMNS,
    MetricsStore,
)


def _build_populated_store(spark: SparkSession, data_dir: str) -> MetricsStore:
    store = open_history_store(spark)
    store.replace_slices(read_current_metrics(spark, data_dir))
    return store


def metrics_store_merge(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Rewrite the store partitioned by month and sorted by key, keeping each key's latest version.

    The key is metric, device and event time; ``versions`` counts the inserts per key.
    """
    store = open_history_store(
        spark, store_path, version=("insert_id",), extra=("versions",)
    )
    inserts = read_store_inserts(spark, data_dir)
    latest_df = get_latest_per_key(
        inserts, STORE_KEY, store.version, versions=count("*")
    )
    store.replace_slices(latest_df)
    return store.read().select(
        *STORE_KEY, *STORE_VALUE_COLUMNS, "yyyymm", "insert_id", "versions"
    )


def metrics_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live feed, upsert it into the store, and return the outcome for each key.

    Each reading is scored in the latest fleet window that contains it, and replaces any stored row
    with the same key. Month partitions without new readings are not rewritten.
    """
    readings = read_usable_readings(spark, data_dir, spread=True)
    return upsert_readings(_build_populated_store(spark, data_dir), readings)


def metrics_store_publish(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    deliveries: int = 8,
) -> DataFrame:
    """Load a store in ``deliveries`` batches and summarise a plain Parquet read after each one.

    The read does not resolve versions, like a dashboard that queries the directory directly. It
    returns every key loaded so far exactly once.
    """
    store = open_history_store(spark, store_path)
    inserts = read_store_inserts(spark, data_dir)
    store.location.create()
    reports = []
    for batch_no, id_bounds in enumerate(
        compute_ntile_bounds(inserts, "insert_id", deliveries), 1
    ):
        if id_bounds:
            batch_df = inserts.filter(col("insert_id").between(*id_bounds))
            store.insert(get_latest_per_key(batch_df, STORE_KEY, ("insert_id",)))
        published_df = spark.read.schema(f"{STORE_SCHEMA}, yyyymm int").parquet(
            store.location.path
        )
        report = published_df.groupBy(
            lit(batch_no).alias("delivery_no"), "yyyymm", "metric_name"
        ).agg(
            count("*").alias("stored_rows"),
            count_if(col("is_spc_anomaly") == 1).alias("flagged_rows"),
            avg(finite_or_null("z_score")).alias("mean_z"),
            F.max("event_time").alias("last_time"),
        )
        reports.append(materialise(report, "published"))
    return reduce(DataFrame.union, reports)


def metrics_store_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Compact expired, unflagged readings into daily aggregates and return all storage tiers.

    Flagged readings and readings at or after ``cutoff`` stay in the ``raw`` tier. Each row in the
    ``daily`` tier aggregates the expired readings of one series and day.
    """
    store = _build_populated_store(spark, data_dir)
    retention.compact_expired_rows(store, cutoff)
    return retention.read_all_tiers(store)


def metrics_store_range_read(
    spark: SparkSession,
    data_dir: str,
    metric_name: str = "temperature",
    start: datetime = datetime(2023, 12, 15, tzinfo=UTC),
    end: datetime = datetime(2024, 2, 15, tzinfo=UTC),
) -> DataFrame:
    """Read one metric's history for a time range, recomputing the control limits for charting.

    ``start`` is inclusive and ``end`` is exclusive. Only the month partitions that overlap the
    range are read.
    """
    range_df = _build_populated_store(spark, data_dir).read_range(
        metric_name, start, end
    )
    chart_cols = (
        "metric_value",
        "moving_avg",
        "ucl",
        "lcl",
        "z_score",
        "is_spc_anomaly",
    )
    return range_df.withColumns(control_limits()).select(
        "device_id", "event_time", *chart_cols
    )


def anomaly_message_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the store's flagged readings as JSON messages keyed by device.

    A reading is flagged if it violated the control limits or its z-score is finite and above 3.5.
    The stored values round-trip through JSON exactly.
    """
    metrics_df = read_current_metrics(spark, data_dir).withColumns(
        {
            "event_time": floor_time("event_time", MILLISECOND),
            "is_z_score_outlier": flag(finite_or_null("z_score") > Z_THRESHOLD),
        }
    )
    stored_fields = [
        field for field in ANOMALY_FORMAT if field.column in metrics_df.columns
    ]
    key, payload = build_message_columns(stored_fields, "device_id")
    return metrics_df.filter(
        (col("is_spc_anomaly") == 1) | (col("is_z_score_outlier") == 1)
    ).select(
        "insert_id",
        key.cast("string").alias("msg_key"),
        payload.cast("string").alias("msg_value"),
    )


def rolling_stddev_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling five-minute mean and standard deviation for each stored reading.

    Both use the current finite values of the reading's series, up to and including the reading.
    The stored window statistics are not used.
    """
    return history.compute_rolling_statistics(read_finite_history(spark, data_dir))


def metrics_time_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each metric's statistics by hour, day and month for long-range dashboards."""
    return history.compute_time_rollups(read_finite_history(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each metric's distribution drift between months, which short windows miss.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two
    months' CDFs. It ranges from 0 (identical) to 1 (disjoint), regardless of the metric's unit.
    """
    return history.compute_monthly_drift(read_finite_history(spark, data_dir))
