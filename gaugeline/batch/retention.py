"""Metrics store retention: roll up expired, unflagged readings into daily summaries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from gaugeline.functions.columns import alias_columns, finite_or_null, flag
from gaugeline.functions.moments import Moments
from gaugeline.functions.times import DAY, floor_time
from gaugeline.sources.folders import AppendTable
from gaugeline.sources.metrics_store import MetricsStore

_SUMMARY_KEY_COLUMNS = ("metric_name", "device_id", "period_start")
_SUMMARY_SCHEMA = (
    "metric_name string, device_id string, period_start timestamp, readings bigint, "
    "value_size bigint, value_mean double, value_squares double, value_least double, "
    "value_greatest double"
)


def compact_expired_rows(store: MetricsStore, cutoff: datetime) -> None:
    """Replace unflagged rows older than ``cutoff`` with one summary per series and day.

    Rows and summaries are updated atomically, so a repeated or interrupted run counts each reading
    exactly once. Summaries written for the same day by different runs are merged on read.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cut-off needs a time zone")
    # Filter on the month column so that Spark can prune later partitions.
    partition_filter = col("yyyymm") <= int(f"{cutoff.astimezone(UTC):%Y%m}")
    is_expired = partition_filter & (col("event_time") < cutoff)
    store.remove(is_expired & (col("is_spc_anomaly") != 1), _aggregate_daily)


def read_all_tiers(store: MetricsStore) -> DataFrame:
    """Return the union of the ``raw`` tier (one row per reading) and the ``daily`` tier."""
    summaries_df = AppendTable(
        store.spark, store.summaries.path, _SUMMARY_SCHEMA
    ).read()
    daily_df = summaries_df.groupBy(
        lit("daily").alias("tier"), *_SUMMARY_KEY_COLUMNS
    ).agg(
        F.sum("readings").alias("readings"),
        *_summary_stat_columns(Moments.named("value").pooled()),
    )
    value = finite_or_null("metric_value")
    raw_df = store.read().withColumnRenamed("event_time", "period_start")
    row_moments = Moments(flag(value.isNotNull()), value, lit(0.0), value, value)
    reading_count = lit(1).cast("bigint").alias("readings")
    return raw_df.select(
        lit("raw").alias("tier"),
        *_SUMMARY_KEY_COLUMNS,
        reading_count,
        *_summary_stat_columns(row_moments),
    ).union(daily_df)


def _aggregate_daily(rows: DataFrame) -> DataFrame:
    moment_columns = Moments.of(finite_or_null("metric_value")).columns("value")
    grouped_by_day = rows.withColumn(
        "period_start", floor_time("event_time", DAY)
    ).groupBy(*_SUMMARY_KEY_COLUMNS)
    return grouped_by_day.agg(
        count("*").alias("readings"), *alias_columns(moment_columns)
    )


def _summary_stat_columns(moments: Moments) -> list[Column]:
    return [
        moments.size.alias("finite_readings"),
        moments.average.alias("mean_value"),
        when(moments.size > 0, moments.stddev).alias("stddev_value"),
        moments.least.alias("min_value"),
        moments.greatest.alias("max_value"),
    ]
