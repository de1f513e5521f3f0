"""Delivery quality metrics for lost, late and out-of-order telemetry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    sqrt,
    unix_micros,
    when,
)

from gaugeline.functions.columns import flag, floor_divide, is_finite
from gaugeline.functions.payloads import UNKNOWN_DEVICE, decode_utf8
from gaugeline.functions.times import (
    MINUTE,
    arrived_within,
    elapsed,
    floor_time,
    to_micros,
    shift_time,
)
from gaugeline.operators.decoding import is_valid_sensor_record
from gaugeline.operators.ordered import OrderedGroups, preceding_frame
from gaugeline.operators.ranks import compute_exact_quantiles
from gaugeline.operators.relational import join_summaries, materialise_for_join
from gaugeline.settings import SIGMAS, Chart


def count_outcomes_by_sender(
    records: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Count decoded sensor records by sender and by their outcome in the sensor job."""
    outcome = (
        when(~is_valid_sensor_record(), "corrupt")
        .when(col("event_time").isNull(), "no_time")
        .when(col("metric_type").isNull(), "no_metric")
        .when(~is_finite("reading"), "not_finite")
        .when(~arrived_within(allowed_lateness), "late")
        .otherwise("usable")
    )
    sender = coalesce(decode_utf8("msg_key"), lit(UNKNOWN_DEVICE))
    counts = records.groupBy(sender.alias("sender"), outcome.alias("fate")).agg(
        count("*").alias("records"), F.max("received_at").alias("last_received_at")
    )
    share = col("records") / F.sum("records").over(Window.partitionBy("sender"))
    return counts.select(
        "sender", "fate", "records", share.alias("sender_share"), "last_received_at"
    )


def compute_corruption_chart(
    records: DataFrame, period: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute a p-chart of the decoded sensor records' corruption rate by partition and ``period``.

    The upper control limit is three binomial standard errors above the partition's overall rate,
    so it is wider for periods with fewer records.
    """
    counts = records.groupBy(
        "partition_no", floor_time("received_at", period).alias("period_start")
    ).agg(
        count("*").alias("records"),
        count_if(~is_valid_sensor_record()).alias("corrupt"),
    )
    # There is one row per period, so the window size is bounded by the time range.
    partition_window = Window.partitionBy("partition_no")
    sample_size = col("records")
    center = col("center")
    standard_error = sqrt(center * (1 - center) / sample_size)
    return (
        counts.withColumn("corrupt_share", col("corrupt") / sample_size)
        .withColumn(
            "center",
            F.sum("corrupt").over(partition_window)
            / F.sum(sample_size).over(partition_window),
        )
        .withColumn("ucl", least(center + SIGMAS * standard_error, lit(1)))
        .withColumn("is_excessive", flag(col("corrupt_share") > col("ucl")))
    )


def find_corruption_bursts(
    records: DataFrame, period: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find runs of consecutive periods that ``compute_corruption_chart`` flags as excessive."""
    row_number = F.row_number().over(
        Window.partitionBy("partition_no").orderBy("period_start")
    )
    burst_id = floor_divide(unix_micros("period_start"), to_micros(period)) - row_number
    return (
        compute_corruption_chart(records, period)
        .filter(col("is_excessive") == 1)
        .withColumn("_burst", burst_id)
        .groupBy("partition_no", "_burst")
        .agg(
            F.min("period_start").alias("burst_start"),
            shift_time(F.max("period_start"), period).alias("burst_end"),
            F.sum("records").alias("records"),
            F.sum("corrupt").alias("corrupt"),
            (F.sum("corrupt") / F.sum("records")).alias("corrupt_share"),
            F.max("center").alias("usual_share"),
        )
        .drop("_burst")
    )


def compute_lag_by_device(
    readings: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Compute each device's arrival lag in seconds and count its late and out-of-order readings."""
    device_keys = ("device_id",)
    timestamps = readings.select("reading_id", "device_id", "event_time", "received_at")
    lag = elapsed("event_time", "received_at")
    # Ties on arrival time sort by event time, so readings received together are mutually in order.
    arrivals = OrderedGroups(
        timestamps, device_keys, ("received_at", "event_time", "reading_id")
    )
    counts = (
        arrivals.with_running(_newest=(F.max, col("event_time")))
        .groupBy(*device_keys)
        .agg(
            count("*").alias("readings"),
            F.max(lag).alias("max_lag"),
            count_if(~arrived_within(allowed_lateness)).alias("late_readings"),
            count_if(lag < 0).alias("ahead_readings"),
            count_if(col("event_time") < col("_newest")).alias("out_of_order"),
        )
    )
    lags = timestamps.withColumn("lag", lag)
    quantiles = compute_exact_quantiles(
        lags, device_keys, "lag", "reading_id", p50_lag=0.5, p99_lag=0.99
    )
    return counts.join(quantiles, "device_id")


def find_readings_behind_watermark(
    readings: DataFrame,
    chart: Chart,
    delay: timedelta,
    batch_interval: timedelta = MINUTE,
) -> DataFrame:
    """Find the readings that would have arrived behind an event-time watermark.

    Assumes one micro-batch per clock-aligned ``batch_interval``. ``lost_windows`` counts the
    reading's windows that had already closed when it arrived.
    """
    batched = readings.withColumn(
        "batch_minute", floor_time("received_at", batch_interval)
    )
    # The time range bounds the number of batches, so an unpartitioned window is safe.
    previous_max_time = F.max("_newest").over(
        preceding_frame(Window.orderBy("batch_minute"))
    )
    watermarks = (
        batched.groupBy("batch_minute")
        .agg(F.max(chart.time).alias("_newest"))
        .select(
            "batch_minute",
            shift_time(previous_max_time, -delay).alias("watermark_time"),
        )
    )
    time_us = unix_micros(chart.time)
    window_us = to_micros(chart.window)
    slide_us = to_micros(chart.slide)
    last_closed_start = least(time_us, unix_micros("watermark_time") - window_us)
    lost_windows = floor_divide(last_closed_start, slide_us) - floor_divide(
        time_us - window_us, slide_us
    )
    return (
        join_summaries(batched, materialise_for_join(watermarks), ("batch_minute",))
        .filter(col(chart.time) < col("watermark_time"))
        .withColumn("lost_windows", lost_windows.cast("int"))
    )
