"""Build alerts from flagged readings and compute alert reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sha1,
    struct,
    when,
)

from gaugeline.functions.columns import (
    all_of,
    finite_or_null,
    flag,
    is_finite,
    all_not_null,
)
from gaugeline.functions.detectors import ANOMALY_TYPES, ANOMALY_FLAG_COLUMNS
from gaugeline.functions.payloads import UNKNOWN_METRIC, encode_json_payload
from gaugeline.functions.times import (
    DAY,
    MICROSECOND,
    MILLISECOND,
    elapsed,
    floor_time,
    shift_time,
    utc_date,
    yyyymm,
)
from gaugeline.operators.frames import with_frame_baseline, with_previous_reading
from gaugeline.operators.ordered import cumulative_frame
from gaugeline.operators.relational import join_summaries, get_latest_per_key
from gaugeline.session import materialise
from gaugeline.settings import SERIES_KEYS

ALERTED_READING_KEY = (*SERIES_KEYS, "event_time")


def deterministic_uuid(*columns: str) -> Column:
    """Derive a version 5 UUID from the columns, so retries and reruns produce the same ID."""
    digest = sha1(encode_json_payload(*columns))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )


def build_alert_rows(flagged_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one alert per input row and triggered detector.

    ``alert_id`` is derived from the anomaly type and ``id_columns``.
    """
    triggered_types = [
        when(col(name) == 1, anomaly_type)
        for name, anomaly_type in ANOMALY_TYPES.items()
    ]
    return (
        flagged_df.withColumn("anomaly_type", explode(array(*triggered_types)))
        .filter(all_not_null("anomaly_type"))
        .withColumn("event_time", floor_time("event_time", MILLISECOND))
        .withColumnRenamed("metric_value", "observed_value")
        .withColumn("alert_id", deterministic_uuid("anomaly_type", *id_columns))
    )


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Count distinct alerts and upper/lower limit violations per day, detector and metric."""
    value = col("observed_value")
    ucl = col("ucl")
    lcl = col("lcl")
    all_finite = all_of(map(is_finite, (value, ucl, lcl)))
    group_keys = ("alert_date", "anomaly_type", "metric_name")
    by_reading = (
        alerts.distinct()
        .withColumn("alert_date", utc_date("event_time"))
        .groupBy(*group_keys, "device_id", "event_time")
        .agg(
            count("*").alias("alerts"),
            count_if(all_finite & (value > ucl)).alias("above_ucl"),
            count_if(all_finite & (value < lcl)).alias("below_lcl"),
            F.max(when(all_finite, greatest(value - ucl, lcl - value))).alias(
                "max_excess"
            ),
        )
    )
    return by_reading.groupBy(*group_keys).agg(
        F.sum("alerts").alias("alerts"),
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        F.sum("above_ucl").alias("above_ucl"),
        F.sum("below_lcl").alias("below_lcl"),
        F.max("max_excess").alias("max_excess"),
    )


def top_devices(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top devices by alerted readings, with their share of the total."""
    counts = (
        alerts.select(*ALERTED_READING_KEY)
        .distinct()
        .groupBy(yyyymm("event_time").alias("yyyymm"), "device_id")
        .agg(count("*").alias("alerted_readings"))
    )
    totals = counts.groupBy("yyyymm").agg(F.sum("alerted_readings").alias("_total"))
    rank_window = Window.partitionBy("yyyymm").orderBy(
        desc("alerted_readings"), "device_id"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole month.
    top = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    cumulative = F.sum("alerted_readings").over(cumulative_frame(rank_window))
    return join_summaries(
        top.withColumn("_cumulative", cumulative), totals, ("yyyymm",)
    ).select(
        "yyyymm",
        "place",
        "device_id",
        "alerted_readings",
        (col("alerted_readings") / col("_total")).alias("month_share"),
        (col("_cumulative") / col("_total")).alias("cumulative_share"),
    )


def sessionize_alerts(
    alerts: DataFrame, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Group each series' alerts into sessions with at most ``gap`` between consecutive alerts.

    Alerts in the same time bucket of length ``gap`` always share a session. Each bucket is
    pre-aggregated to one row, so the sort size is bounded by the time range, not alert volume.
    """
    buckets = (
        alerts.select("alert_id", *ALERTED_READING_KEY, "anomaly_type")
        .distinct()
        .groupBy(*SERIES_KEYS, floor_time("event_time", gap))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("alerts"),
            count_distinct("event_time").alias("readings"),
            collect_set("anomaly_type").alias("_types"),
        )
    )
    window_spec = Window.partitionBy(*SERIES_KEYS).orderBy("started_at")
    idle_seconds = col("quiet_seconds")
    previous_end = lag("ended_at").over(window_spec)
    anomaly_types = array_sort(array_distinct(flatten(collect_set("_types"))))
    return (
        buckets.withColumn("quiet_seconds", elapsed(previous_end, "started_at"))
        .withColumn(
            "_episode",
            F.sum(flag(idle_seconds > gap.total_seconds())).over(
                cumulative_frame(window_spec)
            ),
        )
        .groupBy(*SERIES_KEYS, "_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("alerts").alias("alerts"),
            F.sum("readings").alias("readings"),
            array_join(anomaly_types, ",").alias("detectors"),
            min_by(idle_seconds, "started_at").alias("quiet_seconds"),
        )
        .drop("_episode")
    )


def build_alert_context(
    alerts: DataFrame,
    history: DataFrame,
    context_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return the previous value and surrounding series statistics for each alerted reading.

    The count and average are computed over ``context_duration`` before and after the reading.
    """
    alerted_readings = materialise(
        alerts.select(*ALERTED_READING_KEY).distinct(), "alerted-readings"
    )
    values = materialise(
        history.select(*ALERTED_READING_KEY, "metric_value"), "stored-values"
    )
    side = col("_side")
    sides = alerted_readings.withColumn("_side", explode(lit(["before", "after"])))
    frame_end = when(side == "before", col("event_time")).otherwise(
        shift_time("event_time", context_duration + MICROSECOND)
    )
    context_df = with_frame_baseline(
        sides, values, SERIES_KEYS, frame_end, context_duration
    ).unionByName(
        with_previous_reading(alerted_readings, values, SERIES_KEYS),
        allowMissingColumns=True,
    )
    side_aggs = [
        F.max(when(side == name, col(source))).alias(f"{name}_{suffix}")
        for name in ("before", "after")
        for source, suffix in (("sample_count", "count"), ("moving_avg", "avg"))
    ]
    previous_aggs = [
        F.max(name).alias(name) for name in ("previous_time", "previous_value")
    ]
    return context_df.groupBy(*ALERTED_READING_KEY).agg(*side_aggs, *previous_aggs)


def get_series_status(
    inserts: DataFrame, alerts: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Return the latest stored row, latest alert and recent alert count for each series."""
    stored_rows = inserts.select(
        *SERIES_KEYS,
        col("event_time").alias("last_time"),
        "insert_id",
        "metric_value",
        "z_score",
        col("is_spc_anomaly").cast("bigint"),
    )
    latest_rows = get_latest_per_key(
        stored_rows, SERIES_KEYS, ("last_time", "insert_id")
    ).drop("insert_id")
    is_recent = (
        col("event_time")
        > alerts.agg(shift_time(F.max("event_time"), -lookback)).scalar()
    )
    last_alert = F.max(struct("event_time", "anomaly_type"))
    latest_alerts = (
        alerts.withColumn("_recent_id", when(is_recent, col("alert_id")))
        .groupBy(*SERIES_KEYS)
        .agg(
            last_alert["event_time"].alias("last_alert_time"),
            last_alert["anomaly_type"].alias("last_alert_type"),
            count_distinct("_recent_id").alias("recent_alerts"),
        )
    )
    return latest_rows.join(latest_alerts, list(SERIES_KEYS), "full").fillna(
        0, ["recent_alerts"]
    )


def count_detector_agreement(anomalies: DataFrame) -> DataFrame:
    """Count decoded messages per metric and combination of detector flags."""
    combinations = (
        anomalies.filter(all_of(col(name).isin(0, 1) for name in ANOMALY_FLAG_COLUMNS))
        .select("record_id", *SERIES_KEYS, "z_score", *ANOMALY_FLAG_COLUMNS)
        .distinct()
        .fillna(UNKNOWN_METRIC, ["metric_name"])
        .groupBy("metric_name", *ANOMALY_FLAG_COLUMNS)
        .agg(
            count("*").alias("messages"),
            count_distinct("device_id").alias("devices"),
            avg(finite_or_null("z_score")).alias("mean_z"),
        )
    )
    metric_total = F.sum("messages").over(Window.partitionBy("metric_name"))
    return combinations.withColumn("metric_share", col("messages") / metric_total)
