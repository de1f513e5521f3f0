"""Outlier detection methods that go beyond scoring one sliding window at a time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    size,
    struct,
    try_divide,
    when,
)

from gaugeline.functions.columns import alias_columns, flag
from gaugeline.functions.detectors import signed_z_score, z_score_flag_columns, z_score
from gaugeline.functions.moments import Moments, mean_of
from gaugeline.functions.times import HOUR, floor_time
from gaugeline.operators.baselines import BaselineScorer, is_scorable
from gaugeline.operators.frames import with_frame_baseline
from gaugeline.operators.ranks import with_medians
from gaugeline.operators.relational import with_group_summary
from gaugeline.session import materialise
from gaugeline.settings import (
    DEVICE_CHART,
    FLEET_CHART,
    SERIES_KEYS,
    Z_THRESHOLD,
    Chart,
)

# Upper quartile of the standard normal distribution, used to scale the median absolute deviation.
NORMAL_QUARTILE = 0.6745


def _count_above(z_scores_col: str, threshold: float) -> Column:
    """Count the elements of a z-score array that exceed ``threshold``."""
    return size(F.filter(z_scores_col, lambda z: z > threshold)).cast("bigint")


def classify_readings(readings: DataFrame, chart: Chart) -> DataFrame:
    """Route each reading as ``anomaly`` (flagged in any window), ``clean`` or ``unscored``."""
    scorable = readings.filter(is_scorable(chart))
    scorer = BaselineScorer.stored(scorable, chart)
    scored = scorer.with_z_scores(scorable).select(
        *readings.columns,
        _count_above("z_scores", chart.sigmas).alias("spc_windows"),
        _count_above("z_scores", chart.z_threshold).alias("outlier_windows"),
        array_min("z_scores").alias("min_z"),
        array_max("z_scores").alias("max_z"),
    )
    breaches = col("spc_windows")
    route = (
        when(breaches > 0, "anomaly").when(breaches == 0, "clean").otherwise("unscored")
    )
    return (
        scored.unionByName(
            readings.filter(~is_scorable(chart)), allowMissingColumns=True
        )
        .withColumn("route", route)
        .fillna(0, ["spc_windows", "outlier_windows"])
    )


def find_scoped_outliers(
    readings: DataFrame,
    fleet_chart: Chart = FLEET_CHART,
    device_chart: Chart = DEVICE_CHART,
) -> DataFrame:
    """Return readings that are outliers against the fleet baseline, the device baseline or both."""
    scored = readings
    for score_col, scorer in (
        ("fleet_z", BaselineScorer.stored(readings, fleet_chart)),
        ("device_z", BaselineScorer.of(readings, device_chart)),
    ):
        scored = scorer.with_z_scores(scored, score_col).withColumn(
            score_col, array_max(score_col)
        )
    is_fleet_outlier = col("fleet_z") > fleet_chart.z_threshold
    is_device_outlier = col("device_z") > device_chart.z_threshold
    scope = (
        when(is_fleet_outlier & is_device_outlier, "both")
        .when(is_fleet_outlier, "fleet")
        .otherwise("device")
    )
    return scored.filter(is_fleet_outlier | is_device_outlier).withColumn(
        "outlier_scope", scope
    )


def compute_trailing_scores(
    readings: DataFrame, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Score each reading against the strictly earlier readings of its series within ``lookback``."""
    with_baseline = with_frame_baseline(
        readings, readings, SERIES_KEYS, col("event_time"), lookback
    )
    return with_baseline.withColumns(z_score_flag_columns(z_score("metric_value")))


def find_robust_outliers(
    readings: DataFrame, period: timedelta = HOUR, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return readings whose modified z-score (Iglewicz and Hoaglin) exceeds ``threshold``.

    The median and median absolute deviation are exact, per series and clock-aligned ``period``.
    """
    value = col("metric_value")
    abs_deviation = F.abs(value - col("median_value"))
    with_period = readings.withColumn("_period", floor_time("event_time", period))
    return (
        with_medians(
            with_period,
            (*SERIES_KEYS, "_period"),
            "reading_id",
            median_value=value,
            mad=abs_deviation,
        )
        .withColumn("robust_z", try_divide(NORMAL_QUARTILE * abs_deviation, "mad"))
        .filter(col("robust_z") > threshold)
        .drop("_period")
    )


def compute_peer_deviation(
    readings: DataFrame, min_peers: int = 3, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compare each device's hourly mean with those of the other devices with the same metric.

    Leave-one-out peer statistics are derived by subtracting the device from its group's moments,
    which avoids a self-join. Subtraction is numerically unstable for the lowest and highest
    devices, which may account for nearly all of the variance, so their peers are aggregated
    directly.
    """
    group_keys = ("metric_name", "hour_start")
    device_avg = col("device_avg")
    hourly_means = readings.groupBy(
        "metric_name", "device_id", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(mean_of("metric_value").alias("device_avg"))
    # Floating-point sums depend on row order, so materialise the means before ranking them.
    hourly_means = materialise(hourly_means, "device-means")
    sort_key = struct(device_avg, "device_id")
    with_extremes = with_group_summary(
        hourly_means, group_keys, _lowest=F.min(sort_key), _highest=F.max(sort_key)
    )
    is_lowest = sort_key == col("_lowest")
    is_highest = sort_key == col("_highest")
    with_moments = with_group_summary(
        with_extremes,
        group_keys,
        **Moments.of(device_avg).columns("_all"),
        **Moments.of(when(~is_lowest, device_avg)).columns("_above"),
        **Moments.of(when(~is_highest, device_avg)).columns("_below"),
    )
    group_moments = Moments.named("_all")
    candidates = zip(
        Moments.named("_above"),
        Moments.named("_below"),
        group_moments.without_inner(device_avg),
    )
    peer_moments = Moments(
        *(
            when(is_lowest, above).when(is_highest, below).otherwise(inner)
            for above, below, inner in candidates
        )
    )
    has_enough_peers = peer_moments.size >= min_peers
    peer_columns = {
        "peers": peer_moments.size,
        "peer_avg": when(has_enough_peers, peer_moments.average),
        "peer_stddev": when(has_enough_peers, peer_moments.stddev),
    }
    return (
        with_moments.select(*hourly_means.columns, *alias_columns(peer_columns))
        .withColumn("peer_z", signed_z_score(device_avg, "peer_avg", "peer_stddev"))
        .withColumn("is_deviant", flag(F.abs("peer_z") > threshold))
    )
