"""Multivariate analysis of metrics that a device samples at the same timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gaugeline.functions.columns import alias_columns, all_of, flag, all_not_null
from gaugeline.functions.detectors import signed_z_score
from gaugeline.functions.moments import correlation_of, mean_of, stddev_of
from gaugeline.operators.relational import (
    join_summaries,
    materialise_for_join,
    with_group_summary,
)
from gaugeline.settings import SERIES_KEYS

MIN_POINTS = 10
# Chi-square quantile (two degrees of freedom) with the same tail probability as three sigma.
T2_LIMIT = 11.829
MAX_CORRELATION = 0.9999


def standardise_points(readings: DataFrame, metrics: tuple[str, str]) -> DataFrame:
    """Compute per-device z-scores at the timestamps where a device reported both metrics.

    Each metric yields a column of the same name with its mean at that timestamp, and a z-score
    column suffixed ``_z``. Devices with too few points or a constant metric are excluded.
    """
    points = (
        readings.filter(col("metric_name").isin(*metrics))
        .groupBy("device_id", "event_time")
        .agg(
            *(
                mean_of(when(col("metric_name") == name, col("metric_value"))).alias(
                    name
                )
                for name in metrics
            )
        )
        .filter(all_not_null(*metrics))
    )
    points_with_stats = with_group_summary(
        points,
        ("device_id",),
        _points=count("*"),
        correlation=correlation_of(*metrics),
        **{f"_mean_{name}": mean_of(name) for name in metrics},
        **{f"_stddev_{name}": stddev_of(name) for name in metrics},
    )
    z_scores = {
        f"{name}_z": signed_z_score(name, f"_mean_{name}", f"_stddev_{name}")
        for name in metrics
    }
    eligible_points = points_with_stats.filter(
        (col("_points") >= MIN_POINTS) & all_not_null("correlation")
    )
    return eligible_points.select(
        *points.columns, *alias_columns(z_scores), "correlation"
    )


def compute_hotelling_t2(
    readings: DataFrame, metrics: tuple[str, str], limit: float = T2_LIMIT
) -> DataFrame:
    """Compute each point's squared Mahalanobis distance from its device's centroid."""
    x, y = (col(f"{name}_z") for name in metrics)
    r = col("correlation")
    return (
        standardise_points(readings, metrics)
        .filter(F.abs(r) < MAX_CORRELATION)
        .withColumn("t2", (x * x - 2 * r * x * y + y * y) / (1 - r * r))
        .select("device_id", "event_time", *metrics, "t2")
        .withColumn("is_anomaly", flag(col("t2") > limit))
    )


def detect_correlation_breaks(
    readings: DataFrame, cutoff: datetime, tolerance: float = 0.5
) -> DataFrame:
    """Compare the correlation of each pair of a device's metrics before and after ``cutoff``.

    Metrics that are too sparse in either period are dropped first and duplicate readings are
    averaged, so the self-join pairs only the few metrics that a device actually samples together.
    """
    is_before = col("event_time") < cutoff
    periods = {"before": is_before, "after": ~is_before}
    counts = {
        f"points_{name}": count_if(in_period) for name, in_period in periods.items()
    }
    correlations = {
        f"corr_{name}": correlation_of(
            when(in_period, col("a")), when(in_period, col("b"))
        )
        for name, in_period in periods.items()
    }
    has_min_points = all_of(col(name) >= MIN_POINTS for name in counts)
    series_counts = readings.groupBy(*SERIES_KEYS).agg(*alias_columns(counts))
    dense_readings = join_summaries(
        readings, materialise_for_join(series_counts), SERIES_KEYS
    ).filter(has_min_points)
    deduplicated = dense_readings.groupBy(*SERIES_KEYS, "event_time").agg(
        mean_of("metric_value").alias("value")
    )

    def select_join_side(name: str) -> DataFrame:
        metric = col("metric_name").alias(f"metric_{name}")
        value = col("value").alias(name)
        return deduplicated.select("device_id", "event_time", metric, value)

    return (
        select_join_side("a")
        .join(select_join_side("b"), ["device_id", "event_time"])
        .filter(col("metric_a") < col("metric_b"))
        .groupBy("device_id", "metric_a", "metric_b")
        .agg(*alias_columns(counts), *alias_columns(correlations))
        .filter(has_min_points)
        .withColumn(
            "is_break", flag(F.abs(col("corr_before") - col("corr_after")) > tolerance)
        )
    )
