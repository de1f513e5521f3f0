"""Compute sliding-window control limits and score readings against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import all_not_null
from gaugeline.functions.times import DAY, HOUR, arrived_within
from gaugeline.operators import outliers, tuning
from gaugeline.operators.baselines import (
    BaselineScorer,
    is_scorable,
    compute_sliding_baselines,
    compute_nonfinite_baselines,
)
from gaugeline.plans.inputs import read_usable_readings
from gaugeline.session import new_scratch_path
from gaugeline.settings import (
    DEFAULT_LATENESS,
    DEVICE_CHART,
    FLEET_CHART,
    SERIES_KEYS,
    Chart,
)
from gaugeline.sources.baseline_table import BaselineTable
from gaugeline.sources.tables import read_table

EVENT_LOG_CHART = Chart(
    keys=("event_type",),
    value="value",
    time="ts",
    window=DAY,
    slide=6 * HOUR,
    identity="event_id",
)
# Window length and slide, in minutes.
CANDIDATE_WINDOWS = ((1, 1), (5, 1), (15, 5), (60, 15))
CANDIDATE_THRESHOLDS = (1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)

_STATISTIC_COLUMNS = ("moving_avg", "moving_stddev", "ucl", "lcl")


def metric_window_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide baseline and three-sigma limits per metric and window.

    Readings with a null metric form their own group. Windows whose readings have no finite values
    are included with a count of 0.
    """
    return compute_sliding_baselines(
        read_table(spark, data_dir, "device_readings"), FLEET_CHART
    )


def device_window_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline and three-sigma limits per device, metric and window."""
    return compute_sliding_baselines(
        read_usable_readings(spark, data_dir), DEVICE_CHART
    )


def nonfinite_window_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines with and without NaN or infinite readings for the affected windows."""
    readings = read_table(spark, data_dir, "device_readings")
    return compute_nonfinite_baselines(
        readings.filter(all_not_null(*SERIES_KEYS, "metric_value")), DEVICE_CHART
    )


def reading_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's limits, z-score and flags in every series window that contains it.

    Each reading produces five rows. Each baseline includes the reading itself and any later
    readings in the window.
    """
    scorer = BaselineScorer.of(read_usable_readings(spark, data_dir), DEVICE_CHART)
    return scorer.score_in_windows(
        read_usable_readings(spark, data_dir, spread=True)
    ).select(
        "reading_id",
        "win_start",
        *SERIES_KEYS,
        "metric_value",
        *_STATISTIC_COLUMNS,
        "z_score",
        "is_spc_anomaly",
        "is_z_score_outlier",
    )


def reading_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly one route to each reading, even if its five fleet windows disagree.

    A reading outside the control limits of any window is an ``anomaly``. A reading missing a time,
    metric or finite value is ``unscored``.
    """
    readings = read_table(spark, data_dir, "device_readings")
    return outliers.classify_readings(readings, FLEET_CHART).select(
        "reading_id", "route", "spc_windows", "outlier_windows", "min_z", "max_z"
    )


def fleet_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score outliers and label each as fleet-level, device-level or both.

    Each score is the maximum over the reading's five windows. A fleet-only outlier suggests a
    device offset; a device-only outlier suggests a transient fault.
    """
    return outliers.find_scoped_outliers(read_usable_readings(spark, data_dir)).drop(
        "received_at"
    )


def trailing_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against the preceding five minutes, so it cannot skew its own baseline.

    Readings with the same timestamp are excluded from the baseline. A reading with an empty
    trailing window has no statistics and is not flagged.
    """
    readings = read_usable_readings(spark, data_dir).drop("received_at")
    return outliers.compute_trailing_scores(readings).select(
        "reading_id",
        "sample_count",
        "moving_avg",
        "moving_stddev",
        "z_score",
        "is_z_score_outlier",
    )


def event_log_spc_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the control chart to a sparse business event log and count alarms per 1-day window."""
    events = read_table(spark, data_dir, "events").filter(is_scorable(EVENT_LOG_CHART))
    return (
        BaselineScorer.stored(events, EVENT_LOG_CHART)
        .score_in_windows(events)
        .groupBy("event_type", "win_start")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("sample_count", *_STATISTIC_COLUMNS)
            ),
            F.sum("is_spc_anomaly").alias("spc_anomalies"),
            F.sum("is_z_score_outlier").alias("z_outliers"),
        )
    )


def window_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarms per metric that each candidate window length and slide would raise.

    ``thin_windows`` counts windows with too few samples to flag anything; a high count means the
    window is too short for the metric's devices.
    """
    return tuning.count_alarms(
        read_usable_readings(spark, data_dir), DEVICE_CHART, CANDIDATE_WINDOWS
    )


def z_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate z-score threshold against the labelled spikes and mark the best.

    A labelled reading is flagged if it exceeds the threshold in any of its windows. The best
    threshold has the highest F1 score, with ties going to the higher threshold.
    """
    readings = read_usable_readings(spark, data_dir)
    labels = read_table(spark, data_dir, "reading_labels")
    return tuning.evaluate_thresholds(
        readings, labels, DEVICE_CHART, CANDIDATE_THRESHOLDS
    )


def late_data_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish baselines from on-time readings, backfill late readings, and return the changes.

    Returns one row per window containing a late reading. The outcome is ``inserted`` if the window
    had no on-time readings, and ``updated`` otherwise.
    """
    readings = read_usable_readings(spark, data_dir)
    is_late = ~arrived_within(DEFAULT_LATENESS.allowed)
    table = BaselineTable(spark, new_scratch_path(spark, "baselines"), DEVICE_CHART)
    table.publish(readings.filter(~is_late))
    return table.repair(readings, is_late)
