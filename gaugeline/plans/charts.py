"""Control charts and diagnostics computed over the full history of each live feed series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import DAY, arrived_within
from gaugeline.operators import control_charts, multivariate, outliers, series
from gaugeline.operators.change_points import detect_level_segments
from gaugeline.operators.cycles import fit_dominant_cycles
from gaugeline.operators.sketches import estimate_quantile_limits
from gaugeline.operators.trimming import compute_trimmed_limits
from gaugeline.plans.inputs import (
    FEED_CUTOFF,
    MULTIVARIATE_METRICS,
    read_usable_readings,
)
from gaugeline.settings import SERIES_KEYS
from gaugeline.sources.tables import read_table


def run_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the four classic run rules, which detect shifts within control limits.

    The rules are: (1) one reading beyond 3 sigma; (2) two of three beyond 2 sigma; (3) four of five
    beyond 1 sigma; (4) eight consecutive readings on the same side of the mean.
    """
    violations = control_charts.find_run_rule_violations(
        read_usable_readings(spark, data_dir)
    )
    return violations.select(
        "reading_id", "rule_no", *SERIES_KEYS, "event_time", "sigmas"
    )


def xbar_s_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an X-bar and S chart of five-minute subgroups, with pooled limits per series.

    Limits are based on within-subgroup variation, so a shift between subgroups cannot widen them.
    Subgroups with a single value are excluded.
    """
    return control_charts.compute_xbar_s(read_usable_readings(spark, data_dir))


def moving_range_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-control readings on an individuals and moving range (I-MR) chart.

    Limits are based on the mean moving range of consecutive readings, regardless of the time
    between them, so the chart also suits devices that report infrequently.
    """
    signals = control_charts.find_individuals_signals(
        read_usable_readings(spark, data_dir)
    )
    return signals.drop("event_time", "received_at")


def ewma_drift_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of each series and flag drift.

    The smoothing factor is 0.2. The limits start narrow and widen to three standard errors of the
    EWMA. Constant series are excluded.
    """
    return control_charts.compute_ewma(read_usable_readings(spark, data_dir))


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cp, Cpk, Pp and Ppk for each series against its specification limits.

    Cp and Cpk use the short-term sigma estimated from consecutive readings; Pp and Ppk use the
    overall sigma. An index is null if a required limit is missing or its sigma is 0.
    """
    specs = read_table(spark, data_dir, "metric_specs")
    return control_charts.compute_capability_indices(
        read_usable_readings(spark, data_dir), specs
    ).select(
        *SERIES_KEYS,
        "readings",
        "mean_value",
        "sigma_overall",
        "sigma_within",
        "cp",
        "cpk",
        "pp",
        "ppk",
        "out_of_spec",
    )


def trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control limits per series, trimming the outliers that would inflate them.

    Readings beyond 3 sigma are removed and the limits recomputed until all remaining readings are
    within the limits.
    """
    return compute_trimmed_limits(read_usable_readings(spark, data_dir))


def approx_quantile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distribution-free limits per metric and day from 3-sigma-equivalent quantiles."""
    return estimate_quantile_limits(read_usable_readings(spark, data_dir))


def robust_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers using the median and median absolute deviation, which are robust to spikes.

    Each series and hour is scored independently. Hours where most values are equal have no outliers.
    """
    readings = read_usable_readings(spark, data_dir).drop("received_at")
    return outliers.find_robust_outliers(readings).drop("event_time")


def peer_device_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's hourly mean with its peers' to detect miscalibration.

    Peers are the other devices reporting the same metric in the same hour, weighted equally. A
    score requires at least three peers.
    """
    return outliers.compute_peer_deviation(read_usable_readings(spark, data_dir))


def multivariate_t2_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hotelling's T-squared to find unusual temperature and voltage pairs per device.

    Returns one row per device and timestamp with both metrics. Devices with fewer than ten such
    timestamps, or whose two metrics are collinear, are excluded.
    """
    return multivariate.compute_hotelling_t2(
        read_usable_readings(spark, data_dir), MULTIVARIATE_METRICS
    )


def metric_correlation_breaks(
    spark: SparkSession, data_dir: str, cut: datetime = FEED_CUTOFF
) -> DataFrame:
    """Compare the correlation of each device's metric pairs before and after ``cut``.

    A pair requires ten shared timestamps in each period. It is flagged as a break if the
    correlations differ by more than 0.5.
    """
    return multivariate.detect_correlation_breaks(
        read_usable_readings(spark, data_dir), cut
    )


def trend_time_to_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate when each series' linear trend will reach its specification limit.

    Readings that arrive over a day late are excluded: they come from a reset clock and would bias
    the fit.
    """
    readings = read_usable_readings(spark, data_dir).filter(arrived_within(DAY))
    return series.estimate_time_to_limit(
        readings, read_table(spark, data_dir, "metric_specs")
    )


def change_point_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at sustained level shifts, where control limits need a new baseline.

    Change points are detected on per-minute means and are at least five points apart. Returns one
    row per segment with its level.
    """
    return detect_level_segments(read_usable_readings(spark, data_dir))


def dominant_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dominant cycle per series and half hour, since cycles widen limits and mask faults.

    Sinusoids of 4 to 120 cycles per hour are fitted by least squares. ``explained_share`` is the
    fraction of variance explained by the best fit.
    """
    return fit_dominant_cycles(read_usable_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more equal readings, which have zero variance and so never breach limits.

    Duplicate deliveries do not extend a run, and time gaps do not end it. ``is_ongoing`` marks
    sensors that are still stuck.
    """
    return series.find_constant_runs(read_usable_readings(spark, data_dir))


def minute_grid_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one-minute intervals, interpolating gaps of up to five minutes."""
    return series.resample_to_minute_grid(read_usable_readings(spark, data_dir))
