"""Compute sliding-window baselines and score readings against them.

The full table is never exploded by window before a shuffle. Readings are pre-aggregated to one
row per pane (the interval between two window boundaries), panes are merged into windows, and a
single join attaches the baselines of all windows that contain a reading.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    isnan,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from gaugeline.functions.columns import (
    alias_columns,
    finite_or_null,
    floor_to,
    is_finite,
    all_not_null,
)
from gaugeline.functions.detectors import control_limits, z_score_flag_columns, z_score
from gaugeline.functions.moments import Moments
from gaugeline.functions.times import floor_time, to_micros
from gaugeline.operators.relational import (
    HotKeySalting,
    join_summaries,
    is_broadcastable,
)
from gaugeline.session import materialise, get_parallelism
from gaugeline.settings import Chart

BASELINE_COLUMNS = (
    "win_start",
    "win_end",
    "sample_count",
    "moving_avg",
    "moving_stddev",
)


def is_scorable(chart: Chart) -> Column:
    """Return true for readings with a non-null timestamp and chart keys, and a finite value."""
    return all_not_null(chart.time, *chart.keys) & is_finite(chart.value)


def pane_start(time_col: str, pane_duration: timedelta) -> Column:
    """Return the start of a reading's pane in epoch microseconds."""
    return floor_to(unix_micros(time_col), to_micros(pane_duration)).alias("_pane")


def aggregate_panes(
    readings: DataFrame,
    chart: Chart,
    pane_duration: timedelta,
    **count_conditions: Column,
) -> DataFrame:
    """Compute the moments of finite values and the conditional counts per key and pane."""
    moments = alias_columns(Moments.of(finite_or_null(chart.value)).columns("_pane"))
    counts = [
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    ]
    panes = readings.filter(all_not_null(chart.time)).groupBy(
        *chart.keys, pane_start(chart.time, pane_duration)
    )
    # The number of panes per key is bounded by the time range, regardless of reading volume.
    return panes.agg(*moments, *counts).repartition(
        get_parallelism(readings.sparkSession), *chart.keys
    )


def window_starts(time_micros: Column, chart: Chart) -> Column:
    """Return the starts of all windows containing ``time_micros``, in epoch microseconds."""
    length = to_micros(chart.window)
    slide = to_micros(chart.slide)
    return sequence(
        floor_to(time_micros - length, slide) + slide,
        floor_to(time_micros, slide),
        lit(slide),
    )


def explode_windows(readings: DataFrame, chart: Chart) -> DataFrame:
    """Return one row per reading and containing window, identified by ``win_start``."""
    starts = explode(window_starts(unix_micros(chart.time), chart))
    exploded_df = readings.withColumn("win_start", starts)
    return exploded_df.withColumn("win_start", timestamp_micros("win_start"))


def merge_panes_into_windows(
    panes: DataFrame, chart: Chart, *count_columns: str
) -> DataFrame:
    """Merge ``aggregate_panes`` output into windows, including ``least`` and ``greatest``."""
    length = to_micros(chart.window)
    starts = window_starts(col("_pane"), chart)
    moments = Moments.named("_pane").pooled()
    return (
        panes.withColumn("_start", explode(starts))
        .groupBy(*chart.keys, "_start")
        .agg(
            timestamp_micros("_start").alias("win_start"),
            timestamp_micros(col("_start") + length).alias("win_end"),
            moments.size.alias("sample_count"),
            moments.average.alias("moving_avg"),
            moments.stddev.alias("moving_stddev"),
            moments.least.alias("least"),
            moments.greatest.alias("greatest"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .drop("_start")
    )


def compute_sliding_baselines(
    readings: DataFrame, chart: Chart, **count_conditions: Column
) -> DataFrame:
    """Compute the baseline and control limits for each key and non-empty window.

    The statistics use finite values only. Each entry in ``count_conditions`` adds a column that
    counts the window's readings matching that condition.
    """
    panes = aggregate_panes(readings, chart, chart.pane, **count_conditions)
    windows = merge_panes_into_windows(panes, chart, *count_conditions).drop(
        "least", "greatest"
    )
    return windows.withColumns(control_limits(sigmas=chart.sigmas))


def compute_nonfinite_baselines(
    readings: DataFrame, chart: Chart, nan_as_zero: bool = False
) -> DataFrame:
    """Return windows containing NaN or infinity, with baselines including and excluding them.

    ``raw_avg`` and ``raw_stddev`` propagate non-finite values; ``nan_as_zero`` reports a NaN
    standard deviation as 0. ``finite_avg`` and ``finite_stddev`` are the baseline used by charts.
    """
    value = col(chart.value)
    infinity = float("inf")
    nan = float("nan")
    windows = compute_sliding_baselines(
        readings,
        chart,
        _nan=isnan(value),
        _above=value == infinity,
        _below=value == -infinity,
    )
    nonfinite_count = col("_nan") + col("_above") + col("_below")
    total_count = col("sample_count") + nonfinite_count
    raw_avg = (
        when(col("_above") == nonfinite_count, infinity)
        .when(col("_below") == nonfinite_count, -infinity)
        .otherwise(nan)
    )
    return windows.filter(nonfinite_count > 0).select(
        *chart.keys,
        "win_start",
        total_count.alias("sample_count"),
        nonfinite_count.alias("nonfinite_count"),
        raw_avg.alias("raw_avg"),
        when((total_count == 1) | lit(nan_as_zero), 0.0)
        .otherwise(nan)
        .alias("raw_stddev"),
        col("moving_avg").alias("finite_avg"),
        col("moving_stddev").alias("finite_stddev"),
    )


def with_anomaly_flags(df: DataFrame, chart: Chart) -> DataFrame:
    """Add control limits, z-score and anomaly flags to readings joined with a baseline."""
    return df.withColumns(
        {
            **control_limits(sigmas=chart.sigmas),
            **z_score_flag_columns(
                z_score(chart.value), chart.sigmas, chart.z_threshold
            ),
        }
    )


class BaselineScorer:
    """Score readings against the baselines that ``compute_sliding_baselines`` derives from them.

    A baseline includes the scored reading itself and any later readings in its window.
    """

    def __init__(
        self, windows: DataFrame, chart: Chart, salting: HotKeySalting | None = None
    ) -> None:
        self.windows = windows
        self.chart = chart
        self._hot = salting

    @classmethod
    def of(cls, readings: DataFrame, chart: Chart) -> BaselineScorer:
        """Build a scorer with lazy baselines, detecting hot keys eagerly for later salting."""
        bucketed_df = readings.withColumn(
            "win_start", floor_time(chart.time, chart.slide)
        )
        salting = HotKeySalting.of(
            bucketed_df, (*chart.keys, "win_start"), chart.identity
        )
        return cls(compute_sliding_baselines(readings, chart), chart, salting)

    @classmethod
    def stored(cls, readings: DataFrame, chart: Chart) -> BaselineScorer:
        """Build a scorer with materialised baselines.

        Small baselines are broadcast so that scoring does not shuffle the readings.
        """
        windows = materialise(compute_sliding_baselines(readings, chart), "baselines")
        if is_broadcastable(windows, copies=chart.overlap):
            return cls(broadcast(windows), chart)
        salting = HotKeySalting.of(
            windows, (*chart.keys, "win_start"), chart.identity, "sample_count"
        )
        return cls(windows, chart, salting)

    def score_in_windows(self, readings: DataFrame) -> DataFrame:
        """Return one row per reading and containing window, with baseline, limits and flags."""
        joined_df = self._attached(readings, BASELINE_COLUMNS)
        return with_anomaly_flags(
            joined_df.select(*readings.columns, inline("_windows")), self.chart
        )

    def score_pairs(self, exploded_df: DataFrame) -> DataFrame:
        """Like ``score_in_windows``, for a small subset of readings from ``explode_windows``."""
        join_keys = (*self.chart.keys, "win_start")
        windows = self.windows.select(*self.chart.keys, *BASELINE_COLUMNS)
        return with_anomaly_flags(
            join_summaries(exploded_df, windows, join_keys, self._hot), self.chart
        )

    def needed_by(self, exploded_df: DataFrame) -> BaselineScorer:
        """Return a scorer filtered to the windows referenced by ``exploded_df``.

        ``exploded_df`` comes from ``explode_windows`` and must be small enough to broadcast.
        """
        key_hash = xxhash64(*self.chart.keys, "win_start")
        required_keys = broadcast(exploded_df.select(key_hash.alias("_needed")))
        return BaselineScorer(
            self.windows.join(required_keys, key_hash == col("_needed"), "semi"),
            self.chart,
        )

    def score_in_newest_window(self, readings: DataFrame) -> DataFrame:
        """Score each reading once, against the latest window that contains it."""
        return with_anomaly_flags(
            self._joined_by_newest_window(readings, self.windows), self.chart
        )

    def with_z_scores(
        self, readings: DataFrame, output_col: str = "z_scores"
    ) -> DataFrame:
        """Add an array of each reading's z-scores, one per window that contains it."""

        def window_z_score(window: Column) -> Column:
            return z_score(self.chart.value, window.moving_avg, window.moving_stddev)

        joined_df = self._attached(readings, ("win_end", "moving_avg", "moving_stddev"))
        return joined_df.withColumn(
            output_col, transform("_windows", window_z_score)
        ).drop("_windows")

    def _joined_by_newest_window(
        self, readings: DataFrame, windows: DataFrame
    ) -> DataFrame:
        latest_start = floor_time(self.chart.time, self.chart.slide)
        join_keys = (*self.chart.keys, "win_start")
        return join_summaries(
            readings.withColumn("win_start", latest_start),
            windows,
            join_keys,
            self._hot,
        )

    def _attached(self, readings: DataFrame, fields: tuple[str, ...]) -> DataFrame:
        """Add ``_windows``, an array with the ``fields`` of each window containing the reading."""
        chart = self.chart
        window_spec = Window.partitionBy(*chart.keys).orderBy("win_start")
        overlapping = [
            lag("_fields", offset).over(window_spec) for offset in range(chart.overlap)
        ]
        windows = self.windows.withColumn("_fields", struct(*fields)).select(
            *chart.keys, "win_start", array(*overlapping).alias("_windows")
        )
        joined_df = self._joined_by_newest_window(readings, windows).drop("win_start")
        if chart.window % chart.slide:
            # The oldest window ends partway through the slide, so it may not contain the reading.
            containing_windows = F.filter(
                "_windows", lambda window: window.win_end > col(chart.time)
            )
            return joined_df.withColumn("_windows", containing_windows)
        return joined_df
