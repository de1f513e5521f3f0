"""Historical analytics over the metrics store.

All functions expect the store's current rows, filtered to finite values.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    year,
)

from gaugeline.functions.columns import alias_columns, all_not_null
from gaugeline.functions.detectors import z_score_flag_columns, z_score
from gaugeline.functions.moments import Moments
from gaugeline.functions.times import (
    HOUR,
    MICROSECOND,
    explode_periods,
    floor_time,
    shift_time,
    utc_date,
)
from gaugeline.operators.frames import with_frame_baseline
from gaugeline.operators.ordered import OrderedGroups
from gaugeline.operators.relational import join_summaries, materialise_for_join
from gaugeline.session import materialise
from gaugeline.settings import SERIES_KEYS

# Join keys of the historical baselines, most specific first.
_BASELINE_KEYS = {"device": SERIES_KEYS, "metric": ("metric_name",)}


def compute_rolling_statistics(
    history: DataFrame, length: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute per-series statistics over the trailing ``length``, including the current row."""
    points = history.select("metric_name", "device_id", "event_time", "metric_value")
    rolling_stats = with_frame_baseline(
        points, points, SERIES_KEYS, shift_time("event_time", MICROSECOND), length
    )
    return rolling_stats.toDF(
        *points.columns, "rolling_count", "rolling_avg", "rolling_stddev"
    )


def compute_time_rollups(history: DataFrame) -> DataFrame:
    """Roll up device-hour aggregates into hourly, daily and monthly statistics per metric."""
    pooled_moments = Moments.named("_hour").pooled()
    return (
        history.groupBy(*SERIES_KEYS, floor_time("event_time", HOUR).alias("hour"))
        .agg(
            *alias_columns(Moments.of("metric_value").columns("_hour")),
            count_if(col("is_spc_anomaly") == 1).alias("flagged"),
        )
        .select("*", explode_periods("hour"))
        .groupBy("grain", "metric_name", "period_start")
        .agg(
            pooled_moments.size.alias("readings"),
            count_distinct("device_id").alias("devices"),
            pooled_moments.average.alias("mean_value"),
            pooled_moments.stddev.alias("stddev_value"),
            pooled_moments.least.alias("min_value"),
            pooled_moments.greatest.alias("max_value"),
            F.sum("flagged").alias("flagged"),
        )
    )


def compute_monthly_drift(history: DataFrame) -> DataFrame:
    """Compute each metric's month-over-month mean shift and exact Kolmogorov-Smirnov distance."""
    group_keys = ("metric_name", "yyyymm")
    value = col("metric_value")
    is_current = col("_months_on") == 0
    month = add_months(utc_date("event_time"), col("_months_on"))
    # Each value is used in two comparisons: its own month's and the next month's.
    value_counts = materialise(
        history.withColumn("_months_on", explode(lit([0, 1])))
        .groupBy(
            "metric_name", (year(month) * 100 + F.month(month)).alias("yyyymm"), value
        )
        .agg(
            count_if(is_current).alias("_now"), count_if(~is_current).alias("_before")
        ),
        "value-counts",
    )
    current_count = col("_now")
    previous_count = col("_before")
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum(current_count).alias("readings"),
        F.sum(previous_count).alias("previous_readings"),
        (
            try_divide(F.sum(current_count * value), F.sum(current_count))
            - try_divide(F.sum(previous_count * value), F.sum(previous_count))
        ).alias("mean_shift"),
    )
    cumulative = OrderedGroups(
        value_counts, group_keys, ("metric_value",)
    ).with_running(
        _now_at_most=(F.sum, current_count), _before_at_most=(F.sum, previous_count)
    )
    current_cdf = try_divide("_now_at_most", "readings")
    cdf_diff = current_cdf - try_divide("_before_at_most", "previous_readings")
    return (
        join_summaries(cumulative, materialise_for_join(totals), group_keys)
        .groupBy(*group_keys, "readings", "previous_readings")
        .agg(
            F.max("mean_shift").alias("mean_shift"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
        .filter(all_not_null("ks_distance"))
    )


class HistoricalBaselines:
    """Static means and standard deviations for each series and metric with enough history."""

    def __init__(self, history: DataFrame, min_values: int = 30) -> None:
        moments = alias_columns(Moments.of("metric_value").columns("_series"))
        series_moments = materialise(
            history.groupBy(*SERIES_KEYS).agg(*moments), "series-moments"
        )
        pooled_moments = Moments.named("_series").pooled()
        self._tables = {}
        for basis, keys in _BASELINE_KEYS.items():
            baselines = series_moments.groupBy(*keys).agg(
                pooled_moments.size.alias("_values"),
                pooled_moments.average.alias(f"_{basis}_avg"),
                pooled_moments.stddev.alias(f"_{basis}_stddev"),
            )
            eligible_baselines = baselines.filter(col("_values") >= min_values)
            self._tables[basis] = materialise_for_join(
                eligible_baselines.drop("_values")
            )

    def score(self, readings: DataFrame) -> DataFrame:
        """Score each batch or streaming reading against its most specific available baseline."""
        joined = readings
        for basis, keys in _BASELINE_KEYS.items():
            joined = join_summaries(joined, self._tables[basis], keys)
        basis_candidates = [
            when(all_not_null(f"_{basis}_avg"), basis) for basis in _BASELINE_KEYS
        ]
        return joined.select(
            *readings.columns,
            coalesce(*basis_candidates, lit("none")).alias("basis"),
            coalesce(*(f"_{basis}_avg" for basis in _BASELINE_KEYS)).alias(
                "historical_avg"
            ),
            coalesce(*(f"_{basis}_stddev" for basis in _BASELINE_KEYS)).alias(
                "historical_stddev"
            ),
        ).withColumns(
            z_score_flag_columns(
                z_score("metric_value", "historical_avg", "historical_stddev")
            )
        )
