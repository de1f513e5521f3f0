"""Per-series analysis: resampling, stuck-value detection and linear trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    regr_slope,
    row_number,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import flag
from gaugeline.functions.moments import mean_of
from gaugeline.functions.times import HOUR, MINUTE, elapsed, floor_time, to_micros
from gaugeline.operators.control_charts import with_spec_limits
from gaugeline.operators.ordered import (
    BLOCK_COLUMN,
    IS_OWN_COLUMN,
    OrderedGroups,
    cumulative_frame,
)
from gaugeline.operators.relational import (
    join_summaries,
    get_latest_per_key,
    materialise_for_join,
)
from gaugeline.settings import SERIES_KEYS


def compute_minute_means(readings: DataFrame) -> DataFrame:
    """Return the reading count and mean value per series and minute."""
    return readings.groupBy(
        *SERIES_KEYS, floor_time("event_time", MINUTE).alias("minute_start")
    ).agg(count("*").alias("readings"), mean_of("metric_value").alias("mean_value"))


def resample_to_minute_grid(readings: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Return per-minute means, linearly interpolating gaps of up to ``max_gap_minutes``."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("minute_start")
    mean = col("mean_value")
    step = col("_step")
    distance = col("_distance")
    minutes_to_next = elapsed(
        "minute_start", lead("minute_start").over(series_window), MINUTE
    )
    fill_count = when(distance <= max_gap_minutes + 1, distance - 1).otherwise(0)
    is_filled = step > 0
    return (
        compute_minute_means(readings)
        .withColumns(
            {
                "_distance": minutes_to_next.cast("bigint"),
                "_next": lead(mean).over(series_window),
            }
        )
        .withColumn("_step", explode(sequence(lit(0), fill_count)))
        .select(
            *SERIES_KEYS,
            timestamp_micros(
                unix_micros("minute_start") + step * to_micros(MINUTE)
            ).alias("minute_start"),
            when(is_filled, 0).otherwise(col("readings")).alias("readings"),
            (mean + zeroifnull((col("_next") - mean) * step / distance)).alias(
                "grid_value"
            ),
            is_filled.alias("is_filled"),
        )
    )


def find_constant_runs(readings: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` equal values, deduplicating resent readings.

    Run segments are first found within each block. Only segments at a block boundary can continue
    in an adjacent block, so at most two per block need to be merged across blocks.
    """
    order_cols = ("event_time", "reading_id", "metric_value")
    series = OrderedGroups(
        readings.select(*SERIES_KEYS, *order_cols), SERIES_KEYS, order_cols
    )
    # All steps share one sort. The padding row copied from the next block sorts last, even on ties.
    block_window = series.window.orderBy(*order_cols, desc(IS_OWN_COLUMN))
    event_time = col("event_time")
    value = col("metric_value")
    position = col("_position")

    def get_segment_start_value(column: Column) -> Column:
        is_segment_start = ~value.eqNullSafe(col("_previous"))
        return last(when(is_segment_start, column), ignorenulls=True).over(
            cumulative_frame(block_window)
        )

    window_columns = {
        "_previous": lag(value).over(block_window),
        "_following": lead(value).over(block_window),
        "_position": row_number().over(block_window),
    }
    # The last row of a segment summarises it, so no task needs a hash table of its segments.
    segments = (
        series.shared_out(series.padded(after=1), BLOCK_COLUMN)
        .withColumn(
            "_is_resent", event_time.eqNullSafe(lead(event_time).over(block_window))
        )
        .filter(col(IS_OWN_COLUMN) & ~col("_is_resent"))
        .withColumns(window_columns)
        .select(
            *SERIES_KEYS,
            BLOCK_COLUMN,
            "_following",
            "_position",
            get_segment_start_value(position).alias("_first"),
            get_segment_start_value(event_time).alias("started_at"),
            event_time.alias("ended_at"),
            get_segment_start_value(value).alias("stuck_value"),
        )
        .filter(~col("stuck_value").eqNullSafe(col("_following")))
        .withColumn("readings", position - col("_first") + 1)
        .withColumn("_at_edge", (col("_first") == 1) | col("_following").isNull())
        .filter(col("_at_edge") | (col("readings") >= min_length))
    )

    # Boundary segments are merged per series; interior segments stay partitioned by block.
    merge_keys = (*SERIES_KEYS, "_place")
    merge_window = Window.partitionBy(*merge_keys).orderBy("started_at")
    continues_run = (col("_first") == 1) & (
        lag("stuck_value").over(merge_window) == col("stuck_value")
    )
    is_last = col("_at_edge") & lead("started_at").over(merge_window).isNull()
    return (
        segments.withColumn("_place", when(~col("_at_edge"), col(BLOCK_COLUMN)))
        .withColumns({"_starts": 1 - flag(continues_run), "_is_last": is_last})
        .withColumn("_run", F.sum("_starts").over(cumulative_frame(merge_window)))
        .groupBy(*merge_keys, "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("readings").alias("readings"),
            bool_or("_is_last").alias("is_ongoing"),
        )
        .filter(col("readings") >= min_length)
        .drop("_place", "_run")
    )


def estimate_time_to_limit(
    readings: DataFrame, specs: DataFrame, min_timestamps: int = 10
) -> DataFrame:
    """Fit a least-squares trend per series and estimate the hours until it reaches a spec limit."""
    time_stats = readings.groupBy(*SERIES_KEYS).agg(
        count_distinct("event_time").alias("_instants"),
        F.max("event_time").alias("last_time"),
    )
    # Measuring hours from the last reading keeps them small and makes the intercept the forecast.
    hours = col("_hours")
    value = col("metric_value")
    slope = col("slope_per_hour")
    trends = (
        join_summaries(readings, materialise_for_join(time_stats), SERIES_KEYS)
        .withColumn("_hours", elapsed("last_time", "event_time", HOUR))
        .groupBy(*SERIES_KEYS, "last_time")
        .agg(
            count("*").alias("readings"),
            when(F.min(value) < F.max(value), regr_slope(value, hours))
            .otherwise(0.0)
            .alias("slope_per_hour"),
            mean_of(value).alias("_mean"),
            avg(hours).alias("_hours"),
            F.max("_instants").alias("_instants"),
        )
        .filter(col("_instants") >= min_timestamps)
        .withColumn("fitted_value", col("_mean") - slope * hours)
    )
    spec_limit = when(slope > 0, col("usl")).when(slope < 0, col("lsl"))
    hours_remaining = try_divide(spec_limit - col("fitted_value"), slope)
    return with_spec_limits(trends, specs).select(
        *SERIES_KEYS,
        "readings",
        "slope_per_hour",
        "last_time",
        "fitted_value",
        spec_limit.alias("spec_limit"),
        when(hours_remaining < 0, 0.0)
        .otherwise(hours_remaining)
        .alias("hours_to_limit"),
    )
