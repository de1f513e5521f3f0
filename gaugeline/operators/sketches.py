"""Approximate aggregations using mergeable sketches, whose shuffle size does not grow with row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from gaugeline.functions.times import HOUR, explode_periods, floor_time, utc_date

# Cumulative probabilities of the normal distribution at -3, 0 and +3 sigma.
THREE_SIGMA_QUANTILES = {
    "lower_limit": 0.00135,
    "median_value": 0.5,
    "upper_limit": 0.99865,
}


def estimate_quantile_limits(
    readings: DataFrame, rank_error: float = 0.00005
) -> DataFrame:
    """Estimate distribution-free limits per metric and day, within ``rank_error`` of the true ranks."""
    probabilities = list(THREE_SIGMA_QUANTILES.values())
    estimates = percentile_approx(
        "metric_value", probabilities, math.ceil(1 / rank_error)
    )
    return readings.groupBy(
        "metric_name", utc_date("event_time").alias("reading_date")
    ).agg(
        count("*").alias("readings"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(THREE_SIGMA_QUANTILES)
        ),
    )


def estimate_active_devices(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct devices per metric and hour, day and month using HyperLogLog.

    Sketches are built once per hour and unioned for longer periods. The default ``lg_config_k``
    (log2 of the register count) gives a standard error of 0.8%.
    """
    hourly_sketches = readings.groupBy(
        "metric_name", floor_time("event_time", HOUR).alias("hour")
    ).agg(
        count("*").alias("readings"),
        # Hash the device ID first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("device_id"), lg_config_k).alias("sketch"),
    )
    return (
        hourly_sketches.select("*", explode_periods("hour"))
        .groupBy("grain", "metric_name", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
    )


def find_heavy_hitter_devices(
    readings: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find devices that sent at least ``min_share`` of an hour's readings, using a frequent-items sketch.

    Counts are accurate to within ``max_error`` of the hour's readings. There are no false
    negatives, and false positives fall short of ``min_share`` by at most twice ``max_error``.
    """
    # The sketch's relative error is at most 3.5 divided by its number of counters.
    num_counters = math.ceil(3.5 / max_error)
    max_candidates = math.ceil(1 / (min_share - 2 * max_error))
    top_k = call_function(
        "approx_top_k", col("device_id"), lit(max_candidates), lit(num_counters)
    )
    return (
        readings.groupBy(floor_time("received_at", HOUR).alias("received_hour"))
        .agg(top_k.alias("heaviest"), count("*").alias("hour_readings"))
        .select(
            "received_hour",
            inline("heaviest").alias("device_id", "estimated_readings"),
            "hour_readings",
        )
        .filter(
            col("estimated_readings") >= (min_share - max_error) * col("hour_readings")
        )
    )
