"""Detect sustained level shifts by binary segmentation of each series' per-minute means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    get,
    inline,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from gaugeline.operators.series import compute_minute_means
from gaugeline.session import get_parallelism
from gaugeline.settings import SERIES_KEYS

# Relative tolerance within which two gains are treated as tied.
_TIE_TOLERANCE = 1e-12


def detect_level_segments(readings: DataFrame, min_points: int = 5) -> DataFrame:
    """Return one row per constant-level segment, numbered chronologically from 1.

    Readings are pre-aggregated to one point per minute, so the number of points per series is
    bounded by the time range, regardless of reading volume.
    """

    @pandas_udf("array<int>")
    def find_segment_starts(levels: pd.Series) -> pd.Series:
        return levels.map(
            lambda series: [
                0,
                *sorted(_find_change_points(np.asarray(series), min_points)),
            ]
        )

    def build_segment(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1), F.size("points"))
        levels = F.slice("points", start + 1, end - start)["mean_value"]
        total = aggregate(levels, lit(0.0), lambda acc, level: acc + level)
        return struct(
            (index + 1).alias("segment_no"),
            get("points", start)["minute_start"].alias("first_minute"),
            get("points", end - 1)["minute_start"].alias("last_minute"),
            (end - start).cast("bigint").alias("points"),
            (total / (end - start)).alias("level_value"),
        )

    return (
        compute_minute_means(readings)
        .repartition(get_parallelism(readings.sparkSession), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct("minute_start", "mean_value"))).alias(
                "points"
            )
        )
        .withColumn("starts", find_segment_starts("points.mean_value"))
        .select(*SERIES_KEYS, inline(transform("starts", build_segment)))
    )


def _find_change_points(levels: np.ndarray, min_points: int) -> list[int]:
    """Return the indices at which new segments start.

    A split is accepted only if its gain exceeds the Schwarz (BIC) penalty, 2 * variance * ln N.
    """
    if levels.min() == levels.max():
        return []
    penalty = 2 * levels.var(ddof=1) * np.log(len(levels))
    change_points, pending = [], [(0, len(levels))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        if not len(left_sizes):
            continue
        cusum = np.cumsum(levels[start:end] - levels[start:end].mean())[left_sizes - 1]
        gain = cusum**2 * size / (left_sizes * (size - left_sizes))
        if gain.max() > penalty:
            split = start + int(
                left_sizes[np.argmax(gain >= gain.max() * (1 - _TIE_TOLERANCE))]
            )
            change_points.append(split)
            pending += [(start, split), (split, end)]
    return change_points
