"""In-control limits by sigma clipping: drop out-of-limit values and recompute until convergence."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from gaugeline.functions.columns import build_schema_string
from gaugeline.functions.detectors import control_limits
from gaugeline.functions.moments import mean_of, stddev_of
from gaugeline.operators.groups import SkewSplitGroups
from gaugeline.operators.relational import (
    join_summaries,
    broadcast_if_small,
    materialise_for_join,
)
from gaugeline.session import materialise
from gaugeline.settings import SERIES_KEYS, SIGMAS

_RESULT_COLUMNS = {
    "device_id": "string",
    "metric_name": "string",
    "rounds": "int",
    "kept": "bigint",
    "removed": "bigint",
    "center": "double",
    "sigma": "double",
}


def compute_trimmed_limits(readings: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return each series' converged control limits, iteration count and kept and removed counts.

    A series that fits in one task is trimmed in memory in a single pass over the data. Larger
    series need one distributed aggregation per iteration.
    """
    series = SkewSplitGroups(readings.select(*SERIES_KEYS, "metric_value"), SERIES_KEYS)

    def trim_series_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        values_by_series = pdf.groupby(list(SERIES_KEYS), sort=False)["metric_value"]
        trimmed = [
            (*key, *_trim_values(group.to_numpy(), sigmas))
            for key, group in values_by_series
        ]
        return pd.DataFrame(trimmed, columns=list(_RESULT_COLUMNS))

    limits = series.bundled(series.short).applyInPandas(
        trim_series_batch, build_schema_string(_RESULT_COLUMNS)
    )
    if series.has_long:
        limits = limits.unionByName(
            _trim_long_series(materialise(series.long, "long-series"), sigmas)
        )
    return limits.withColumns(control_limits("center", "sigma", sigmas))


def _trim_values(
    values: np.ndarray, sigmas: float
) -> tuple[int, int, int, float, float]:
    inliers = values
    for iteration in count():
        is_constant = inliers.min() == inliers.max()
        center, sigma = (
            (inliers[0], 0.0) if is_constant else (inliers.mean(), inliers.std(ddof=1))
        )
        within_limits = np.abs(inliers - center) <= sigmas * sigma
        if within_limits.all():
            return iteration, len(inliers), len(values) - len(inliers), center, sigma
        inliers = inliers[within_limits]


def _trim_long_series(readings: DataFrame, sigmas: float) -> DataFrame:
    """Trim large series by narrowing two bounds per iteration, as inliers always form an interval."""
    value = col("metric_value")
    margin = sigmas * col("sigma")
    center = col("center")
    initial_aggs = [
        F.count("*").alias("total"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    bounds = materialise_for_join(readings.groupBy(*SERIES_KEYS).agg(*initial_aggs))
    has_converged = (col("least") >= center - margin) & (
        col("greatest") <= center + margin
    )
    converged_dfs = []
    for iteration in count():
        inliers = join_summaries(readings, bounds, SERIES_KEYS).where(
            value.between(col("low"), col("high"))
        )
        summary = inliers.groupBy(*SERIES_KEYS, "total").agg(
            F.count("*").alias("kept"),
            mean_of(value).alias("center"),
            stddev_of(value).alias("sigma"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        summary = materialise(summary, "trimming")
        trim_stats = {"rounds": lit(iteration), "removed": col("total") - col("kept")}
        converged_dfs.append(
            summary.where(has_converged)
            .withColumns(trim_stats)
            .select(*_RESULT_COLUMNS)
        )
        next_bounds = summary.where(~has_converged).select(
            *SERIES_KEYS,
            "total",
            greatest("least", center - margin).alias("low"),
            least("greatest", center + margin).alias("high"),
        )
        if next_bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        bounds = broadcast_if_small(next_bounds)
