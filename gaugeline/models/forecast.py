"""One-step-ahead forecasts from a robust autoregressive model shared by all series.

A forecast is the median of the last three values plus a learned linear combination of the last
ten, each centred on that median and clipped so that spikes do not propagate. Scaling by the median
absolute step lets one model serve metrics of any unit.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import array_median, all_not_null
from gaugeline.operators.ordered import OrderedGroups
from gaugeline.session import materialise
from gaugeline.settings import SERIES_KEYS, SERIES_ORDER

NUM_LAGS = 10
_CLIP_STEPS = 3.0


def forecast_next(readings: DataFrame, is_training: Column) -> DataFrame:
    """Train on the readings matching ``is_training`` and forecast the rest.

    Readings with fewer than ten preceding values in their series are dropped.
    """
    series = OrderedGroups(readings, SERIES_KEYS, SERIES_ORDER)
    lag_names = [f"back_{lag}" for lag in range(1, NUM_LAGS + 1)]
    lag_cols = [col(name) for name in lag_names]
    abs_diffs = [F.abs(newer - older) for newer, older in pairwise(lag_cols)]
    anchor, scale = col("anchor"), col("scale")

    def scale_and_clip(value: Column) -> Column:
        scaled = zeroifnull(try_divide(value - anchor, scale))
        return least(greatest(scaled, lit(-_CLIP_STEPS)), lit(_CLIP_STEPS))

    features_df = materialise(
        series.with_lags("metric_value", lag_names)
        .rejoined()
        .filter(all_not_null(lag_names[-1]))
        .withColumn("anchor", array_median(array(*lag_cols[:3])))
        # If the last two values are equal, the series is stuck: a scale of 0 repeats that value.
        .withColumn(
            "scale",
            when(abs_diffs[0] > 0, array_median(array(*abs_diffs))).otherwise(0.0),
        ).select(
            "reading_id",
            "metric_value",
            lag_cols[0].alias("previous_value"),
            is_training.alias("is_training"),
            anchor,
            scale,
            scale_and_clip(col("metric_value")).alias("label"),
            *(scale_and_clip(col(name)).alias(name) for name in lag_names),
        ),
        "forecast-examples",
    )
    weights = _fit_ridge(
        features_df.filter(col("is_training") & (scale > 0)), lag_names
    )
    forecast = anchor + scale * sum(
        weight * col(name) for name, weight in zip(lag_names, weights)
    )
    return features_df.filter("NOT is_training").select(
        "reading_id",
        "metric_value",
        "previous_value",
        forecast.alias("forecast"),
        (col("metric_value") - forecast).alias("residual"),
    )


def _fit_ridge(train_df: DataFrame, feature_cols: list[str]) -> list[float]:
    """Fit a ridge regression with no intercept in a single pass and return its coefficients."""
    if train_df.filter(col("label") != 0).isEmpty():
        return [0.0] * len(feature_cols)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    regression = GeneralizedLinearRegression(fitIntercept=False, regParam=1e-3)
    return regression.fit(assembled_df).coefficients.toArray().tolist()
