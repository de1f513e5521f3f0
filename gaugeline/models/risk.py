"""Daily alert probability per device, estimated by logistic regression on its alert history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    log,
    sequence,
    when,
)

from gaugeline.functions.columns import flag
from gaugeline.functions.times import utc_date
from gaugeline.operators.ordered import preceding_frame
from gaugeline.session import materialise

_RECENT_DAYS = (1, 3, 7, 28)
_FEATURES = [
    "log_odds",
    "log_days_quiet",
    *(f"share_of_{days}" for days in _RECENT_DAYS),
]


def build_device_day_features(alerts: DataFrame, end_date: date) -> DataFrame:
    """Build one row per device and day after its first alert, with features from prior days only."""
    device_window = Window.partitionBy("device_id").orderBy("risk_date")
    day = col("risk_date")
    alerted = col("alerted")
    history_window = preceding_frame(device_window)
    gap_end = coalesce(date_sub(lead(day).over(device_window), 1), lit(end_date))
    # Rows per device are bounded by the date range, regardless of its alert count.
    date_spine_df = (
        alerts.select("device_id", utc_date("event_time").alias("risk_date"))
        .filter(day <= end_date)
        .distinct()
        .withColumn("_days_quiet", datediff(gap_end, day))
        .withColumn("_days_on", explode(sequence(lit(0), "_days_quiet")))
        .select(
            "device_id",
            date_add(day, "_days_on").alias("risk_date"),
            flag(col("_days_on") == 0).alias("alerted"),
        )
    )
    # Laplace smoothing keeps the rate away from 0 and 1 for short histories.
    base_rate = (F.sum(alerted).over(history_window) + 1) / (
        count("*").over(history_window) + 2
    )
    last_alert = F.max(when(alerted == 1, day)).over(history_window)
    features_df = date_spine_df.withColumns(
        {
            "first_alert": F.min(day).over(history_window),
            "base_rate": base_rate,
            "log_odds": log(base_rate / (1 - base_rate)),
            "log_days_quiet": log(datediff(day, last_alert)),
            **{
                f"share_of_{days}": F.sum(alerted).over(
                    device_window.rowsBetween(-days, -1)
                )
                / days
                for days in _RECENT_DAYS
            },
        }
    )
    return features_df.filter(col("first_alert").isNotNull())


def predict_alert_risk(
    alerts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Train on the days before ``start_date`` and score each day from then through ``end_date``.

    Only devices that alerted before ``start_date`` are scored. Unless the training data contains
    both classes, no model is fit and the risk falls back to the device's historical alert rate.
    """
    features_df = materialise(
        build_device_day_features(alerts, end_date), "device-days"
    )
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )
    train_df = assembled_df.filter(col("risk_date") < start_date)
    scoring_df = assembled_df.filter(
        (col("risk_date") >= start_date) & (col("first_alert") < start_date)
    )
    if train_df.agg(F.min("alerted") < F.max("alerted")).first()[0]:
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="alerted",
            predictionCol="risk",
            regParam=1e-3,
            tol=1e-4,
        )
        scoring_df = regression.fit(train_df).transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("risk", col("base_rate"))
    return scoring_df.select("device_id", "risk_date", "alerted", "risk")
