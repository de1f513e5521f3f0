"""Tests that models are free of target leakage."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from gaugeline.models.faults import classify_faults
from gaugeline.models.forecast import forecast_next
from gaugeline.models.risk import predict_alert_risk
from gaugeline.plans.inputs import (
    FEED_CUTOFF,
    read_known_device_alerts,
    read_usable_readings,
)
from gaugeline.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.small_tables import at, create_series_df


@pytest.fixture
def readings(session, datasets):
    return read_usable_readings(session, datasets["sf0.001"])


def test_fault_predictions_are_independent_of_held_out_labels_and_partitioning(
    session, datasets, readings
):
    labels_df = read_table(session, datasets["sf0.001"], "reading_labels")
    is_training = col("event_time") < FEED_CUTOFF
    training_labels_df = labels_df.join(
        readings.where(is_training), "reading_id", "left_semi"
    )
    with_all_labels = (
        classify_faults(readings, labels_df, is_training).drop("fault_kind").toArrow()
    )
    session.conf.set("spark.sql.shuffle.partitions", "5")
    with_training_labels = classify_faults(
        readings, training_labels_df, is_training
    ).drop("fault_kind")
    assert_same_rows(with_all_labels, with_training_labels)


def test_fault_classifier_supports_over_100_classes(session):
    readings_df = create_series_df(
        session, [(at(minute), minute % 7) for minute in range(130)]
    )
    labels_df = readings_df.selectExpr("reading_id", "string(reading_id) AS fault_kind")
    predictions_df = classify_faults(
        readings_df, labels_df, col("event_time") < at(120)
    )
    assert predictions_df.where("int(predicted_kind) < 120").count() == 10


def test_forecast_is_independent_of_current_and_future_values(readings):
    is_perturbed = col("event_time") >= at(60)
    perturbed_df = readings.withColumn(
        "metric_value", col("metric_value") + is_perturbed.cast("int")
    )
    original_forecasts, perturbed_forecasts = (
        forecast_next(df, col("event_time") < FEED_CUTOFF).toPandas()
        for df in (readings, perturbed_df)
    )
    same_history = original_forecasts.merge(
        perturbed_forecasts, on=["reading_id", "previous_value"]
    )
    assert (same_history.metric_value_x != same_history.metric_value_y).any()
    assert list(same_history.forecast_x) == pytest.approx(list(same_history.forecast_y))


def test_risk_is_independent_of_same_day_and_future_alerts(session, datasets):
    alerts_df = read_known_device_alerts(session, datasets["sf0.01"])
    with_all_alerts, with_past_alerts = (
        predict_alert_risk(df, date(2024, 2, 1), date(2024, 2, 29))
        .where("risk_date <= '2024-02-10'")
        .drop("alerted")
        for df in (alerts_df, alerts_df.where("event_time < '2024-02-10'"))
    )
    assert_same_rows(with_all_alerts, with_past_alerts)
