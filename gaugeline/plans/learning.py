"""Machine learning queries: isolation forests, fault classification, forecasting and clustering."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.columns import all_of, is_finite
from gaugeline.functions.detectors import rounded_z_score
from gaugeline.functions.times import HOUR, floor_time
from gaugeline.models.clusters import compute_series_features, assign_clusters
from gaugeline.models.detection import Detectors
from gaugeline.models.faults import classify_faults
from gaugeline.models.forecast import forecast_next
from gaugeline.models.forest import (
    FLAG,
    SCORE,
    Forest,
    ForestFolder,
    fit_and_flag,
    flag_per_group,
)
from gaugeline.models.risk import predict_alert_risk
from gaugeline.models.sampling import draw_samples
from gaugeline.operators.baselines import BaselineScorer
from gaugeline.operators.multivariate import standardise_points
from gaugeline.operators.tuning import count_detector_hits, join_labels
from gaugeline.plans.inputs import (
    FEED_CUTOFF,
    HISTORY_CUTOFF,
    MULTIVARIATE_METRICS,
    is_usable,
    read_known_device_alerts,
    read_store_inserts,
    read_usable_readings,
)
from gaugeline.plans.replay import ReplayWorkspace
from gaugeline.session import materialise, new_scratch_path
from gaugeline.settings import DEFAULT_FOREST, DEVICE_CHART, SERIES_KEYS
from gaugeline.sources.tables import read_table, stream_table
from gaugeline.streaming.forests import refitting_job, score_log
from gaugeline.streaming.runner import running

FEATURES = ("metric_value", "z_score")


def forest_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of 256 readings for each of a forest's 100 trees."""
    readings = read_usable_readings(spark, data_dir).select(
        "reading_id", *SERIES_KEYS, "metric_value"
    )
    return draw_samples(readings, ("reading_id",), DEFAULT_FOREST)


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit an isolation forest on the stored values and z-scores, save it, and return its nodes.

    The root of each tree is node 1, and node k has children 2k and 2k + 1. Leaves have no feature
    or threshold.
    """
    training_df = read_store_inserts(spark, data_dir).filter(
        all_of(map(is_finite, FEATURES))
    )
    path = model_path or new_scratch_path(spark, "forest")
    model_store = ForestFolder(spark, path)
    model_store.save(Forest.fit(training_df, FEATURES, ("insert_id",), DEFAULT_FOREST))
    return model_store.nodes()


def isolation_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one isolation forest per metric and flag the most anomalous 5% of its readings.

    Metrics have different units, so a single forest would mostly flag the rare metrics. The
    features are the value and its z-score in the latest window of its series.
    """
    readings = read_usable_readings(spark, data_dir)
    scorer = BaselineScorer.of(readings, DEVICE_CHART)
    scored_df = scorer.score_in_newest_window(
        read_usable_readings(spark, data_dir, spread=True)
    )
    features_df = scored_df.select(
        "reading_id", "metric_name", *FEATURES, rounded_z_score().alias("_settled_z")
    )
    feature_cols = ("metric_value", "_settled_z")
    flagged_df = flag_per_group(
        features_df,
        ("metric_name",),
        feature_cols,
        ("reading_id",),
        DEFAULT_FOREST,
        counted=readings,
    )
    return flagged_df.drop("_settled_z")


def cross_metric_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous temperature and voltage combinations with one fleet-wide isolation forest.

    Both metrics are standardised per device so that devices are comparable.
    """
    key_cols = ("device_id", "event_time")
    feature_cols = [f"{name}_z" for name in MULTIVARIATE_METRICS]
    points = standardise_points(
        read_usable_readings(spark, data_dir), MULTIVARIATE_METRICS
    )
    points = materialise(points.select(*key_cols, *feature_cols), "joint-points")
    return fit_and_flag(points, feature_cols, key_cols, DEFAULT_FOREST)


def frozen_forest_stream(
    spark: SparkSession, data_dir: str, cut: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Fit and save a forest on stored rows before ``cut``, then score the whole store as a stream.

    The model is never refitted, so a normal batch may have no flags and an anomalous batch may have
    far more than 5% flagged.
    """
    workspace = ReplayWorkspace(spark, data_dir, "frozen-forest")
    is_training = col("event_time") < cut
    training_df = read_store_inserts(spark, data_dir).filter(is_training)
    model_store = ForestFolder(spark, workspace.path("model"))
    model_store.save(Forest.fit(training_df, FEATURES, ("insert_id",), DEFAULT_FOREST))
    flagged_df = model_store.load().flag(
        stream_table(spark, data_dir, "sensor_metrics")
    )
    predictions = flagged_df.select(
        "insert_id", is_training.alias("is_training"), SCORE, FLAG
    )
    return workspace.drained(predictions)


def microbatch_forest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings in one micro-batch per arrival hour, fitting a new forest to flag each batch.

    Z-scores are computed per metric within the batch. The top 5% of each batch by anomaly score is
    flagged, even if the batch has no real anomalies.
    """
    workspace = ReplayWorkspace(spark, data_dir, "refitted-forest")
    run_config = replace(workspace.run, once=False)
    feed = workspace.readings_feed()
    scores = score_log(spark, workspace.path("scores"))
    readings = feed.subscribe(run_config, whole_deliveries=True).filter(is_usable())
    with running(refitting_job(readings, scores, run_config)) as (query,):
        for _ in feed.deliver_by_period(
            read_table(spark, data_dir, "device_readings"), HOUR
        ):
            query.processAllAvailable()
    batch_hour = floor_time("received_at", HOUR).alias("batch_hour")
    return scores.read().select("reading_id", batch_hour, "z_score", SCORE, FLAG)


def detector_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detector's hit rate by labelled fault type, and its false positive rate.

    A reading counts as flagged if any window of its series flags it. Returns one row per fault type
    and detector, plus an ``ANY`` row for all detectors combined.
    """
    readings = read_usable_readings(spark, data_dir, spread=True)
    labelled_df = join_labels(readings, read_table(spark, data_dir, "reading_labels"))
    return count_detector_hits(Detectors(readings, DEVICE_CHART).flag(labelled_df))


def fault_kind_classifier(
    spark: SparkSession, data_dir: str, cut: datetime = FEED_CUTOFF
) -> DataFrame:
    """Train a classifier on labels before ``cut`` and predict the fault type of each later reading.

    The features describe the shape of the series around a reading. Later labels are returned with
    the predictions but are never used for training.
    """
    labels = read_table(spark, data_dir, "reading_labels")
    return classify_faults(
        read_usable_readings(spark, data_dir), labels, col("event_time") < cut
    )


def next_reading_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = FEED_CUTOFF
) -> DataFrame:
    """Forecast each reading from ``cut`` onwards, so cyclic signals can be charted by residuals.

    The model is trained on data before ``cut`` and uses only the previous ten readings as features.
    """
    return forecast_next(read_usable_readings(spark, data_dir), col("event_time") < cut)


def device_alert_risk(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_CUTOFF.date(),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Predict each known device's daily alert probability over a period, with the actual outcome.

    The model is trained on data before the period. Each day's prediction uses only earlier alerts.
    """
    return predict_alert_risk(
        read_known_device_alerts(spark, data_dir), first_day, last_day
    )


def series_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into four clusters with similar behaviour that could share chart settings.

    The features are a series' noise level relative to its metric and its reading-to-reading
    variation. A series must be non-constant and have at least 30 readings.
    """
    return assign_clusters(
        compute_series_features(read_usable_readings(spark, data_dir))
    )
