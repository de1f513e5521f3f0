"""Idempotent jobs that update the metrics store and the alerts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugeline.functions.columns import all_of, is_finite, all_not_null
from gaugeline.functions.detectors import control_limits
from gaugeline.functions.payloads import ANOMALY_FORMAT
from gaugeline.models.detection import READING_WINDOW_KEY, score_candidate_pairs
from gaugeline.operators.alerts import build_alert_rows
from gaugeline.operators.baselines import BaselineScorer
from gaugeline.operators.decoding import decode
from gaugeline.operators.relational import get_latest_per_key
from gaugeline.session import materialise
from gaugeline.settings import (
    DEFAULT_FOREST,
    FLEET_CHART,
    SERIES_KEYS,
    Chart,
    ForestSettings,
)
from gaugeline.sources.alerts_table import AlertsTable
from gaugeline.sources.folders import scratch_tables
from gaugeline.sources.metrics_store import STORE_KEY, MetricsStore, to_store_rows

ALERT_KEY_COLUMNS = ("anomaly_type", "event_time", *SERIES_KEYS)


def upsert_readings(
    store: MetricsStore, readings: DataFrame, chart: Chart = FLEET_CHART
) -> DataFrame:
    """Score each reading in its latest window and upsert it, rewriting only affected partitions.

    Returns the whole store with each row's ``outcome``: ``kept``, ``replaced`` or ``inserted``.
    """
    scored_df = BaselineScorer.stored(readings, chart).score_in_newest_window(readings)
    upsert_result = store.upsert(to_store_rows(scored_df, "reading_id"))

    join_keys = list(STORE_KEY)
    existing_df = upsert_result.before.select(
        *join_keys, lit("replaced").alias("outcome")
    )
    outcomes_df = (
        upsert_result.written.select(*join_keys)
        .join(existing_df, join_keys, "left")
        .fillna("inserted", "outcome")
    )
    rewritten_df = store.read(upsert_result.partitions).join(
        outcomes_df, join_keys, "left"
    )
    unchanged_df = store.read(set(store.partitions()) - set(upsert_result.partitions))
    return rewritten_df.unionByName(unchanged_df, allowMissingColumns=True).fillna(
        "kept", "outcome"
    )


def load_alerts(
    table: AlertsTable,
    readings: DataFrame,
    chart: Chart = FLEET_CHART,
    forest: ForestSettings = DEFAULT_FOREST,
) -> None:
    """Run all three detectors and insert one alert per reading, window and detector that fired."""
    with scratch_tables(readings.sparkSession) as write_scratch:
        alerts_df = build_alert_rows(
            score_candidate_pairs(readings, chart, forest, write_scratch),
            (*READING_WINDOW_KEY, *SERIES_KEYS),
        )
        table.add_missing(alerts_df.select(*table.columns))


def merge_dead_letters(table: AlertsTable, records: DataFrame) -> DataFrame:
    """Insert alerts for dead-lettered anomalies, skipping those already in the table.

    Messages are deduplicated by reading and detector, keeping the highest ``record_id``. Returns
    the resulting alerts with their ``outcome``: ``inserted`` or ``present``.
    """
    numeric_columns = ("metric_value", "moving_avg", "moving_stddev")
    anomalies_df = (
        decode(records, ANOMALY_FORMAT)
        .filter(
            all_not_null("event_time", *SERIES_KEYS)
            & all_of(map(is_finite, numeric_columns))
        )
        .withColumns(control_limits())
    )
    alerts_df = build_alert_rows(anomalies_df, ("event_time", *SERIES_KEYS)).select(
        *ALERT_KEY_COLUMNS, "record_id", "observed_value", "ucl", "lcl", "alert_id"
    )
    candidates_df = materialise(
        get_latest_per_key(alerts_df, ALERT_KEY_COLUMNS, ("record_id",)), "candidates"
    )
    inserted_df = table.add_missing(candidates_df, ALERT_KEY_COLUMNS)
    outcomes_df = inserted_df.select("alert_id", lit("inserted").alias("outcome"))
    return candidates_df.join(outcomes_df, "alert_id", "left").fillna(
        "present", ["outcome"]
    )
