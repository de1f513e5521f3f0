"""Queries that load the alerts table and report on alerts and dead letters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugeline.batch.maintenance import load_alerts, merge_dead_letters
from gaugeline.functions.columns import finite_or_null
from gaugeline.functions.payloads import ANOMALY_FORMAT, NAME_FIELDS
from gaugeline.operators import alerts
from gaugeline.operators.coincidence import find_linked_device_groups
from gaugeline.operators.decoding import decode
from gaugeline.plans.inputs import (
    decode_archived_anomalies,
    read_finite_history,
    read_known_device_alerts,
    read_raw_records,
    read_store_inserts,
    read_usable_readings,
)
from gaugeline.session import new_scratch_path
from gaugeline.settings import SERIES_KEYS
from gaugeline.sources.alerts_table import AlertsTable
from gaugeline.sources.archive import Archive, archive_lines
from gaugeline.sources.tables import read_table


def alerts_table_load(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Load an alerts table from the live feed, with one row per reading, window and fired detector.

    Readings are scored against fleet-wide windows. Alert IDs are deterministic, so reloading the
    same readings is idempotent.
    """
    path = table_path or new_scratch_path(spark, "alerts")
    alerts_table = AlertsTable(spark, path, "reading_id bigint, win_start timestamp")
    load_alerts(alerts_table, read_usable_readings(spark, data_dir, spread=True))
    return alerts_table.read().select(
        "reading_id",
        "win_start",
        "anomaly_type",
        "alert_id",
        "event_time",
        *SERIES_KEYS,
        "observed_value",
        "ucl",
        "lcl",
    )


def dead_letter_alert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing dead-lettered anomalies into a copy of the alerts table.

    The result has one row per reading and fired detector, marked ``present`` if the alert already
    existed and ``inserted`` otherwise.
    """
    alerts_table = AlertsTable(spark, new_scratch_path(spark, "alerts"))
    alerts_table.add(read_table(spark, data_dir, "anomaly_alerts"))
    return merge_dead_letters(
        alerts_table, read_raw_records(spark, data_dir, "dead_letters")
    ).drop("alert_id")


def latest_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored reading and the latest alert for each series.

    ``recent_alerts`` counts a series' alerts in the 24 hours up to the latest alert in the table.
    """
    alerts_df = read_table(spark, data_dir, "anomaly_alerts")
    return alerts.get_series_status(read_store_inserts(spark, data_dir), alerts_df)


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts per day, detector and metric, including which control limit was breached.

    Alerts are deduplicated. ``max_excess`` is the largest amount by which a value breached a limit,
    and is negative if all values were within limits.
    """
    return alerts.daily_summary(read_table(spark, data_dir, "anomaly_alerts"))


def top_alerting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the most alerts in each month, for a Pareto chart.

    Each reading counts once, regardless of how many windows and detectors flagged it.
    """
    return alerts.top_devices(read_known_device_alerts(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each series' alerts into episodes, with the gap since the previous episode.

    An episode ends after more than five minutes without an alert and usually corresponds to one
    incident.
    """
    return alerts.sessionize_alerts(read_table(spark, data_dir, "anomaly_alerts"))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored values just before and after each alerted reading, for drill-down.

    The result includes the series' count and mean for the five minutes on either side, and the
    last value before the alert, regardless of its age.
    """
    alerts_df = read_table(spark, data_dir, "anomaly_alerts")
    return alerts.build_alert_context(alerts_df, read_finite_history(spark, data_dir))


def co_alerting_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that repeatedly alert in the same minute, which suggests a common cause.

    Two devices are linked if they alerted together on at least two dates, and groups are the
    connected components of that graph. The result has one row per device.
    """
    return find_linked_device_groups(read_known_device_alerts(spark, data_dir))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the three detectors fire alone or together, based on the dead-letter topic."""
    return alerts.count_detector_agreement(
        decode(read_raw_records(spark, data_dir, "dead_letters"), ANOMALY_FORMAT)
    )


def archive_audit_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 27),
    last_day: date = date(2024, 3, 1),
) -> DataFrame:
    """Archive the dead letters, then summarise a date range of the archive by device and metric.

    The range is inclusive, and partitions for other dates are not read.
    """
    records = read_table(spark, data_dir, "dead_letters").drop("msg_key").distinct()
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    json_objects = decode(records, NAME_FIELDS).filter("is_object")
    archive.add(archive_lines(json_objects, col("received_at")), "export")
    return (
        decode_archived_anomalies(archive.read_days(first_day, last_day))
        .groupBy("archive_date", *SERIES_KEYS)
        .agg(
            count("*").alias("entries"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.max(finite_or_null("z_score")).alias("max_z"),
        )
    )
