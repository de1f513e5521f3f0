"""Streaming jobs, run by replaying the recorded feeds in arrival order.

A reading is on time if it was received within ten minutes of its event time. A window is scored
when it closes, ten minutes after its end, so a feed's last windows stay open and are not emitted.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeline.functions.columns import is_finite, all_not_null
from gaugeline.functions.payloads import SENSOR_FORMAT
from gaugeline.functions.times import MINUTE
from gaugeline.operators.decoding import corruption_reason, decode
from gaugeline.operators.history import HistoricalBaselines
from gaugeline.plans.inputs import (
    decode_archived_anomalies,
    read_finite_history,
    is_usable,
    union_with_dead_letters,
)
from gaugeline.plans.replay import ReplayWorkspace
from gaugeline.settings import (
    FLEET_CHART,
    SERIES_KEYS,
    DetectionSettings,
    LatenessPolicy,
)
from gaugeline.sources.archive import Archive
from gaugeline.sources.metrics_store import (
    STORE_KEY,
    STORE_VALUE_COLUMNS,
    MetricsStore,
    open_store,
)
from gaugeline.sources.tables import read_table, stream_table
from gaugeline.streaming import device_jobs
from gaugeline.streaming.archiver import archive_job, rejection_log
from gaugeline.streaming.cooldown import NOTIFICATION_SCHEMA, notification_job
from gaugeline.streaming.cusum import SIGNAL_SCHEMA, cusum_job
from gaugeline.streaming.runner import running, supervise
from gaugeline.streaming.sensor_job import scored_rows, sensor_job, validation_job
from gaugeline.streaming.silence import SilenceDetector
from gaugeline.streaming.tables import LiveLimitsTable, deduplicate_readings

_LIMIT_COLUMNS = ("moving_avg", "moving_stddev", "ucl", "lcl")
# Caps the load on a task that processes a series sequentially, regardless of cluster size.
_SEQUENTIAL_BATCH_ROWS = 30_000_000


def sensor_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor job and return the union of its output and dead-letter topics.

    A record missing its sensor or reading produces one ``dead_letter`` row. An on-time reading
    produces an ``output`` row for each closed window of its sensor and metric, flagged or not.
    """
    replay = ReplayWorkspace(spark, data_dir, "sensor-job")
    records = replay.records("sensor_messages")
    output_topic = replay.topic("output")
    dead_letter_topic = replay.topic("dead-letters")
    supervise(
        sensor_job(records, output_topic, dead_letter_topic, replay.run), replay.run
    )
    scored_df = scored_rows(
        output_topic.read(),
        "win_start",
        "sensor_id",
        "metric_type",
        "timestamp",
        "reading",
        *_LIMIT_COLUMNS,
        "z_score",
        "is_z_score_outlier",
        "is_iforest_anomaly",
    )
    return union_with_dead_letters(
        scored_df, dead_letter_topic.read().select("origin.record_id")
    )


def corrupt_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sensor stream and return the corrupt records with their failure reasons.

    Valid records are written to a typed table. Corrupt records keep their raw payload byte for
    byte, so the producer's owner can inspect what was sent.
    """
    replay = ReplayWorkspace(spark, data_dir, "validation")
    records = stream_table(spark, data_dir, "sensor_messages")
    dead_letter_topic = replay.topic("dead-letters")
    supervise(
        validation_job(records, replay.path("valid"), dead_letter_topic, replay.run),
        replay.run,
    )
    return decode(dead_letter_topic.read(), SENSOR_FORMAT).select(
        "origin.record_id",
        "payload",
        "origin.received_at",
        corruption_reason().alias("reason"),
    )


def device_spc_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor, checking each device reading against its metric's control limits.

    Returns one row per reading and closed window. Limits are computed across all devices, so a
    device that is stable but offset from the rest of the fleet is flagged.
    """
    replay = ReplayWorkspace(spark, data_dir, "monitor")
    records = replay.records("device_messages")
    log = device_jobs.monitor_log(spark, replay.path("log"))
    supervise(device_jobs.monitor_job(records, log, replay.run), replay.run)
    return log.read()


def event_time_lateness_stream(
    spark: SparkSession, data_dir: str, batch_period: timedelta = 30 * MINUTE
) -> DataFrame:
    """Run the monitor with an event-time watermark, one batch per ``batch_period`` of arrivals.

    After each batch, windows ending ten minutes or more before the maximum event time are closed.
    A reading is added to any of its windows that are still open, however late it is, so one device
    whose clock runs ahead causes readings from other devices to be dropped.
    """
    replay = ReplayWorkspace(spark, data_dir, "event-time-monitor")
    run_config = replace(replay.run, once=False)
    input_topic = replay.topic("input")
    log = device_jobs.monitor_log(spark, replay.path("log"))
    records = input_topic.subscribe(run_config, whole_deliveries=True)
    detection_settings = DetectionSettings(FLEET_CHART, LatenessPolicy(clock="event"))
    recorded_df = read_table(spark, data_dir, "device_messages")
    with running(
        device_jobs.monitor_job(records, log, run_config, detection_settings)
    ) as (query,):
        for _ in input_topic.deliver_by_period(recorded_df, batch_period):
            query.processAllAvailable()
    return log.read()


def device_zscore_store_stream(
    spark: SparkSession, data_dir: str, store_location: str | None = None
) -> DataFrame:
    """Stream scored device readings into a metrics store (new by default) and return its contents.

    The store keeps one row per metric, device and millisecond, preferring the latest closed window
    and then the latest record. ``store_location`` may be a directory or a ``jdbc:`` URL.
    """
    replay = ReplayWorkspace(spark, data_dir, "store-job")
    store = open_store(spark, store_location or replay.path("store"))
    records = replay.records("device_messages")
    supervise(device_jobs.store_job(records, store, replay.run), replay.run)
    return store.read().select(*STORE_KEY, *STORE_VALUE_COLUMNS, "yyyymm")


def device_anomaly_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three detectors on the device stream and return each row's flags and route.

    Each (reading, window) pair is routed independently, so a reading can be both stored and
    dead-lettered. Results are read from the verdict log, which feeds both of the job's sinks.
    """
    replay = ReplayWorkspace(spark, data_dir, "routing-job")
    verdict_log = device_jobs.verdict_log(spark, replay.path("verdicts"))
    job = device_jobs.routing_job(
        replay.records("device_messages"),
        MetricsStore(spark, replay.path("store")),
        replay.topic("dead-letters"),
        replay.run,
        verdicts=verdict_log,
    )
    supervise(job, replay.run)
    return verdict_log.read()


def dead_letter_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the dead-letter topic from the beginning and return archived and rejected records.

    Redelivered records are deduplicated. A payload that is not a JSON object is rejected and
    reported without failing the job.
    """
    replay = ReplayWorkspace(spark, data_dir, "archiver")
    archive = Archive(spark, replay.path("archive"))
    rejections = rejection_log(spark, replay.path("rejections"))
    records = stream_table(spark, data_dir, "dead_letters", at_once=True)
    supervise(archive_job(records, archive, rejections, replay.run), replay.run)
    archived_df = archive.read().select(
        "record_id", lit("archived").alias("status"), *SERIES_KEYS, "object_key"
    )
    rejected_df = rejections.read().select("record_id", lit("rejected").alias("status"))
    return archived_df.unionByName(rejected_df, allowMissingColumns=True)


def anomaly_archive_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the device stream, archive anomalies, and count entries per series with an SPC breach.

    This is an end-to-end check from raw message to audit trail. ``all_entries`` includes entries
    flagged only by the isolation forest.
    """
    replay = ReplayWorkspace(spark, data_dir, "archive-chain")
    records = replay.records("device_messages")
    dead_letter_topic = replay.topic("dead-letters")
    store = MetricsStore(spark, replay.path("store"))
    supervise(
        device_jobs.routing_job(records, store, dead_letter_topic, replay.run),
        replay.run,
    )

    archive = Archive(spark, replay.path("archive"))
    rejections = rejection_log(spark, replay.path("rejections"))
    archiver_run = replay.further_run("archiver")
    # Each batch writes one file per day and device, so archive the backlog in a single batch.
    backlog = dead_letter_topic.subscribe(archiver_run, whole_deliveries=True)
    supervise(archive_job(backlog, archive, rejections, archiver_run), archiver_run)
    return (
        decode_archived_anomalies(
            archive.read(), "z_score", "is_spc_anomaly", "is_z_score_outlier"
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("is_spc_anomaly").alias("spc_entries"),
            F.sum("is_z_score_outlier").alias("outlier_entries"),
            F.max("z_score").alias("max_z"),
            count("*").alias("all_entries"),
        )
        .filter(col("spc_entries") > 0)
    )


def window_limits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a table of per-metric control limits as readings arrive, including open windows.

    Dashboards get limits immediately instead of ten minutes after a window ends. ``is_closed``
    marks the limits that are final.
    """
    replay = ReplayWorkspace(spark, data_dir, "live-limits")
    limits_table = LiveLimitsTable(spark, replay.path("limits"), FLEET_CHART)
    supervise(limits_table.job(replay.readings(), is_usable(), replay.run), replay.run)
    return limits_table.read().select(
        "metric_name", "win_start", "sample_count", *_LIMIT_COLUMNS, "is_closed"
    )


def historical_limits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading on arrival against its series' history, falling back to its metric's.

    Scoring does not wait for a window to close, and slow drift cannot shift the baseline. A
    historical baseline requires 30 values; ``basis`` names the one used, or is ``none``.
    """
    baselines = HistoricalBaselines(read_finite_history(spark, data_dir))
    readings = stream_table(spark, data_dir, "device_readings")
    scored_df = baselines.score(
        readings.filter(all_not_null("metric_name") & is_finite("metric_value"))
    )
    return ReplayWorkspace(spark, data_dir, "historical-limits").drained(
        scored_df.drop("event_time", *SERIES_KEYS, "metric_value", "received_at")
    )


def dedup_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings stream so that resent readings do not bias the baselines.

    Duplicates match on device, metric, time and value. A resend with a different value is kept.
    """
    replay = ReplayWorkspace(spark, data_dir, "distinct-readings")
    return replay.drained(deduplicate_readings(replay.readings(), is_usable()))


def silent_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device reporting gaps longer than five minutes, with the time reporting resumed.

    Any on-time reading counts as a heartbeat, regardless of metric or value. ``resumed_at`` is null
    for a device that stays silent until the end of the feed.
    """
    replay = ReplayWorkspace(spark, data_dir, "silences")
    detector = SilenceDetector()
    return detector.report(replay.drained(detector.notices(replay.readings())))


def cusum_shift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at which a CUSUM chart signals a small but sustained shift.

    Each series uses its first 30 readings as the baseline. ``cusum`` is the cumulative sum, in
    standard deviations, that exceeded the threshold of 5.
    """
    replay = ReplayWorkspace(spark, data_dir, "cusum")
    records = replay.readings(_SEQUENTIAL_BATCH_ROWS)
    job = cusum_job(records, is_usable(), replay.output, replay.run)
    return replay.finished(job, SIGNAL_SCHEMA)


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit notifications from the dead-letter topic, at most one per series every ten minutes.

    Anomalies during the cooldown do not extend it. The next notification reports their count in
    ``suppressed_before``.
    """
    replay = ReplayWorkspace(spark, data_dir, "notifications")
    records = replay.records("dead_letters", _SEQUENTIAL_BATCH_ROWS)
    job = notification_job(records, replay.output, replay.run)
    return replay.finished(job, NOTIFICATION_SCHEMA)
