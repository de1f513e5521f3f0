"""Batch ingestion jobs for raw broker records, and reports on feed delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.batch import loads
from gaugeline.functions.columns import all_not_null
from gaugeline.functions.payloads import DEVICE_FORMAT, SENSOR_COLUMNS, SENSOR_FORMAT
from gaugeline.operators import delivery, sketches
from gaugeline.operators.decoding import (
    filter_corrupt_sensor_records,
    decode,
    is_valid_sensor_record,
)
from gaugeline.operators.fields import profile_json_fields
from gaugeline.plans.inputs import read_raw_records, union_with_dead_letters
from gaugeline.session import new_scratch_path
from gaugeline.settings import DEFAULT_LATENESS, FLEET_CHART, SERIES_KEYS
from gaugeline.sources.tables import read_table
from gaugeline.sources.topics import FolderTopic


def parse_sensor_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sensor records into typed columns, keeping the raw payload and receive time.

    No records are dropped. ``is_valid`` marks those that have both a sensor and a reading.
    """
    records = decode(
        read_raw_records(spark, data_dir, "sensor_messages"), SENSOR_FORMAT
    )
    is_valid = is_valid_sensor_record().alias("is_valid")
    return records.select(
        "record_id", *SENSOR_COLUMNS, is_valid, "payload", "received_at"
    )


def sensor_backfill_batch(
    spark: SparkSession, data_dir: str, tables_path: str | None = None
) -> DataFrame:
    """Rescore all retained sensor records, including those skipped by the streaming job.

    Late readings and readings without a metric are scored; incomplete ones are quarantined.
    """
    path = tables_path or new_scratch_path(spark, "backfill")
    backfill = loads.SensorBackfill(spark, path)
    backfill.run(read_raw_records(spark, data_dir, "sensor_messages"))
    return union_with_dead_letters(
        backfill.scores.read(), backfill.quarantine.read().select("record_id")
    )


def corrupt_payload_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish sensor records that only have formatting errors, and return all corrupt records.

    Recoverable errors are an enclosing array, upper-case field names and quoted numbers. Other
    records stay in quarantine unchanged and are returned with null fields.
    """
    corrupt_records = filter_corrupt_sensor_records(
        read_raw_records(spark, data_dir, "sensor_messages")
    )
    output_topic = FolderTopic(spark, new_scratch_path(spark, "recovered"))
    quarantine_topic = FolderTopic(spark, new_scratch_path(spark, "quarantine"))
    loads.republish_recoverable(corrupt_records, output_topic, quarantine_topic)
    recovered_df = decode(output_topic.read(), SENSOR_FORMAT).select(
        "origin.record_id", is_valid_sensor_record().alias("recovered"), *SENSOR_COLUMNS
    )
    quarantined_df = quarantine_topic.read().select(
        "origin.record_id", lit(False).alias("recovered")
    )
    return recovered_df.unionByName(quarantined_df, allowMissingColumns=True)


def unified_telemetry_load(
    spark: SparkSession, data_dir: str, tables_path: str | None = None
) -> DataFrame:
    """Load both message formats into one typed table, keeping the latest delivery of each reading.

    The deduplication key is feed, device, metric and time; ``deliveries`` counts records per key.
    Records without a usable reading are written to a quarantine table.
    """
    path = tables_path or new_scratch_path(spark, "telemetry")
    load_job = loads.TelemetryLoad(spark, path)
    load_job.run(
        read_raw_records(spark, data_dir, "device_messages"),
        read_raw_records(spark, data_dir, "sensor_messages"),
    )
    return load_job.telemetry.read()


def payload_fate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's records by outcome: scored, dead-lettered, or skipped (by reason).

    Only corrupt records reach the dead-letter topic. This report also covers records the streaming
    job silently skips because they are late or lack a timestamp, a metric or a finite value.
    """
    records = decode(
        read_raw_records(spark, data_dir, "sensor_messages"), SENSOR_FORMAT
    )
    return delivery.count_outcomes_by_sender(records, DEFAULT_LATENESS.allowed)


def corruption_rate_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corruption rate per partition and 15-minute window, flagging significant spikes.

    Some corruption is expected. The control limit separates a broken producer from that baseline.
    """
    records = decode(
        read_raw_records(spark, data_dir, "sensor_messages"), SENSOR_FORMAT
    )
    return delivery.compute_corruption_chart(records)


def gateway_corruption_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of corrupt payloads from the gateway's producers, per partition.

    A burst is a run of five-minute windows above the partition's control limit. Its bounds identify
    the records to recover or request again.
    """
    records = decode(
        read_raw_records(spark, data_dir, "gateway_messages"), SENSOR_FORMAT
    )
    return delivery.find_corruption_bursts(records)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types that producers send with the declared schemas.

    Decoding ignores unknown fields and turns type mismatches into nulls. This reports both, with
    the number of affected senders and the time first seen. Only complete JSON objects are profiled.
    """
    formats = {"device": DEVICE_FORMAT, "sensor": SENSOR_FORMAT}
    records_by_feed = {
        feed: read_raw_records(spark, data_dir, f"{feed}_messages") for feed in formats
    }
    return profile_json_fields(
        {feed: (records_by_feed[feed], formats[feed]) for feed in formats}
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and out-of-order readings per device, to validate the allowed lateness.

    Lag is in seconds and its quantiles are exact. A reading is out of order if a reading from the
    same device with a later event time arrived before it.
    """
    readings = read_table(spark, data_dir, "device_readings")
    valid_readings = readings.filter(all_not_null("event_time", "device_id"))
    return delivery.compute_lag_by_device(
        valid_readings, DEFAULT_LATENESS.allowed
    ).select(
        "device_id",
        "readings",
        "p50_lag",
        "p99_lag",
        "max_lag",
        "late_readings",
        "ahead_readings",
        "out_of_order",
    )


def watermark_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that would arrive behind a standard event-time watermark.

    Assumes one micro-batch per minute of arrival time. ``lost_windows`` counts how many of a
    reading's five windows had already closed, which is the cost of measuring lateness in event time.
    """
    readings = read_table(spark, data_dir, "device_readings").filter(
        all_not_null("event_time")
    )
    return delivery.find_readings_behind_watermark(
        readings, FLEET_CHART, DEFAULT_LATENESS.allowed
    ).select(
        "reading_id", "event_time", "batch_minute", "watermark_time", "lost_windows"
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices reporting each metric per hour, day and month.

    Readings are included regardless of their value. Reading counts are exact.
    """
    readings = read_table(spark, data_dir, "device_readings")
    return sketches.estimate_active_devices(
        readings.filter(all_not_null("event_time", *SERIES_KEYS))
    )


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that send at least 1% of an hour's readings.

    These devices dominate the fleet baselines. Hours are based on arrival time. There are no false
    negatives, and counts are accurate to within 0.1% of the hourly total.
    """
    readings = read_table(spark, data_dir, "device_readings")
    return sketches.find_heavy_hitter_devices(
        readings.filter(all_not_null("device_id"))
    )
