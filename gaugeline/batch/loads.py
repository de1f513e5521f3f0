"""Jobs that load retained broker records into typed tables. Reruns overwrite the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from gaugeline.functions.payloads import DEVICE_FORMAT, SENSOR_FORMAT
from gaugeline.operators.baselines import BaselineScorer, is_scorable
from gaugeline.operators.decoding import (
    decode,
    to_passthrough_messages,
    is_complete_sensor_record,
    build_message_columns,
    origin_header,
    recover_corrupt_records,
)
from gaugeline.operators.relational import cached, get_latest_per_key
from gaugeline.session import materialise
from gaugeline.settings import DEVICE_CHART, SENSOR_CHART, SERIES_KEYS, Chart
from gaugeline.sources.folders import SnapshotTable
from gaugeline.sources.tables import SCHEMAS
from gaugeline.sources.topics import MessageSink

# Maps sensor message fields to their equivalents in the device message schema.
SENSOR_TO_DEVICE_NAMES = {
    "sensor_id": "device_id",
    "metric_type": "metric_name",
    "reading": "metric_value",
}


def _split(decoded_df: DataFrame, is_accepted: Column) -> tuple[DataFrame, DataFrame]:
    """Return (accepted, rejected) records, parsed once. Only rejected rows keep their payload."""
    flagged_df = decoded_df.withColumn("is_accepted", is_accepted)
    pruned_df = flagged_df.withColumn(
        "payload", when(~col("is_accepted"), col("payload"))
    )
    materialised_df = materialise(pruned_df, "decoded")
    return materialised_df.filter("is_accepted"), materialised_df.filter(
        "NOT is_accepted"
    )


class SensorBackfill:
    """Scores sensor records regardless of lateness. A null metric forms its own group."""

    def __init__(
        self, spark: SparkSession, output_dir: str, chart: Chart = SENSOR_CHART
    ) -> None:
        self.chart = chart
        self.quarantine = SnapshotTable(
            spark, f"{output_dir}/quarantine", SCHEMAS["sensor_messages"]
        )
        self.scores = SnapshotTable(
            spark,
            f"{output_dir}/scores",
            "record_id bigint, win_start timestamp, sensor_id string, metric_type string, "
            "event_time timestamp, reading double, moving_avg double, moving_stddev double, "
            "ucl double, lcl double, z_score double, is_z_score_outlier bigint",
        )

    def run(self, records: DataFrame) -> None:
        """Write scores for complete records and quarantine the rest unchanged."""
        accepted_df, rejected_df = _split(
            decode(records, SENSOR_FORMAT), is_complete_sensor_record()
        )
        self.quarantine.replace(rejected_df)
        self.scores.replace(
            BaselineScorer.of(accepted_df, self.chart).score_in_windows(accepted_df)
        )


class TelemetryLoad:
    """Loads device and sensor messages into a single table, deduplicated by feed and reading."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.quarantine = SnapshotTable(
            spark,
            f"{output_dir}/quarantine",
            f"feed string, {SCHEMAS['sensor_messages']}",
        )
        self.telemetry = SnapshotTable(
            spark,
            f"{output_dir}/telemetry",
            "feed string, device_id string, metric_name string, event_time timestamp, "
            "metric_value double, record_id bigint, received_at timestamp, deliveries bigint",
        )

    def run(self, device_records: DataFrame, sensor_records: DataFrame) -> None:
        """Keep the latest delivery of each reading and quarantine records with no valid reading."""
        device_df = decode(device_records, DEVICE_FORMAT).withColumn(
            "feed", lit("device")
        )
        sensor_df = decode(sensor_records, SENSOR_FORMAT).withColumn(
            "feed", lit("sensor")
        )
        combined_df = device_df.unionByName(
            sensor_df.withColumnsRenamed(SENSOR_TO_DEVICE_NAMES)
        )
        accepted_df, rejected_df = _split(combined_df, is_scorable(DEVICE_CHART))
        self.quarantine.replace(rejected_df)
        key_columns = ("feed", *SERIES_KEYS, "event_time")
        order_columns = ("received_at", "record_id")
        deliveries_df = accepted_df.select(*key_columns, *order_columns, "metric_value")
        latest_df = get_latest_per_key(
            deliveries_df, key_columns, order_columns, deliveries=count("*")
        )
        self.telemetry.replace(latest_df)


def republish_recoverable(
    corrupt_df: DataFrame, output: MessageSink, quarantine: MessageSink
) -> None:
    """Re-encode and publish recoverable sensor records, and quarantine the rest unchanged."""
    with cached(recover_corrupt_records(corrupt_df)) as records:
        recovered_df = records.filter("recovered")
        output.send(
            recovered_df.select(
                *build_message_columns(SENSOR_FORMAT, "sensor_id"), origin_header()
            )
        )
        quarantine.send(to_passthrough_messages(records.filter("NOT recovered")))
