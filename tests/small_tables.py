"""Helpers for building small test DataFrames. All readings and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.tables import SCHEMAS

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    row_dicts = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, pa.schema(column_types))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted in ascending order."""
    selected_columns = columns or df.columns
    sorted_table = (
        df.select(*selected_columns)
        .toArrow()
        .sort_by([(name, "ascending") for name in selected_columns])
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def create_series_df(
    spark: SparkSession, points: Iterable[tuple[datetime | None, float]]
) -> DataFrame:
    """Create readings for one device and metric, with IDs starting at 0 and no ingestion delay."""
    rows = [
        (reading_id, event_time, "mill", "heat", value, event_time)
        for reading_id, (event_time, value) in enumerate(points)
    ]
    return table(spark, SCHEMAS["device_readings"], rows)


def records(
    spark: SparkSession,
    messages: Iterable[tuple[bytes | None, datetime]],
    first_id: int = 0,
) -> DataFrame:
    """Create a DataFrame of broker records from (payload, receive time) pairs."""
    rows = [
        (message_id, 0, None, *message)
        for message_id, message in enumerate(messages, first_id)
    ]
    return table(spark, SCHEMAS["sensor_messages"], rows)


def make_payload(event_time: datetime, value: float, source_id: str = "mill") -> bytes:
    """Serialize a reading as JSON with the fields of both the device and sensor schemas."""
    device_fields = {
        "device_id": source_id,
        "metric_name": "heat",
        "metric_value": value,
    }
    sensor_fields = {"sensor_id": source_id, "metric_type": "heat", "reading": value}
    return json.dumps(
        {"timestamp": event_time.isoformat(), **device_fields, **sensor_fields}
    ).encode()
