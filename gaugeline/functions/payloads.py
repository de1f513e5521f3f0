"""JSON message formats and the expressions that decode and encode them.

Spark's JSON reader is lenient: it accepts single quotes, ignores content after the first value
and parses "12:30" as a time on the current date. Decoding here is strict. Unless a payload is
exactly one UTF-8 JSON object, all its fields are null. A malformed field nulls only that field.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    overlay,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    timestamp_seconds,
    to_json,
    translate,
    try_validate_utf8,
    when,
)

from gaugeline.functions.columns import ColumnOrName, column, let
from gaugeline.functions.detectors import ANOMALY_FLAG_COLUMNS

# Placeholders for null names in the archive and in reports.
UNKNOWN_DEVICE = "unknown_device"
UNKNOWN_METRIC = "unknown_metric"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
OUTBOUND_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

# The name is random so that a payload cannot spoof the end sentinel.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_ISO_BASIC_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
# Years 1 to 9999, matching the range of an ISO-8601 string.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(column(data).cast("string"))


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` into a struct, returning null unless ``text`` is exactly one JSON object."""
    return _parse_json_strict(text, f"struct<{fields}, {_END_SENTINEL} string>")


def parse_map(text: Column, value_type: str) -> Column:
    """Like ``parse_object``, but return a map of all fields in order, including duplicate keys."""
    return _parse_json_strict(text, f"map<string, {value_type}>")


def _parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse the text as the first element of a JSON array whose second is the end sentinel.

    The parser must consume the whole text to reach the sentinel, so trailing garbage is detected
    without a second pass.
    """

    def extract_single_value(elements: Column) -> Column:
        is_fully_parsed = (size(elements) == 2) & get(elements, 1)[
            _END_SENTINEL
        ].isNotNull()
        return when(is_fully_parsed, get(elements, 0))

    json_array = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":""}}]'))
    return let(
        from_json(json_array, f"array<{data_type}>", STRICT_JSON), extract_single_value
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a JSON integer, returning null for any other type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_double(value: Column) -> Column:
    """Cast a JSON number or a NaN/Infinity string literal to double, returning null otherwise."""
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(
        is_number | value.try_cast("string").isin(*_NON_FINITE_LITERALS),
        value.try_cast("double"),
    )


def json_time(value: Column) -> Column:
    """Parse an ISO-8601 string (UTC by default) or integer epoch seconds; null otherwise."""
    from_epoch = let(json_integer(value), _parse_epoch_seconds)
    text = value.try_cast("string")
    normalised_text = translate(
        regexp_replace(text, _ISO_BASIC_PATTERN, "$1-$2-$3T$4:$5:$6"), ",", "."
    )
    return coalesce(
        from_epoch,
        let(text, _parse_iso_timestamp),
        let(normalised_text, _parse_iso_timestamp),
    )


def _parse_epoch_seconds(seconds: Column) -> Column:
    return timestamp_seconds(when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def _parse_iso_timestamp(text: Column) -> Column:
    """Normalise to a full ISO-8601 timestamp so the session time zone cannot affect the cast."""
    with_seconds = overlay(text, lit(":00"), len("2024-01-01T00:00") + 1, 0)
    return (
        when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"^{_DATE_PATTERN}[T ]\d\d:\d\d{_TIMEZONE_PATTERN}\z"),
            with_seconds,
        )
        .when(
            text.rlike(rf"^{_DATE_PATTERN}[T ]\d\d:\d\d\z"), concat(text, lit(":00Z"))
        )
        .when(text.rlike(rf"^{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def encode_json_payload(*fields: ColumnOrName) -> Column:
    """Serialise the fields as a UTF-8 JSON object with explicit nulls and UTC timestamps."""
    return to_json(struct(*fields), OUTBOUND_JSON).cast("binary")


def name_columns_with_defaults() -> dict[str, Column]:
    """Return ``device_id`` and ``metric_name`` with nulls replaced by placeholders."""
    return {
        "device_id": coalesce("device_id", lit(UNKNOWN_DEVICE)),
        "metric_name": coalesce("metric_name", lit(UNKNOWN_METRIC)),
    }


@dataclass(frozen=True)
class Field:
    """A top-level field of a payload.

    ``convert`` casts the JSON value to a typed column. If it is omitted, the field is decoded as a
    string: JSON strings are kept as is, and other values become their JSON text.
    """

    name: str
    convert: Callable[[Column], Column] | None = None
    renamed: str | None = None

    @property
    def column(self) -> str:
        """The name of the decoded column."""
        return self.renamed or self.name


PayloadFormat = Sequence[Field]

_TIMESTAMP_FIELD = Field("timestamp", json_time, renamed="event_time")
NAME_FIELDS = (Field("device_id"), Field("metric_name"))
FLAG_FIELDS = tuple(Field(name, json_integer) for name in ANOMALY_FLAG_COLUMNS)

# Fields of the three message types, in serialisation order.
SENSOR_FORMAT = (
    Field("sensor_id"),
    _TIMESTAMP_FIELD,
    Field("reading", json_double),
    Field("metric_type"),
)
DEVICE_FORMAT = (_TIMESTAMP_FIELD, *NAME_FIELDS, Field("metric_value", json_double))
ANOMALY_FORMAT = (
    *DEVICE_FORMAT,
    Field("moving_avg", json_double),
    Field("moving_stddev", json_double),
    Field("z_score", json_double),
    *FLAG_FIELDS,
)
SENSOR_COLUMNS = tuple(field.column for field in SENSOR_FORMAT)


def outbound_fields(payload_format: PayloadFormat) -> list[Column]:
    """Return a format's decoded columns, aliased to their payload field names."""
    return [col(field.column).alias(field.name) for field in payload_format]
