"""Decode broker records into typed columns and encode outbound messages."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import (
    ColumnOrName,
    alias_columns,
    is_finite,
    let,
    all_not_null,
)
from gaugeline.functions.payloads import (
    SENSOR_FORMAT,
    PayloadFormat,
    json_double,
    encode_json_payload,
    json_string,
    json_time,
    outbound_fields,
    parse_map,
    parse_object,
    decode_utf8,
)

_REQUIRED_FIELDS = ("sensor_id", "reading")
_NUMERIC_STRING_PATTERN = r"^ *-?[0-9]+([.,][0-9]+)? *\z"
_JSON_ARRAY_PATTERN = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"


def decode(records: DataFrame, payload_format: PayloadFormat) -> DataFrame:
    """Add the typed fields of each record's payload, and ``is_object``.

    All records and their existing columns are preserved. Each payload is parsed once.
    """
    schema = ", ".join(
        f"`{field.name}` {'variant' if field.convert else 'string'}"
        for field in payload_format
    )

    def to_typed_struct(body: Column) -> Column:
        fields = {
            field.column: (
                field.convert(body[field.name]) if field.convert else body[field.name]
            )
            for field in payload_format
        }
        return struct(*alias_columns(fields), body.isNotNull().alias("is_object"))

    return _expand_struct_once(
        records, let(parse_object(decode_utf8("payload"), schema), to_typed_struct)
    )


def _expand_struct_once(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns without downstream filters re-evaluating it.

    The optimiser copies a projected expression into every predicate that it pushes down, but
    never pushes down a predicate on the output of a generator.
    """
    return df.select("*", inline(array(struct_col)))


def is_valid_sensor_record() -> Column:
    """Check a decoded sensor record's required fields; failures belong in the dead-letter topic."""
    return all_not_null(*_REQUIRED_FIELDS)


def filter_corrupt_sensor_records(records: DataFrame) -> DataFrame:
    """Return the invalid sensor records, unchanged."""
    required_fields = [
        field for field in SENSOR_FORMAT if field.column in _REQUIRED_FIELDS
    ]
    return (
        decode(records, required_fields)
        .filter(~is_valid_sensor_record())
        .select(*records.columns)
    )


def is_complete_sensor_record() -> Column:
    """Apply the stricter batch check, which also requires an event time and a finite reading."""
    return all_not_null("sensor_id", "event_time") & is_finite("reading")


def corruption_reason() -> Column:
    """Return the reason a decoded sensor record is invalid, or null if it is valid."""
    return (
        when(zeroifnull(length("payload")) == 0, "empty")
        .when(~col("is_object"), "not_object")
        .when(col("sensor_id").isNull(), "no_sensor_id")
        .when(col("reading").isNull(), "no_reading")
    )


def decode_leniently(records: DataFrame) -> DataFrame:
    """Decode sensor records, tolerating three kinds of formatting error.

    The object may be wrapped in an array, field names may be in any ASCII case, and the reading
    may be a quoted number with a decimal point or comma.
    """
    json_text = regexp_replace(decode_utf8("payload"), _JSON_ARRAY_PATTERN, "$1")
    maps = {
        "_texts": parse_map(json_text, "string"),
        "_values": parse_map(json_text, "variant"),
    }
    parsed = _expand_struct_once(records, struct(*alias_columns(maps)))

    def get_last_value(map_column: str, name: str) -> Column:
        def key_matches(entry: Column) -> Column:
            return (
                translate(entry.key, string.ascii_uppercase, string.ascii_lowercase)
                == name
            )

        return try_element_at(F.filter(map_entries(map_column), key_matches), lit(-1))[
            "value"
        ]

    reading = get_last_value("_values", "reading")
    reading_text = json_string(reading)
    numeric_text = when(
        reading_text.rlike(_NUMERIC_STRING_PATTERN), translate(reading_text, ",", ".")
    )
    fields = {
        "sensor_id": get_last_value("_texts", "sensor_id"),
        "event_time": json_time(get_last_value("_values", "timestamp")),
        "reading": coalesce(json_double(reading), numeric_text.try_cast("double")),
        "metric_type": get_last_value("_texts", "metric_type"),
    }
    return parsed.withColumns(fields).drop("_texts", "_values")


def recover_corrupt_records(corrupt_records: DataFrame) -> DataFrame:
    """Add a ``recovered`` flag and the leniently decoded sensor fields, null unless recovered."""
    decoded = decode_leniently(corrupt_records).withColumn(
        "recovered", is_complete_sensor_record()
    )
    return decoded.withColumns(
        {
            field.column: when(col("recovered"), col(field.column))
            for field in SENSOR_FORMAT
        }
    )


def origin_header() -> Column:
    """Build the lineage header that links a message to its source record."""
    return struct("record_id", "partition_no", "received_at").alias("origin")


def to_passthrough_messages(records: DataFrame) -> DataFrame:
    """Build messages that forward the keys and payloads of ``records`` byte for byte."""
    return records.select("msg_key", "payload", origin_header())


def build_message_columns(
    payload_format: PayloadFormat, key: str, *extra_columns: ColumnOrName
) -> list[Column]:
    """Build ``msg_key`` and a JSON ``payload`` of the format's fields plus ``extra_columns``."""
    return [
        col(key).cast("binary").alias("msg_key"),
        encode_json_payload(*outbound_fields(payload_format), *extra_columns).alias(
            "payload"
        ),
    ]
