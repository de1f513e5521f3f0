"""Tests for payload decoding and encoding. All payloads, including malformed ones, are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import col

from gaugeline.functions.payloads import (
    FLAG_FIELDS,
    NAME_FIELDS,
    SENSOR_COLUMNS,
    SENSOR_FORMAT,
)
from gaugeline.operators.decoding import (
    filter_corrupt_sensor_records,
    corruption_reason,
    decode,
    build_message_columns,
    recover_corrupt_records,
)
from gaugeline.operators.fields import profile_json_fields
from tests.small_tables import at, records, to_sorted_tuples, table

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"null",
    b"7",
    b'"text"',
    b"plain text",
    b'[{"sensor_id": "a"}]',
    b'{"sensor_id": "a"',
    b'{"sensor_id": "a"} trailing',
    b'{"sensor_id": "a"}, {"sensor_id": "b"}',
    b'{"sensor_id": "a"}, null',
    b'{"sensor_id": "a"}]',
    b'{"sensor_id": "a", "reading": 1},null] junk',
    b"{'sensor_id': 'a'}",
    b'{"sensor_id": "a", "reading": NaN}',
    b'{"sensor_id": "\xff"}',
]
FIELD_CASES = {
    ("sensor_id", "sensor_id"): {
        '" a/\\u00e4 "': " a/ä ",
        '""': "",
        "7": "7",
        "true": "true",
        "[1,2]": "[1,2]",
        "null": None,
        '"a", "sensor_id": "b"': "b",
        '"a", "SENSOR_ID": "b", "extra": {"sensor_id": "c"}': "a",
    },
    ("reading", "reading"): {
        "2": 2.0,
        "-0.1": -0.1,
        "1e3": 1000.0,
        "0.30000000000000004": 0.1 + 0.2,
        "1" + "0" * 40: 1e40,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
        '"+INF"': None,
        '"12.5"': None,
        "true": None,
        '{"reading": 1}': None,
        '1, "reading": "bad"': None,
    },
    ("timestamp", "event_time"): {
        '"2024-03-01T00:00:00.000001Z"': at(seconds=0.000001),
        '"2024-03-01T05:30:00+05:30"': at(),
        '"2024-03-01T00:00:00"': at(),
        '"2024-03-01 00:01"': at(1),
        '"2024-03-01T01:00+01:00"': at(),
        '"2024-03-01"': at(),
        '"20240301T000100Z"': at(1),
        '"2024-03-01T00:00:00,5Z"': at(seconds=0.5),
        "1709251200": at(),
        "1709251200.5": None,
        '"1709251200"': None,
        "9" * 18: None,
        '"2024-02-30T00:00:00Z"': None,
        '"12:30"': None,
        '"2024"': None,
    },
}


def decode_payloads(session, payloads, payload_format=SENSOR_FORMAT):
    return decode(
        records(session, [(payload, at()) for payload in payloads]), payload_format
    )


def values(df, *columns):
    return [row[1:] for row in to_sorted_tuples(df, "record_id", *columns)]


def test_non_object_payloads_decode_to_null_fields(session):
    fields = values(
        decode_payloads(session, NON_OBJECT_PAYLOADS), "is_object", *SENSOR_COLUMNS
    )
    assert fields == [(False, None, None, None, None)] * len(NON_OBJECT_PAYLOADS)


def test_field_profile_infers_json_type_from_last_value_per_key(session):
    payload = rb'{"a":1,"\u0061":"1","A":"{","q\"":{"x":1,"x":2},"":[],"n":1e999,"device_id":null}'
    profile_df = profile_json_fields(
        {"feed": (records(session, [(payload, at()), (b"[]", at())]), NAME_FIELDS)}
    )
    assert dict(
        to_sorted_tuples(profile_df.filter("feed_share = 1"), "field_name", "json_type")
    ) == {
        "a": "string",
        "A": "string",
        'q"': "object",
        "": "array",
        "n": "number",
        "device_id": "null",
        "metric_name": "absent",
    }


@pytest.mark.parametrize(("field", "column"), FIELD_CASES)
def test_invalid_field_decodes_to_null_without_affecting_other_fields(
    session, field, column
):
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    cases = FIELD_CASES[field, column]
    payloads = [
        f' {{"{field}": {text}, "metric_type": "m"}}\n'.encode() for text in cases
    ]
    fields = values(decode_payloads(session, payloads), column, "metric_type")
    assert fields == [(expected, "m") for expected in cases.values()]


def test_flags_must_be_json_integers(session):
    payloads = [
        b'{"is_spc_anomaly": %s}' % text for text in (b"1", b'"1"', b"1.0", b"true")
    ]
    flags = values(decode_payloads(session, payloads, FLAG_FIELDS), "is_spc_anomaly")
    assert flags == [(1,), (None,), (None,), (None,)]


def test_corrupt_records_keep_raw_payload_and_get_first_matching_reason(session):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b"\xff{": "not_object",
        b"{}": "no_sensor_id",
        b'{"sensor_id": "a"}': "no_reading",
    }
    valid_payload = b'{"sensor_id": "", "reading": "NaN"}'
    source_df = records(
        session, [(payload, at()) for payload in (*expected_reasons, valid_payload)]
    )
    corrupt_df = decode(filter_corrupt_sensor_records(source_df), SENSOR_FORMAT)
    with_reason_df = corrupt_df.withColumn("reason", corruption_reason())
    assert values(with_reason_df, "payload", "reason") == list(expected_reasons.items())


def test_recovers_only_formatting_errors(session):
    base_fields = '"sensor_id": "a", "timestamp": 1709251200'
    cases = {
        f'[{{{base_fields}, "reading": 1}}]': 1.0,
        f'{{{base_fields}, "reading": 1, "READING": 2}}': 2.0,
        f'{{{base_fields}, "reading": " -1,5 "}}': -1.5,
        f'{{{base_fields}, "reading": "1e3"}}': None,
        f'{{{base_fields}, "READING": "NaN"}}': None,
        f'[{{{base_fields}, "reading": 1}}, {{}}]': None,
        f'[[{{{base_fields}, "reading": 1}}]]': None,
        f'[{{{base_fields}, "reading": 1}}': None,
        '{"sensor_id": "a", "reading": "1"}': None,
    }
    recovered_df = recover_corrupt_records(
        records(session, [(text.encode(), at()) for text in cases])
    )
    assert values(recovered_df, "recovered", "sensor_id", "reading") == [
        (False, None, None) if value is None else (True, "a", value)
        for value in cases.values()
    ]


def test_encode_decode_round_trip(session):
    rows = [
        ("", None, -math.inf, None),
        ('q"\\\n炉😀', at(seconds=0.123456), 0.1 + 0.2, "7"),
        ("tiny", at(-30_000_000), 5e-324, "null"),
    ]
    schema = (
        "sensor_id string, event_time timestamp, reading double, metric_type string"
    )
    messages_df = table(session, schema, rows).select(
        *build_message_columns(SENSOR_FORMAT, "sensor_id")
    )
    decoded_df = decode(messages_df, SENSOR_FORMAT).filter(
        col("msg_key") == col("sensor_id")
    )
    assert to_sorted_tuples(decoded_df, *SENSOR_COLUMNS) == rows
