"""Edge-case test data for a small plant.

All data is synthetic, including the malformed payloads. The data is skewed: one series produces
a third of the readings and one reading is duplicated hundreds of times. It also covers nulls,
non-finite values, reset clocks, future timestamps, arrivals exactly at the lateness threshold,
ids beyond double precision, names that are unsafe in paths, and plant-wide alert storms.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from gaugeline.sources.tables import SCHEMAS
from tests.small_tables import MIDNIGHT, arrow_table

FIRST_ID = 2**60 + 1
DEVICE_NAMES = [
    "mill-1",
    "MILL-1",
    "mill-1 ",
    "",
    "../up",
    "a=b%2F/c",
    '炉 "q"\\',
    "ü" * 200,
    "..",
    "x\ny",
]
METRICS = ["temperature", "voltage", "füllstand"]
DEVICE_FIELDS = ("device_id", "metric_name", "metric_value")
SENSOR_FIELDS = ("sensor_id", "metric_type", "reading")
ANOMALY_TYPES = ["SPC_3SIGMA", "Z_SCORE_OUTLIER", "ISOLATION_FOREST"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"7",
    b"[]",
    b"{}",
    b"ERR 5",
    b'{"a":"\xff"}',
    b'{"a":1} x',
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table as Parquet, leaving it empty if no rows are provided."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        storage_schema = schema.replace(" ts timestamp", " ts timestamp_ntz")
        pq.write_table(
            arrow_table(storage_schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    inserts = _generate_store_inserts(rng, readings)
    alerts = _generate_alerts(rng, inserts)
    labels = ["normal", "normal", "spike", "stuck", None]
    return {
        "device_readings": readings,
        "reading_labels": [(row[0], rng.choice(labels)) for row in readings[::7]],
        "device_messages": _generate_records(rng, readings[::2], *DEVICE_FIELDS),
        "sensor_messages": _generate_records(rng, readings[1::2], *SENSOR_FIELDS),
        "dead_letters": _generate_dead_letters(rng, alerts),
        "sensor_metrics": inserts,
        "anomaly_alerts": alerts,
        "metric_specs": [
            ("temperature", "°C", 56.0, 80.0),
            ("voltage", None, math.nan, 70.0),
            ("unused", "m", None, math.inf),
        ],
        "events": _generate_events(rng),
        "gateway_messages": _inject_corruption_burst(
            _generate_records(rng, readings, *SENSOR_FIELDS)
        ),
    }


def _inject_corruption_burst(records: list[tuple]) -> list[tuple]:
    """Corrupt every payload that partition 1 receives during a 15-minute window."""
    start, end = (MIDNIGHT - timedelta(minutes=minutes) for minutes in (25, 10))
    return [
        (
            record_id,
            partition,
            key,
            b"{}" if partition == 1 and start <= received_at < end else payload,
            received_at,
        )
        for record_id, partition, key, payload, received_at in records
    ]


def _random_value(rng: random.Random, mean: float) -> float | None:
    if rng.random() < 0.04:
        return rng.choice([None, math.nan, math.inf, -math.inf, -999.0, mean + 40])
    return mean + rng.gauss(0, 1)


def _generate_readings(rng: random.Random) -> list[tuple]:
    start = MIDNIGHT - timedelta(minutes=45)
    readings = []
    for step in range(1500):
        value = (
            0.1
            if 300 <= step < 700 or step > 1450
            else _random_value(rng, 60 + 9 * (step > 900))
        )
        readings.append(
            (start + timedelta(seconds=3 * step), "hot", "temperature", value)
        )
    readings += [readings[800]] * 400
    intervals = [5, 10, 0.0004, 130, 300, 300.000001, 420]
    for device in DEVICE_NAMES:
        event_time = start + timedelta(minutes=rng.randrange(20))
        for _ in range(70):
            interval = rng.choices(intervals, [30, 30, 3, 3, 2, 2, 1])
            event_time += timedelta(seconds=interval[0])
            readings += [
                (event_time, device, metric, _random_value(rng, 65))
                for metric in METRICS
            ]
    for step in range(40):
        event_time = MIDNIGHT + timedelta(seconds=20 * step - 400)
        readings.append((event_time, "offset", "pressure", 1e6 + rng.gauss(0, 0.5)))
        readings.append((event_time, "zeros", "tilt", rng.choice([0.0, -0.0])))
        readings.append((event_time, "zeros", "tilt", 0.0))
        readings += [
            (event_time, f"flat-{n}", "humidity", 0.1 if n else 5e5) for n in range(5)
        ]
    readings += [
        (None, "hot", "temperature", 1.0),
        (MIDNIGHT, None, "temperature", 500.0),
        (MIDNIGHT, None, "temperature", 61.0),
        (MIDNIGHT, "hot", None, 2.0),
        (MIDNIGHT, "hot", None, 3.0),
        (MIDNIGHT, "lonely", "spoilt", math.inf),
        (MIDNIGHT, "lonely", "single", 4.0),
    ]
    delays = [0, 1.5, -40, 600, 600.000001, 2500]
    weights = [20, 60, 5, 5, 3, 2]
    deliveries = [
        (
            *row,
            (row[0] or MIDNIGHT) + timedelta(seconds=rng.choices(delays, weights)[0]),
        )
        for row in readings + rng.sample(readings, 100)
    ]
    reset_clock_times = (
        datetime(2000, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 58, 1, tzinfo=UTC),
    )
    rng.shuffle(deliveries)
    for event_time in (*reset_clock_times, MIDNIGHT + timedelta(minutes=38)):
        deliveries += [(event_time, "mill-1", "voltage", 64.0, start)] * 2
    return [(FIRST_ID + index, *row) for index, row in enumerate(deliveries)]


def _random_timestamp_format(
    rng: random.Random, timestamp: datetime | None
) -> str | int:
    if timestamp is None:
        return "not-set"
    return rng.choice(
        [
            timestamp.isoformat(),
            timestamp.replace(tzinfo=None).isoformat(),
            timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
            (
                timestamp.isoformat().replace("+00:00", "Z")
                if timestamp.microsecond
                else int(timestamp.timestamp())
            ),
        ]
    )


def _to_json_value(value: float | None) -> float | str | None:
    return value if value is None or math.isfinite(value) else json.dumps(value)


def _generate_records(
    rng: random.Random,
    readings: list[tuple],
    sender_field: str,
    metric_field: str,
    value_field: str,
) -> list[tuple]:
    records = []
    for record_id, event_time, device, metric, value, received_at in readings:
        fields = {
            "timestamp": _random_timestamp_format(rng, event_time),
            sender_field: device,
            metric_field: metric,
        }
        fields[value_field] = _to_json_value(value)
        variants = [
            [fields],
            {name.upper(): field_value for name, field_value in fields.items()},
            fields | {value_field: " 12,5"},
            fields | {value_field: True},
            fields | {sender_field: 7, "extra": {value_field: 1}},
        ]
        body = rng.choice(variants) if rng.random() < 0.03 else fields
        payload = json.dumps(body, ensure_ascii=rng.random() < 0.5).encode()
        if rng.random() < 0.03:
            payload = rng.choice([*MALFORMED_PAYLOADS, payload[:-1]])
        key = (
            rng.choice([None, b"\xff"])
            if rng.random() < 0.05
            else (device or "").encode()
        )
        records.append((record_id, rng.randrange(3), key, payload, received_at))
    return records


def _generate_store_inserts(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    keys = [
        row[1:4] for row in readings[:60] if None not in row and not row[1].microsecond
    ]
    for month_boundary in (
        datetime(2023, 10, 1),
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
    ):
        for step in range(-100, 100):
            event_time = month_boundary.replace(tzinfo=UTC) + timedelta(
                seconds=2 * step
            )
            keys.append((event_time, "hot", "temperature"))
            keys.append((event_time, rng.choice(DEVICE_NAMES), rng.choice(METRICS)))
    keys += rng.choices(keys, k=600) + [keys[-2]] * 300
    rng.shuffle(keys)
    inserts = []
    for index, key in enumerate(keys):
        value = _random_value(rng, 65) or math.nan
        z_score = abs(value - 65)
        inserts.append(
            (FIRST_ID + index, *key, value, 65.0, 1.0, z_score, int(z_score > 3))
        )
    rng.shuffle(inserts)
    return inserts


def _generate_alerts(rng: random.Random, inserts: list[tuple]) -> list[tuple]:
    offsets = [0, 0, 1, -300, 300, 300.001, 4000]
    alert_keys = [
        (event_time + timedelta(seconds=rng.choice(offsets)), device, metric)
        for _, event_time, device, metric, *_ in rng.sample(inserts, 400)
    ]
    devices = [f"pump-{index}" for index in range(120)]
    for days_ago, minute, device_count in [
        (50, 0, 50),
        (50, 1, 40),
        (20, 0, 45),
        (1, 0, 35),
    ]:
        event_time = MIDNIGHT - timedelta(days=days_ago, minutes=-minute)
        alert_keys += [
            (event_time, device, "voltage")
            for device in rng.sample(devices, device_count)
        ]
    for _ in range(150):
        event_time, start = MIDNIGHT - timedelta(
            hours=rng.randrange(2000)
        ), rng.randrange(120)
        alert_keys += [
            (event_time, device, "")
            for device in devices[start : start + rng.randrange(1, 5)]
        ]
    alerts = []
    for key in alert_keys:
        for anomaly_type in rng.sample(ANOMALY_TYPES, rng.randrange(1, 3)):
            alert_id = str(uuid.UUID(int=rng.getrandbits(128)))
            alerts.append(
                (
                    alert_id,
                    *key,
                    _random_value(rng, 65) or math.nan,
                    66.0,
                    64.0,
                    anomaly_type,
                )
            )
    return alerts + rng.choices(alerts, k=50)


def _generate_dead_letters(rng: random.Random, alerts: list[tuple]) -> list[tuple]:
    records = []
    sampled_alerts = rng.choices(alerts[:500], k=500)
    for index, (_, event_time, device, metric, value, *_) in enumerate(sampled_alerts):
        fields = {
            "timestamp": _random_timestamp_format(
                rng, event_time + timedelta(microseconds=rng.choice([0, 700]))
            ),
            "device_id": device,
            "metric_name": metric,
            "metric_value": _to_json_value(value),
            "moving_avg": 65 + rng.random(),
            "moving_stddev": 1,
            "z_score": _to_json_value(abs(value - 65)),
            "is_spc_anomaly": rng.randrange(2),
            "is_z_score_outlier": rng.randrange(2),
            "is_iforest_anomaly": rng.choice([0, 0, 0, 1, 1, 1, 2, "1", True]),
        }
        if rng.random() < 0.2:
            del fields[rng.choice(list(fields))]
        payload = json.dumps(fields, indent=rng.choice([None, 2])).encode()
        if rng.random() < 0.1:
            payload = rng.choice(MALFORMED_PAYLOADS)
        offset = timedelta(days=rng.choice([-3, 0]), minutes=rng.randrange(-30, 30, 2))
        records.append((FIRST_ID + index, None, payload, MIDNIGHT + offset))
    return records + rng.choices(records, k=40)


def _generate_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        *(datetime(2024, 3, 9) + timedelta(minutes=30 * step) for step in range(150)),
    ]
    event_types = ["view", "View", None]
    return [
        (
            index // 2,
            rng.choice(timestamps),
            1,
            rng.choice(event_types),
            _random_value(rng, 9),
            "{}",
        )
        for index in range(600)
    ]
