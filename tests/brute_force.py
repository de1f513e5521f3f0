"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from itertools import permutations

import numpy as np
import pandas as pd

SERIES_KEYS = ["device_id", "metric_name"]


def compute_cusum_signals(readings: pd.DataFrame) -> pd.DataFrame:
    signals = []
    for series_key, rows in readings.sort_values(["event_time", "reading_id"]).groupby(
        SERIES_KEYS
    ):
        warm_up = rows.metric_value.iloc[:30]
        if warm_up.nunique() == 1:
            continue
        mean = warm_up.mean()
        stddev = warm_up.std()
        upper_sum = 0
        lower_sum = 0
        for row in rows.iloc[30:].itertuples():
            z_score = (row.metric_value - mean) / stddev
            upper_sum = max(0, upper_sum + z_score - 0.5)
            lower_sum = max(0, lower_sum - z_score - 0.5)
            if max(upper_sum, lower_sum) > 5:
                direction = "up" if upper_sum > lower_sum else "down"
                signals.append(
                    (
                        row.reading_id,
                        *series_key,
                        row.event_time,
                        direction,
                        max(upper_sum, lower_sum),
                    )
                )
                upper_sum = lower_sum = 0
    columns = ["reading_id", *SERIES_KEYS, "event_time", "direction", "cusum"]
    return pd.DataFrame(signals, columns=columns)


def compute_notifications(anomalies: pd.DataFrame) -> pd.DataFrame:
    notifications = []
    for series_key, rows in anomalies.sort_values(["received_at", "record_id"]).groupby(
        SERIES_KEYS
    ):
        last_notified_at, suppressed_count = None, 0
        for row in rows.itertuples():
            if (
                last_notified_at is None
                or row.received_at - last_notified_at >= pd.Timedelta(minutes=10)
            ):
                notifications.append(
                    (row.record_id, *series_key, row.received_at, suppressed_count)
                )
                last_notified_at = row.received_at
                suppressed_count = 0
            else:
                suppressed_count += 1
    return pd.DataFrame(
        notifications,
        columns=["record_id", *SERIES_KEYS, "notified_at", "suppressed_before"],
    )


def compute_trimmed_limits(readings: pd.DataFrame) -> pd.DataFrame:
    limits = []
    for series_key, values in readings.groupby(SERIES_KEYS).metric_value:
        inliers, rounds = values, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers, rounds = inliers[~is_outlier], rounds + 1
        sigma = inliers.std() if inliers.nunique() > 1 else 0.0
        limits.append(
            (
                *series_key,
                rounds,
                len(inliers),
                len(values) - len(inliers),
                inliers.mean(),
                sigma,
            )
        )
    limits_df = pd.DataFrame(
        limits, columns=[*SERIES_KEYS, "rounds", "kept", "removed", "center", "sigma"]
    )
    return limits_df.assign(
        ucl=limits_df.center + 3 * limits_df.sigma,
        lcl=limits_df.center - 3 * limits_df.sigma,
    )


def detect_level_segments(readings: pd.DataFrame) -> pd.DataFrame:
    def squared_error(values: np.ndarray) -> float:
        return ((values - values.mean()) ** 2).sum()

    def split_segment(points: pd.Series, penalty: float) -> list[pd.Series]:
        values = points.to_numpy()
        gains = {
            split: squared_error(values)
            - squared_error(values[:split])
            - squared_error(values[split:])
            for split in range(5, len(values) - 4)
        }
        best_split = max(gains, key=gains.get, default=None)
        if best_split is None or gains[best_split] <= penalty or np.ptp(values) < 1e-9:
            return [points]
        return split_segment(points.iloc[:best_split], penalty) + split_segment(
            points.iloc[best_split:], penalty
        )

    segments = []
    for series_key, rows in readings.groupby(SERIES_KEYS):
        points = rows.groupby(rows.event_time.dt.floor("min")).metric_value.mean()
        for segment_no, segment in enumerate(
            split_segment(points, 2 * points.var() * math.log(len(points))), 1
        ):
            segments.append(
                (
                    *series_key,
                    segment_no,
                    *segment.index[[0, -1]],
                    len(segment),
                    segment.mean(),
                )
            )
    columns = [
        *SERIES_KEYS,
        "segment_no",
        "first_minute",
        "last_minute",
        "points",
        "level_value",
    ]
    return pd.DataFrame(segments, columns=columns)


def linked_groups(alerts: pd.DataFrame) -> pd.DataFrame:
    dates_by_pair = defaultdict(set)
    for minute, devices in alerts.groupby(alerts.event_time.dt.floor("min")).device_id:
        for pair in permutations(set(devices), 2):
            dates_by_pair[pair].add(minute.date())
    neighbors = {device: set() for device in alerts.device_id}
    for (device, other_device), shared_dates in dates_by_pair.items():
        if len(shared_dates) > 1:
            neighbors[device].add(other_device)
    rows = []
    for device in neighbors:
        component = {device}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        rows.append(
            (
                device,
                min(component, key=str.encode),
                len(component),
                len(neighbors[device]),
            )
        )
    return pd.DataFrame(rows, columns=["device_id", "group_id", "group_size", "links"])


def recover_fields(payload: bytes | None) -> tuple | None:
    """Leniently parse a corrupt payload into (sensor, time, reading, metric), or return None."""
    try:
        body = json.loads(payload.decode())
        (body,) = body if isinstance(body, list) else [body]
        fields = {name.lower(): value for name, value in body.items()}
        timestamp, reading, sensor_id = (
            fields["timestamp"],
            fields["reading"],
            fields["sensor_id"],
        )
        is_epoch = type(timestamp) is int
        timestamp = (
            datetime.fromtimestamp(timestamp, UTC)
            if is_epoch
            else datetime.fromisoformat(timestamp)
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    if isinstance(reading, str) and re.fullmatch(r" *-?\d+([.,]\d+)? *", reading):
        reading = float(reading.replace(",", "."))
    if sensor_id is None or type(reading) not in (int, float):
        return None
    return (
        str(sensor_id),
        timestamp.replace(tzinfo=timestamp.tzinfo or UTC),
        reading,
        fields.get("metric_type"),
    )


def parse_json_object(payload: bytes | None) -> dict | None:
    """Parse the payload as a single strict JSON object, or return None if it is not one."""
    try:
        body = json.loads(payload.decode(), parse_constant=int)
    except (AttributeError, ValueError):
        return None
    return body if isinstance(body, dict) else None


def profile_json_fields(
    records: pd.DataFrame, declared_fields: dict[str, tuple[str, ...]]
) -> pd.DataFrame:
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    occurrences_by_field = defaultdict(list)
    feed_totals = defaultdict(int)
    for feed, key, payload, timestamp in records.itertuples(index=False):
        if (body := parse_json_object(payload)) is not None:
            feed_totals[feed] += 1
            observed_types = {
                name: json_types.get(type(value), "number")
                for name, value in body.items()
            }
            for name, json_type in (
                dict.fromkeys(declared_fields[feed], "absent") | observed_types
            ).items():
                occurrences_by_field[feed, name, json_type].append((key, timestamp))
    return pd.DataFrame(
        {
            "feed": feed,
            "field_name": name,
            "json_type": json_type,
            "is_declared": name in declared_fields[feed],
            "records": len(occurrences),
            "feed_share": len(occurrences) / feed_totals[feed],
            "senders": len({key for key, _ in occurrences} - {None}),
            "first_seen": min(timestamp for _, timestamp in occurrences),
            "last_seen": max(timestamp for _, timestamp in occurrences),
        }
        for (feed, name, json_type), occurrences in occurrences_by_field.items()
    )
