"""Check queries that have no reference SQL against brute-force results or their error bounds."""

import json
import math
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import DEVICE_FIELDS, SENSOR_FIELDS
from tests.compare import assert_same_rows, select

DATASETS = ("sf0.01", "awkward")
USABLE_READINGS_SQL = "SELECT * FROM usable_readings"


def encode_non_finite(value):
    """Encode NaN and infinities as strings, as messages do; return other values unchanged."""
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


@pytest.mark.query("cusum_shift_stream", *DATASETS)
def test_cusum_signals_match_brute_force(result):
    readings = select(f"{USABLE_READINGS_SQL} WHERE is_on_time", result.data_dir)
    assert_same_rows(result.table, brute_force.compute_cusum_signals(readings))


@pytest.mark.query("alert_cooldown_stream", *DATASETS)
def test_notifications_match_brute_force(result):
    anomalies = select(
        """SELECT record_id, received_at, device_or_unknown AS device_id,
               metric_or_unknown AS metric_name
           FROM anomaly_records
           WHERE 1 IN (is_spc_anomaly, is_z_score_outlier, is_iforest_anomaly)""",
        result.data_dir,
    )
    assert_same_rows(result.table, brute_force.compute_notifications(anomalies))


@pytest.mark.query("payload_schema_drift", *DATASETS)
def test_field_profile_matches_brute_force(result):
    records = select(
        """SELECT feed, msg_key, payload, received_at FROM decoded_records
           WHERE feed IN ('device', 'sensor')""",
        result.data_dir,
    )
    declared_fields = {
        "device": ("timestamp", *DEVICE_FIELDS),
        "sensor": ("timestamp", *SENSOR_FIELDS),
    }
    assert_same_rows(
        result.table, brute_force.profile_json_fields(records, declared_fields)
    )


@pytest.mark.query("trimmed_control_limits", *DATASETS)
def test_trimmed_limits_match_brute_force(result):
    assert_same_rows(
        result.table,
        brute_force.compute_trimmed_limits(
            select(USABLE_READINGS_SQL, result.data_dir)
        ),
    )


@pytest.mark.query("change_point_segments", *DATASETS)
def test_level_segments_match_brute_force(result):
    assert result.frame.segment_no.max() > 2
    assert_same_rows(
        result.table,
        brute_force.detect_level_segments(select(USABLE_READINGS_SQL, result.data_dir)),
    )


@pytest.mark.query("co_alerting_device_groups", "sf0.1", "awkward")
def test_linked_device_groups_match_brute_force(result):
    alerts = select(
        "SELECT * FROM anomaly_alerts WHERE device_id <> ''", result.data_dir
    )
    assert result.frame.group_size.max() > 2
    assert_same_rows(result.table, brute_force.linked_groups(alerts))


@pytest.mark.query("corrupt_payload_replay", *DATASETS)
def test_recovered_payloads_match_brute_force(result):
    corrupt_records = select(
        "SELECT record_id, payload FROM sensor_records WHERE NOT is_valid",
        result.data_dir,
    )
    expected = {}
    for record_id, payload in corrupt_records.itertuples(index=False):
        fields = brute_force.recover_fields(payload)
        expected[record_id] = (fields is not None, *(fields or [None] * 4))
    rows = [tuple(row.values()) for row in result.table.to_pylist()]
    assert len(rows) == len(expected)
    assert {row[0]: row[1:] for row in rows} == expected
    assert 0 < result.frame.recovered.mean() < 1


@pytest.mark.query("dedup_readings_stream", *DATASETS)
def test_deduplication_keeps_one_source_row_per_reading(result):
    dedup_keys = ["device_id", "metric_name", "event_time", "metric_value"]
    readings = select(f"{USABLE_READINGS_SQL} WHERE is_on_time", result.data_dir)
    assert_same_rows(
        result.table.select(dedup_keys), readings[dedup_keys].drop_duplicates()
    )
    assert (
        len(result.frame.merge(readings, on=[*dedup_keys, "reading_id"]))
        == result.table.num_rows
    )


@pytest.mark.query("anomaly_message_encoding", *DATASETS)
def test_encoded_messages_round_trip_to_stored_values(result):
    stored_metrics = select(
        """SELECT insert_id, event_time AS timestamp, device_id, metric_name, metric_value,
               moving_avg, moving_stddev, z_score, is_spc_anomaly,
               (isfinite(z_score) AND z_score > 3.5)::INT AS is_z_score_outlier
           FROM current_metrics WHERE is_spc_anomaly = 1 OR is_z_score_outlier = 1""",
        result.data_dir,
    )
    expected = stored_metrics.set_index("insert_id").to_dict("index")
    assert sorted(result.frame.insert_id) == sorted(expected)
    for insert_id, key, payload in result.frame.itertuples(index=False):
        fields = json.loads(payload)
        fields["timestamp"] = datetime.fromisoformat(fields["timestamp"])
        assert key == fields["device_id"]
        assert fields == {
            name: encode_non_finite(value)
            for name, value in expected[insert_id].items()
        }


@pytest.mark.query("approx_quantile_limits", "sf0.1", "awkward")
def test_approx_quantiles_are_within_rank_error_bound(result):
    readings = select(USABLE_READINGS_SQL, result.data_dir)
    groups = readings.groupby(["metric_name", readings.event_time.dt.date]).metric_value
    assert result.table.num_rows == groups.ngroups
    for metric, date, count, *estimates in result.frame.itertuples(index=False):
        values = np.sort(groups.get_group((metric, date)))
        assert count == len(values)
        for quantile, estimate in zip((0.00135, 0.5, 0.99865), estimates, strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.0002 * count + 1


@pytest.mark.query("approx_active_devices", "sf0.1", "awkward")
def test_approx_device_counts_are_within_error_bound(result):
    exact_counts = select(
        """SELECT grain, metric_name, date_trunc(grain, event_time) AS period_start,
               count(*) AS readings, count(DISTINCT device_id) AS exact
           FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM device_readings)
           WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND metric_name IS NOT NULL
           GROUP BY ALL""",
        result.data_dir,
    )
    joined = result.frame.merge(exact_counts)
    assert len(joined) == len(exact_counts) == result.table.num_rows
    assert ((joined.devices - joined.exact).abs() <= 0.03 * joined.exact).all()


@pytest.mark.query("approx_heavy_devices", "sf0.1", "awkward")
def test_reports_heavy_hitters_and_excludes_low_volume_devices(result):
    exact_counts = select(
        """SELECT date_trunc('hour', received_at) AS received_hour, device_id, count(*) AS exact,
               sum(count(*)) OVER (PARTITION BY received_hour)::BIGINT AS total
           FROM device_readings WHERE device_id IS NOT NULL GROUP BY received_hour, device_id""",
        result.data_dir,
    )
    joined = exact_counts.merge(result.frame, how="left")
    reported = joined.dropna()
    unreported = joined[joined.estimated_readings.isna()]
    assert len(reported) == result.table.num_rows
    assert (unreported.exact < 0.01 * unreported.total).all()
    assert (reported.exact >= 0.008 * reported.total).all()
    assert (reported.hour_readings == reported.total).all()
    assert (
        (reported.estimated_readings - reported.exact).abs() <= 0.001 * reported.total
    ).all()
