"""File and JDBC storage: upserts, idempotent writes, partition pruning and retention."""

import json
import uuid
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from gaugeline.batch import retention
from gaugeline.batch.loads import SensorBackfill
from gaugeline.batch.maintenance import load_alerts, merge_dead_letters, upsert_readings
from gaugeline.functions.times import HOUR, MINUTE
from gaugeline.operators.decoding import decode
from gaugeline.sources.alerts_table import AlertsTable
from gaugeline.sources.folders import AppendTable, Location
from gaugeline.sources.metrics_store import (
    STORE_KEY,
    STORE_SCHEMA,
    MetricsStore,
    open_store,
)
from gaugeline.sources.tables import SCHEMAS
from tests.awkward_tables import ANOMALY_TYPES, DEVICE_NAMES
from tests.small_tables import (
    at,
    make_payload,
    records,
    to_sorted_tuples,
    create_series_df,
    table,
)

DECEMBER = datetime(2023, 12, 31, 23, tzinfo=UTC)
JANUARY = datetime(2024, 1, 1, tzinfo=UTC)


def stored(session, *rows):
    """Build a DataFrame with the store schema from (event time, device, value) tuples."""
    full_rows = [
        (time, device, "heat", value, 0, 1, 0, 0) for time, device, value in rows
    ]
    return table(session, STORE_SCHEMA, full_rows)


def content(df):
    return to_sorted_tuples(df, "event_time", "device_id", "metric_value")


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_named_append_is_atomic_and_idempotent(session, tmp_path):
    append_table = AppendTable(session, str(tmp_path), "id bigint")
    failing_col = when(col("id") < 3, col("id")).otherwise(
        raise_error(lit("on purpose"))
    )
    with pytest.raises(SparkRuntimeException, match="on purpose"):
        append_table.append(
            session.range(4, numPartitions=2).select(failing_col.alias("id")), "batch"
        )
    assert not get_parquet_mtimes(tmp_path)
    append_table.append(session.range(2), "batch")
    append_table.append(session.range(9), "batch")
    assert to_sorted_tuples(append_table.read()) == [(0,), (1,)]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(session, tmp_path):
    store = MetricsStore(session, str(tmp_path))
    existing_rows = [(DECEMBER, "mill", 1), (at(), "mill", 2), (at(), "pump", 3)]
    store.replace_slices(stored(session, *existing_rows))
    december_mtimes = get_parquet_mtimes(tmp_path / "yyyymm=202312")
    readings_df = create_series_df(
        session, [(at(), 4), (at(seconds=0.0004), 5), (at(1), 6)]
    )

    outcomes = to_sorted_tuples(
        upsert_readings(store, readings_df), "metric_value", "outcome"
    )
    assert outcomes == [(1, "kept"), (3, "kept"), (5, "replaced"), (6, "inserted")]
    rows_after_first_upsert = to_sorted_tuples(store.read())
    upsert_readings(store, readings_df)
    assert to_sorted_tuples(store.read()) == rows_after_first_upsert
    assert get_parquet_mtimes(tmp_path / "yyyymm=202312") == december_mtimes


def plain_values(folder):
    """Return the sorted metric values of all Parquet files in ``folder``, bypassing the store."""
    tables = (pq.ParquetFile(path).read() for path in get_parquet_mtimes(folder))
    return sorted(
        value for pa_table in tables for value in pa_table["metric_value"].to_pylist()
    )


def test_latest_insert_wins_and_only_slices_from_other_writers_are_archived(
    session, tmp_path
):
    store = MetricsStore(session, str(tmp_path / "store"))
    store.insert(stored(session, (at(), "mill", 9), (at(), "pump", 9)))
    store.insert(stored(session, (at(), "mill", 5)))
    assert content(store.read()) == [(at(), "mill", 5), (at(), "pump", 9)]
    assert plain_values(tmp_path) == [5, 9]
    MetricsStore(session, str(tmp_path / "store")).insert(
        stored(session, (at(), "mill", 1))
    )
    assert plain_values(tmp_path / "store") == [1, 9]
    assert list(map(plain_values, store.superseded())) == [[5, 9]]


def test_write_amplification_stays_bounded_as_partition_grows(session, tmp_path):
    store = MetricsStore(session, str(tmp_path / "store"))
    rows_written = []
    for batch in range(40):
        mtimes_before, minutes = get_parquet_mtimes(tmp_path), range(
            20 * batch, 20 * batch + 25
        )
        store.insert(
            stored(session, *((at(minute), "mill", minute) for minute in minutes))
        )
        new_files = get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()
        rows_written.append(sum(pq.read_metadata(path).num_rows for path in new_files))
    assert max(rows_written) == max(rows_written[:3]) == 65
    assert plain_values(tmp_path) == list(range(805))


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_or_repeated_compaction_counts_each_reading_once(
    session, tmp_path, monkeypatch, renames
):
    store = MetricsStore(session, str(tmp_path / "store"))
    times = [DECEMBER - HOUR, DECEMBER, DECEMBER + MINUTE, JANUARY]
    df = stored(
        session, *((time, "mill", value) for value, time in enumerate(times, 1))
    )
    store.insert(
        df.withColumn("is_spc_anomaly", (col("metric_value") == 3).cast("bigint"))
    )
    january_mtimes = get_parquet_mtimes(tmp_path / "store/yyyymm=202401")
    rename_counter = count()
    original_rename = Location.publish_as

    def failing_rename(source, target):
        if source.path.startswith(str(tmp_path)) and next(rename_counter) == renames:
            raise ConnectionError("on purpose")
        original_rename(source, target)

    monkeypatch.setattr(Location, "publish_as", failing_rename)
    with pytest.raises(ConnectionError):
        retention.compact_expired_rows(store, JANUARY)
    for _ in range(2):
        retention.compact_expired_rows(store, JANUARY)
    retained = to_sorted_tuples(
        retention.read_all_tiers(store), "tier", "readings", "mean_value"
    )
    assert retained == [("daily", 2, 1.5), ("raw", 1, 3), ("raw", 1, 4)]
    assert get_parquet_mtimes(tmp_path / "store/yyyymm=202401") == january_mtimes


@pytest.mark.parametrize("write", ["insert", "upsert", "replace_slices"])
def test_files_are_sorted_by_key(session, tmp_path, write):
    store = MetricsStore(session, str(tmp_path))
    rows = [
        (at(minutes), name, 0) for minutes in (3, -5, 1, -2) for name in DEVICE_NAMES
    ]
    getattr(store, write)(stored(session, *rows))
    assert store.read().count() == len(rows)
    for path in store.read().inputFiles():
        keys = pq.read_table(path, columns=list(STORE_KEY))
        assert keys.equals(keys.sort_by([(name, "ascending") for name in STORE_KEY]))


def test_read_range_prunes_month_partitions(session, tmp_path):
    store = MetricsStore(session, str(tmp_path))
    store.replace_slices(
        stored(session, *((t, "mill", 1) for t in (DECEMBER, JANUARY, at())))
    )
    range_df = store.read_range("heat", DECEMBER, at())
    assert to_sorted_tuples(range_df, "event_time") == [(DECEMBER,), (JANUARY,)]
    assert not any("yyyymm=202403" in path for path in range_df.inputFiles())
    with pytest.raises(ValueError, match="time zone"):
        store.read_range("heat", datetime(2024, 1, 1), at())


def test_jdbc_store_keeps_one_row_per_key(session):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    store = open_store(session, url)
    assert content(store.read()) == []
    store.insert(
        stored(session, (DECEMBER, "mill", 1), (at(), "mill", 2), (at(), "MILL", 3))
    )
    for _ in range(2):
        open_store(session, url).insert(stored(session, (at(), "mill", 4)))
    assert content(store.read()) == [
        (DECEMBER, "mill", 1),
        (at(), "MILL", 3),
        (at(), "mill", 4),
    ]
    assert to_sorted_tuples(store.read(), "yyyymm") == [(202312,), (202403,), (202403,)]


def test_jdbc_store_only_appends_when_database_replaces_by_key(session):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    store = open_store(session, url, replaces_by_key=True)
    for value in (1, 2):
        store.insert(stored(session, (at(), "mill", value)))
    assert content(store.read()) == [(at(), "mill", 1), (at(), "mill", 2)]


def test_load_alerts_is_idempotent(session, tmp_path):
    alerts = AlertsTable(session, str(tmp_path))
    readings_df = create_series_df(
        session, [(at(seconds=n), 900 if n == 0 else n % 3) for n in range(40)]
    )
    load_alerts(alerts, readings_df)
    initial_rows = to_sorted_tuples(alerts.read())
    load_alerts(alerts, readings_df)
    assert to_sorted_tuples(alerts.read()) == initial_rows
    assert len(initial_rows) == len({alert_id for alert_id, *_ in initial_rows})
    spike_counts_df = (
        alerts.read().filter("observed_value = 900").groupBy("anomaly_type").count()
    )
    assert to_sorted_tuples(spike_counts_df) == [
        (kind, 5) for kind in sorted(ANOMALY_TYPES)
    ]


def test_merge_dead_letters_inserts_only_missing_alerts(session, tmp_path):
    alerts = AlertsTable(session, str(tmp_path))
    existing_alert = ("known", at(), "mill", "heat", 1, 2, 0, "SPC_3SIGMA")
    alerts.add(table(session, SCHEMAS["anomaly_alerts"], [existing_alert]))
    scores = {
        "moving_avg": 1,
        "moving_stddev": 1,
        "is_spc_anomaly": 1,
        "is_z_score_outlier": 1,
    }
    anomaly_payload = json.dumps(json.loads(make_payload(at(), 9)) | scores).encode()
    for expected_outcome in ("inserted", "present"):
        merged_df = merge_dead_letters(
            alerts, records(session, [(anomaly_payload, at())] * 2)
        )
        outcomes = to_sorted_tuples(merged_df, "anomaly_type", "outcome")
        assert outcomes == [
            ("SPC_3SIGMA", "present"),
            ("Z_SCORE_OUTLIER", expected_outcome),
        ]
    inserted_alert, unchanged_alert = to_sorted_tuples(alerts.read())
    assert unchanged_alert == existing_alert
    assert inserted_alert[1:] == (at(), "mill", "heat", 9, 4, -2, "Z_SCORE_OUTLIER")


def test_backfill_overwrites_previous_output(session, tmp_path):
    backfill = SensorBackfill(session, str(tmp_path))
    for value, malformed in ((1, b"junk"), (2, b"\xff")):
        backfill.run(
            records(session, [(make_payload(at(), value), at(500)), (malformed, at())])
        )
    assert to_sorted_tuples(backfill.scores.read(), "reading") == [(2,)] * 5
    assert to_sorted_tuples(backfill.quarantine.read(), "payload") == [(b"\xff",)]
    assert len(backfill.scores.superseded()) == 1
