"""Streaming jobs across restarts, failures and late records, using synthetic messages."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit
from gaugeline.operators.decoding import decode
from gaugeline.settings import FLEET_CHART
from gaugeline.sources.feeds import ReplayFeed
from gaugeline.sources.tables import SCHEMAS, read_table
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.cooldown import notification_job
from gaugeline.streaming.cusum import Cusum, cusum_job
from gaugeline.streaming.runner import (
    LostReadingsError,
    running,
    supervise,
    write_parquet_stream,
)
from gaugeline.streaming.silence import SilenceDetector
from gaugeline.streaming.tables import LiveLimitsTable, deduplicate_readings
from tests.small_tables import (
    at,
    make_payload,
    records,
    to_sorted_tuples,
    create_series_df,
    table,
)


@pytest.fixture
def topic(session, tmp_path):
    return FolderTopic(session, str(tmp_path / "input"))


@pytest.fixture
def feed(session, tmp_path):
    return ReplayFeed(
        session, str(tmp_path / "input"), SCHEMAS["device_readings"], "reading_id"
    )


def send(topic, arrivals, first_id=0):
    """Deliver (payload, receive time) pairs, marked complete only up to the latest receive time."""
    max_received_at = max(received_at for _, received_at in arrivals)
    topic.deliver(records(topic.spark, arrivals, first_id), max_received_at, batches=1)


def send_readings(feed, *readings):
    """Deliver readings given as (id, event minute, arrival minute, value) tuples."""
    rows = [
        (n, at(event_minute), "mill", "heat", value, at(arrival_minute))
        for n, event_minute, arrival_minute, value in readings
    ]
    max_received_at = max(row[-1] for row in rows)
    feed.deliver(
        table(feed.spark, SCHEMAS["device_readings"], rows), max_received_at, batches=1
    )


def run_and_count_state_rows(job):
    """Run a single-query job to completion and return the number of rows in its state store."""
    with running(job) as (query,):
        query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def run_until_caught_up(stream_df, run):
    """Process all available input; return the cumulative output and the state row count."""
    path = f"{run.checkpoint}-output"
    state_rows = run_and_count_state_rows(
        [write_parquet_stream(stream_df, path, run, "output")]
    )
    return (
        stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        state_rows,
    )


def create_hour_of_partitioned_records(session):
    arrivals = [(make_payload(at(minute), minute), at(minute)) for minute in range(60)]
    return records(session, arrivals).withColumn(
        "partition_no", expr("int(record_id % 3)")
    )


def test_replay_fails_when_file_mtimes_are_out_of_order(session, feed, run, tmp_path):
    feed.deliver(
        create_series_df(session, [(at(minute), 1) for minute in range(240)]), batches=8
    )
    for index, path in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        os.utime(path, (1000 + index * 7 % 16,) * 2)
    with pytest.raises(LostReadingsError):
        run_until_caught_up(deduplicate_readings(feed.subscribe(run), lit(True)), run)


class UnreachableStore:
    def insert(self, rows):
        raise ConnectionError("the store is down")


def test_deduplication_survives_restart_and_evicts_expired_state(feed, run):
    def run_deduplication():
        return run_until_caught_up(
            deduplicate_readings(feed.subscribe(run), lit(True)), run
        )

    send_readings(feed, (1, 0, 0, 0.0), (2, 0, 1, 0.0), (3, 10, 10, 5))
    run_deduplication()
    send_readings(feed, (4, 0, 10, -0.0), (5, 0, 10, 9), (6, 60, 60, 5))
    output_df, state_rows = run_deduplication()
    assert to_sorted_tuples(output_df, "event_time", "metric_value") == [
        (at(0), 0),
        (at(0), 9),
        (at(10), 5),
        (at(60), 5),
    ]
    assert state_rows == 1


def test_limits_table_resumes_open_windows_after_restart(feed, run, tmp_path):
    chart = replace(FLEET_CHART, window=FLEET_CHART.slide)
    limits = LiveLimitsTable(feed.spark, str(tmp_path / "limits"), chart)

    def run_and_read_limits():
        supervise(limits.job(feed.subscribe(run), lit(True), run), run)
        return to_sorted_tuples(
            limits.read(), "win_start", "sample_count", "moving_avg", "is_closed"
        )

    send_readings(feed, (1, 0, 0, 2))
    assert run_and_read_limits() == [(at(0), 1, 2, False)]
    send_readings(feed, (2, 0, 9, 4), (3, 11, 11, 8))
    assert run_and_read_limits() == [(at(0), 2, 3, True), (at(11), 1, 8, False)]


def test_cusum_state_survives_restart_with_more_shuffle_partitions(session, feed, run):
    def run_and_read_signals():
        path = f"{run.checkpoint}-output"
        supervise(
            cusum_job(feed.subscribe(run), lit(True), path, run, Cusum(warm_up=3)), run
        )
        return to_sorted_tuples(
            session.read.parquet(path), "reading_id", "direction", "cusum"
        )

    send_readings(
        feed, (0, 0, 0, -1), (1, 1, 1, 0), (2, 2, 2, 1), (3, 3, 3, 3), (4, 20, 20, 9)
    )
    assert run_and_read_signals() == []
    session.conf.set("spark.sql.shuffle.partitions", "5")
    send_readings(feed, (5, 19, 21, 4), (6, 40, 40, 0))
    assert run_and_read_signals() == [(4, "up", 8.5), (5, "up", 6)]


def test_all_silence_notices_are_emitted_when_feed_ends_with_on_time_reading(
    session, feed, run
):
    feed.deliver(
        create_series_df(session, [(at(minutes), 1) for minutes in (0, 5, 11)])
    )
    notices_df, _ = run_until_caught_up(
        SilenceDetector().notices(feed.subscribe(run)), run
    )
    assert to_sorted_tuples(notices_df, "last_seen", "resumed_at") == [
        (at(5), at(11)),
        (at(11), None),
    ]


def test_cooldown_survives_restarts_and_out_of_order_records(topic, run):
    path = f"{run.checkpoint}-output"
    anomaly_payload = b'{"is_iforest_anomaly": 1}'
    for first_id, minutes in ((0, (0, 5)), (1, (5, 4, 11)), (4, (30,))):
        send(topic, [(anomaly_payload, at(minute)) for minute in minutes], first_id)
        supervise(notification_job(topic.subscribe(run), path, run), run)
    notifications_df = topic.spark.read.parquet(path)
    assert to_sorted_tuples(notifications_df, "record_id", "suppressed_before") == [
        (0, 0),
        (3, 2),
    ]
