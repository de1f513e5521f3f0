"""Tests for running jobs and queries from the command line."""

import logging
import signal
import threading
import time

import pytest

from gaugeline import cli
from gaugeline.plans.__main__ import build_parser as query_parser
from gaugeline.plans.__main__ import main as run_query
from gaugeline.sources import topics
from gaugeline.sources.metrics_store import MetricsStore
from gaugeline.sources.topics import open_topic
from tests.small_tables import at, make_payload, records, to_sorted_tuples


@pytest.fixture
def launch(session, tmp_path):
    """Return a function that runs a job once and returns its exit code.

    The input topic holds one minute of readings with a single spike.
    """
    readings = [make_payload(at(seconds=n), 900 if n == 0 else 5) for n in range(12)]
    input_df = records(
        session, [(text, at(2)) for text in (*readings, make_payload(at(9), 5))]
    )
    open_topic(session, str(tmp_path), topics.DEVICE_INPUT_TOPIC).deliver(
        input_df, batches=1
    )

    def launch_job(job, *extra_args):
        common_args = ["--source", str(tmp_path), "--start", "earliest", "--once"]
        detection_args = (
            [] if job == "archive" else ["--window", "1", "--lateness", "2"]
        )
        return cli.main(
            [job, *common_args, *detection_args, *map(str, extra_args)], session
        )

    return launch_job


def test_missing_source_exits_without_starting_streams(session, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["sensor"], session)
    assert exc_info.value.code == 2
    assert "--source" in capsys.readouterr().err
    assert not session.streams.active


def test_sensor_job_has_default_topics():
    args = cli.build_parser().parse_args(["sensor", "--kafka-brokers", "a:9092"])
    assert (args.source, args.start) == ("a:9092", "latest")
    assert args.input_topic == "iot-sensor-payloads"
    assert args.output_topic == "sensors-clean-metrics"
    assert args.dead_letter_topic == "sensors-dead-letter"


def test_monitor_prints_to_console_and_resumes_from_default_checkpoint(launch, capsys):
    assert launch("monitor") == 0
    assert "|900.0 " in capsys.readouterr().out
    assert launch("monitor") == 0
    assert "|900.0 " not in capsys.readouterr().out


def test_store_job_uses_control_chart_arguments(launch, session, tmp_path):
    assert launch("store", "--store", tmp_path / "store", "--sigmas", "4") == 0
    flags = to_sorted_tuples(
        MetricsStore(session, str(tmp_path / "store")).read(), "is_spc_anomaly"
    )
    assert flags == [(0,)] * 12


def test_failure_logs_settings_with_passwords_redacted(launch, caplog):
    caplog.set_level(logging.INFO, "gaugeline.cli")
    # The JDBC URL and its passwords are dummy test values.
    assert (
        launch("store", "--store", "jdbc:none://user:hunter2@host/db?password=hunter2")
        == 1
    )
    assert "store = jdbc:none://***@host/db?password=***" in caplog.text
    assert "The store job failed" in caplog.text
    assert "hunter2" not in caplog.text


@pytest.mark.parametrize("cause", ["interrupt", "one output ends"])
def test_all_streaming_queries_stop_together(session, tmp_path, cause):
    def trigger_shutdown():
        deadline = time.monotonic() + 120
        while len(session.streams.active) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        if cause == "interrupt":
            signal.raise_signal(signal.SIGINT)
        else:
            session.streams.active[0].stop()

    threading.Thread(target=trigger_shutdown, daemon=True).start()
    assert (
        cli.main(["sensor", "--source", str(tmp_path), "--interval", "1"], session) == 0
    )
    assert not session.streams.active


def test_query_parameters_are_exposed_as_cli_options():
    parser = query_parser()
    assert "isolation_forest_flags" in parser.format_help()
    args = parser.parse_args(
        ["metrics_store_range_read", "--data", "t", "--end", "2024-03-01"]
    )
    assert (args.metric_name, args.end) == ("temperature", at())


def test_catalog_query_prints_or_writes_result(session, datasets, tmp_path, capsys):
    args = ["approx_heavy_devices", "--data", datasets["awkward"]]
    run_query(args, session)
    assert "|hot " in capsys.readouterr().out
    run_query([*args, "--output", str(tmp_path / "result")], session)
    assert (
        session.read.parquet(str(tmp_path / "result"))
        .filter("device_id = 'hot'")
        .count()
        > 0
    )
