"""Launch a streaming job: ``python -m gaugeline <job> --source <address> ...``.

The exit code is 0 if the job finished or was interrupted, 1 if it failed, and 2 if the arguments
were invalid, in which case no job is started.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
import re
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import build_session, get_shared_folder
from gaugeline.settings import (
    FLEET_CHART,
    LATENESS_CLOCKS,
    SENSOR_CHART,
    START_POLICIES,
    Chart,
    DetectionSettings,
    ForestSettings,
    LatenessPolicy,
    Run,
)
from gaugeline.sources import topics
from gaugeline.sources.archive import Archive
from gaugeline.sources.metrics_store import DEFAULT_TABLE, MetricsSink, open_store
from gaugeline.sources.topics import open_sink, open_topic
from gaugeline.streaming import device_jobs
from gaugeline.streaming.archiver import archive_job, rejection_log
from gaugeline.streaming.runner import Job, supervise
from gaugeline.streaming.sensor_job import sensor_job

logger = logging.getLogger(__name__)

JobLauncher = Callable[[SparkSession, argparse.Namespace, DataFrame, Run], Job]

_CREDENTIALS_PATTERN = re.compile(r"(?i)(?<=password=)[^&;]*|(?<=//)[^/@]*:[^/@]*(?=@)")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified by ``argv`` until it terminates, and return the exit code."""
    args = build_parser().parse_args(argv)
    try:
        spark = spark or build_session(f"gaugeline-{args.job}")
        args.checkpoint_dir = args.checkpoint_dir or _default_checkpoint(spark, args)
        _log_settings(args)
        run = Run(args.checkpoint_dir, args.start, args.once, args.interval)
        with _trap_stop_signals() as stop_event:
            records = open_topic(spark, args.source, args.input_topic).subscribe(run)
            supervise(args.launch(spark, args, records, run), run, stop_event)
    except KeyboardInterrupt:
        logger.info("Interrupted")
    except Exception:
        logger.exception("The %s job failed", args.job)
        return 1
    logger.info("The %s job has stopped", args.job)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Run a streaming job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job_parser(
        name: str, launcher: JobLauncher, topic: str, start: str = "latest"
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name,
            help=launcher.__doc__,
            description=launcher.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        job_parser.set_defaults(launch=launcher)
        _add_run_arguments(job_parser, topic, start)
        return job_parser

    job_parser = add_job_parser("sensor", _launch_sensor_job, topics.SENSOR_INPUT_TOPIC)
    job_parser.add_argument(
        "--output-topic",
        "--clean-output-topic",
        default=topics.SENSOR_OUTPUT_TOPIC,
        help="topic for scored readings, or 'console'",
    )
    _add_dead_letter_argument(job_parser, topics.SENSOR_DEAD_LETTER_TOPIC)
    _add_detection_arguments(job_parser)

    job_parser = add_job_parser(
        "monitor", _launch_monitor_job, topics.DEVICE_INPUT_TOPIC
    )
    job_parser.add_argument(
        "--output", help="folder of a Parquet table to write instead of the console"
    )
    _add_detection_arguments(job_parser)

    job_parser = add_job_parser("store", _launch_store_job, topics.DEVICE_INPUT_TOPIC)
    _add_store_arguments(job_parser)
    _add_detection_arguments(job_parser)

    job_parser = add_job_parser("route", _launch_route_job, topics.DEVICE_INPUT_TOPIC)
    job_parser.add_argument(
        "--verdict-log", help="folder in which to record every verdict"
    )
    _add_dead_letter_argument(job_parser, topics.DEVICE_DEAD_LETTER_TOPIC)
    _add_store_arguments(job_parser)
    _add_detection_arguments(job_parser)

    job_parser = add_job_parser(
        "archive",
        _launch_archive_job,
        topics.DEVICE_DEAD_LETTER_TOPIC,
        start="earliest",
    )
    job_parser.add_argument("--archive", required=True, help="folder of the archive")
    job_parser.add_argument(
        "--rejections", required=True, help="folder for unreadable payloads"
    )
    job_parser.add_argument(
        "--stamp-by-clock",
        action="store_true",
        help="date entries by archiving, not by arrival",
    )
    return parser


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_run_arguments(parser: argparse.ArgumentParser, topic: str, start: str) -> None:
    add = parser.add_argument
    add(
        "--source",
        "--kafka-brokers",
        required=True,
        help="host:port list, or a folder of topics",
    )
    add("--input-topic", default=topic, help="topic to read")
    add(
        "--checkpoint-dir",
        help="folder for progress; else one under spark.checkpoint.dir",
    )
    add(
        "--start",
        choices=START_POLICIES,
        default=start,
        help="where the first start begins",
    )
    add(
        "--once",
        action="store_true",
        help="stop when the present records are worked off",
    )
    add(
        "--interval",
        type=_parse_seconds,
        default=Run.interval,
        help="least seconds between batches",
    )


def _add_dead_letter_argument(parser: argparse.ArgumentParser, topic: str) -> None:
    parser.add_argument(
        "--dead-letter-topic", "--dlq-topic", default=topic, help="topic or 'console'"
    )


def _add_store_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("metrics store").add_argument
    add("--store", required=True, help="folder or jdbc: URL")
    add("--store-table", default=DEFAULT_TABLE, help="table in the database")
    add(
        "--store-replaces-by-key",
        action="store_true",
        help="the database keeps one row per key",
    )


def _add_detection_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("detection").add_argument
    add(
        "--window",
        type=_parse_minutes,
        default=Chart.window,
        help="window length in minutes",
    )
    add(
        "--slide",
        type=_parse_minutes,
        default=Chart.slide,
        help="minutes between window starts",
    )
    add(
        "--sigmas", type=float, default=Chart.sigmas, help="width of the control limits"
    )
    add(
        "--z-threshold",
        type=float,
        default=Chart.z_threshold,
        help="z-score of an outlier",
    )
    add(
        "--lateness",
        type=_parse_minutes,
        default=LatenessPolicy.allowed,
        help="minutes to wait for readings",
    )
    add(
        "--lateness-clock",
        choices=LATENESS_CLOCKS,
        default=LatenessPolicy.clock,
        help="what is late by",
    )
    add(
        "--partitions",
        type=int,
        default=LatenessPolicy.partitions,
        help="input partitions to wait for",
    )
    add(
        "--trees",
        type=int,
        default=ForestSettings.trees,
        help="trees of the isolation forest",
    )
    add(
        "--contamination",
        type=float,
        default=ForestSettings.contamination,
        help="share it flags",
    )


def _build_detection_config(
    args: argparse.Namespace, chart: Chart
) -> DetectionSettings:
    windowed_chart = replace(chart, window=args.window, slide=args.slide)
    return DetectionSettings(
        replace(windowed_chart, sigmas=args.sigmas, z_threshold=args.z_threshold),
        LatenessPolicy(args.lateness, args.lateness_clock, args.partitions),
        ForestSettings(trees=args.trees, contamination=args.contamination),
    )


def _open_store(spark: SparkSession, args: argparse.Namespace) -> MetricsSink:
    return open_store(spark, args.store, args.store_table, args.store_replaces_by_key)


def _launch_sensor_job(
    spark: SparkSession, args: argparse.Namespace, records: DataFrame, run: Run
) -> Job:
    """Score sensor readings per sensor, publish them, and set corrupt payloads aside."""
    output_sink = open_sink(spark, args.source, args.output_topic)
    dead_letter_sink = open_sink(spark, args.source, args.dead_letter_topic)
    return sensor_job(
        records,
        output_sink,
        dead_letter_sink,
        run,
        _build_detection_config(args, SENSOR_CHART),
    )


def _launch_monitor_job(
    spark: SparkSession, args: argparse.Namespace, records: DataFrame, run: Run
) -> Job:
    """Show device readings beside the control limits of their metric."""
    output_log = device_jobs.monitor_log(spark, args.output) if args.output else None
    return device_jobs.monitor_job(
        records, output_log, run, _build_detection_config(args, FLEET_CHART)
    )


def _launch_store_job(
    spark: SparkSession, args: argparse.Namespace, records: DataFrame, run: Run
) -> Job:
    """Score device readings and write all of them to the metrics store."""
    store = _open_store(spark, args)
    return device_jobs.store_job(
        records, store, run, _build_detection_config(args, FLEET_CHART)
    )


def _launch_route_job(
    spark: SparkSession, args: argparse.Namespace, records: DataFrame, run: Run
) -> Job:
    """Send anomalous device readings to the dead-letter topic and store the clean ones."""
    store = _open_store(spark, args)
    detection_config = _build_detection_config(args, FLEET_CHART)
    dead_letter_sink = open_sink(spark, args.source, args.dead_letter_topic)
    verdict_log = (
        device_jobs.verdict_log(spark, args.verdict_log) if args.verdict_log else None
    )
    return device_jobs.routing_job(
        records, store, dead_letter_sink, run, detection_config, verdict_log
    )


def _launch_archive_job(
    spark: SparkSession, args: argparse.Namespace, records: DataFrame, run: Run
) -> Job:
    """File the dead-letter topic as JSON by day and device."""
    archive = Archive(spark, args.archive)
    rejections = rejection_log(spark, args.rejections)
    return archive_job(records, archive, rejections, run, args.stamp_by_clock)


def _default_checkpoint(spark: SparkSession, args: argparse.Namespace) -> str:
    """Return a deterministic checkpoint directory for the job, source and input topic."""
    subscription_hash = hashlib.sha256(
        f"{args.source}/{args.input_topic}".encode()
    ).hexdigest()[:12]
    return f"{get_shared_folder(spark)}/{args.job}-job-{subscription_hash}"


def _log_settings(args: argparse.Namespace) -> None:
    for name, value in sorted(vars(args).items()):
        if name != "launch":
            logger.info("%s = %s", name, _CREDENTIALS_PATTERN.sub("***", str(value)))


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so signals do not abort a Spark call."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signums = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
