"""Utilities to start, supervise and stop streaming queries."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Event, Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.functions.times import to_interval_string
from gaugeline.operators.relational import cached
from gaugeline.session import (
    PARQUET_DEFAULTS,
    SHUFFLE_PARTITIONS_SETTING,
    WORKER_DEFAULTS,
    changed_settings,
    default_settings,
    get_parallelism,
)
from gaugeline.settings import Run
from gaugeline.sources.folders import Location

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_EXECUTION_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Use RocksDB to keep state on disk rather than on the heap. Changelog checkpointing stays off: with
# it, Spark 4.1 cannot reopen the state store of an interrupted task, and the query fails.
STATE_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_EXECUTION_PACKAGE}.state.RocksDBStateStoreProvider",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per rename.
_MOUNTED_FS_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_EXECUTION_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Spark disables AQE for stateful queries, but joins in a batch handler need it to handle skew.
_HANDLER_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
_POLL_SECONDS = 0.05
_AUDIT_INTERVAL_SECONDS = 15
_START_LOCK = Lock()

# Observed metric names: the first marks a stream that drops late rows by design, and the second
# counts rows that reached a stateful operator too late.
DROPS_LATE_ROWS = "drops_late_rows"
MISSED_ROWS = "missed_rows"


class LostReadingsError(RuntimeError):
    """Raised when on-time records are dropped for being behind the arrival-time watermark."""


class Batch(NamedTuple):
    """A micro-batch and its row count, if known.

    ``name`` is stable across retries and unique across checkpoints. If the rows come from a join,
    ``unjoined`` holds them without the joined columns and is cheaper to count. If they pair
    readings with windows, ``condensed`` builds only a subset of the pairs.
    """

    rows: DataFrame
    name: str
    size: int | None = None
    unjoined: DataFrame | None = None
    condensed: Callable[[DataFrame, str], DataFrame] | None = None


BatchHandler = Callable[[Batch], None]
# A job starts its queries lazily, one per iteration, so every started query is supervised.
Job = Iterator[StreamingQuery]


def start_stream(
    stream_df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    run: Run,
    output_name: str,
) -> StreamingQuery:
    """Start ``build_writer(stream_df)``, checkpointing to ``<run.checkpoint>/<output_name>``."""
    spark = stream_df.sparkSession
    checkpoint = Location(spark, run.checkpoint) / output_name
    defaults = STATE_DEFAULTS | PARQUET_DEFAULTS | WORKER_DEFAULTS
    defaults[SHUFFLE_PARTITIONS_SETTING] = str(get_parallelism(spark))
    if checkpoint.is_mounted():
        defaults |= _MOUNTED_FS_DEFAULTS
    writer = build_writer(stream_df).option("checkpointLocation", checkpoint.path)
    if run.once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=to_interval_string(run.interval))
    # A query copies the session's settings when it starts.
    with _START_LOCK, default_settings(spark, defaults):
        return writer.start()


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    run: Run,
    output_name: str,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each non-empty micro-batch, which is cached to avoid recomputation."""
    checkpoint = Location(stream_df.sparkSession, run.checkpoint) / output_name
    writer_id = (checkpoint / "writer-id").remembered(lambda: uuid.uuid4().hex)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if row_count := batch_df.count():
                with changed_settings(batch_df.sparkSession, _HANDLER_SETTINGS):
                    handler(Batch(batch_df, f"{writer_id}-{batch_id:010d}", row_count))

    return start_stream(
        stream_df,
        lambda df: df.writeStream.outputMode(mode).foreachBatch(process_batch),
        run,
        output_name,
    )


def write_parquet_stream(
    stream_df: DataFrame, path: str, run: Run, output_name: str
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return start_stream(
        stream_df,
        lambda df: df.writeStream.format("parquet").option("path", path),
        run,
        output_name,
    )


@contextmanager
def running(job: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start a job's queries and stop all of them on exit, even after an error.

    Raises ``LostReadingsError`` if the block exits normally but a query has lost records.
    """
    queries = []
    try:
        for query in job:
            queries.append(query)
        yield queries
        _check_for_lost_readings(queries)
    finally:
        for query in queries:
            query.stop()


def supervise(
    job: Iterable[StreamingQuery], run: Run, stop_event: Event | None = None
) -> None:
    """Run a job's queries concurrently until one terminates or ``stop_event`` is set.

    A failed query's exception is propagated. If ``run.once`` is set, a query that finishes
    normally does not stop the others.
    """
    has_ended = all if run.once else any
    with running(job) as queries:
        last_audit_time = time.monotonic()
        while not has_ended(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            if stop_event is not None and stop_event.is_set():
                break
            if time.monotonic() - last_audit_time > _AUDIT_INTERVAL_SECONDS:
                _check_for_lost_readings(queries)
                last_audit_time = time.monotonic()


def _check_for_lost_readings(queries: Iterable[StreamingQuery]) -> None:
    for progress in (
        progress for query in queries for progress in query.recentProgress
    ):
        metrics = progress.observedMetrics
        dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        missed = metrics[MISSED_ROWS]["rows"] if MISSED_ROWS in metrics else 0
        if (lost := dropped + (missed or 0)) and DROPS_LATE_ROWS not in metrics:
            raise LostReadingsError(
                f"batch {progress.batchId} lost at least {lost} on-time records that came out of "
                "order. If a partition lags, give the job the number of input partitions; then "
                "run it again from a new checkpoint."
            )
