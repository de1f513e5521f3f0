"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# With artifact isolation, every streaming query would start its own Python workers per executor.
WORKER_DEFAULTS = {"spark.sql.artifact.isolation.enabled": "false"}
SESSION_DEFAULTS = {
    **WORKER_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Prefer shuffled hash join to sort-merge join when AQE finds the build-side partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Parquet stores no statistics for Spark's default timestamp encoding (INT96), which prevents data
# skipping on time filters.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone; the master is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where Spark cannot choose one adaptively.

    Each partition adds a file or a state store, so local mode is capped at two per core.
    """
    if not is_local(spark):
        return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    cores = spark.sparkContext.defaultParallelism
    return min(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING, str(cores))), 2 * cores)


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already set."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    with changed_settings(spark, unset):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    The result survives executor loss, is not recomputed on reuse, and gives the optimiser accurate
    size statistics for choosing a join strategy.
    """
    return write_and_read(df, new_scratch_path(df.sparkSession, prefix))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    spark = df.sparkSession
    with default_settings(spark, PARQUET_DEFAULTS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
