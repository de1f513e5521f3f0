"""Path utilities and atomic writes for any Hadoop file system.

Outputs are never modified in place. Each write goes to a hidden staging directory and is then
renamed, so readers never see partial output, a crash loses no data, and a job can read the table
it writes. Like Spark's own checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from gaugeline.session import (
    PARQUET_DEFAULTS,
    default_settings,
    get_parallelism,
    get_shared_folder,
    write_and_read,
)

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system (``file`` scheme)."""
        return self._system.getScheme() == "file"

    def mounted_path(self) -> str:
        """Return the absolute OS path. Only meaningful if ``is_mounted`` is true."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def newest_change(self, pattern: str) -> int:
        """Return the latest modification time (epoch ms) of files matching ``pattern``, or 0."""
        matches = self._system.globStatus((self / pattern)._path) or ()
        return max((entry.getModificationTime() for entry in matches), default=0)

    def set_changed(self, epoch_millis: int) -> None:
        """Set the file's modification time; raise ``OSError`` if the file system ignores it."""
        self._system.setTimes(self._path, epoch_millis, -1)
        if self._system.getFileStatus(self._path).getModificationTime() != epoch_millis:
            raise OSError(f"cannot set the time of {self.path}, which orders a replay")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories the caller created."""
        self._system.delete(self._path, True)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique hidden staging path in this directory, and delete it on exit."""
        staging_dir = self / f"_staging/{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def publish_as(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"could not publish {target.path}; is there a second writer?"
            )

    def publish_parts(self, table_dir: Location, depth: int, name: str) -> None:
        """Move each partition ``depth`` levels down to ``<table_dir>/<partition>/<name>``.

        Existing targets are skipped, so a retried write adds only the missing partitions.
        """
        if depth:
            for partition in self.names():
                (self / partition).publish_parts(table_dir / partition, depth - 1, name)
        elif not (table_dir / name).exists():
            self.publish_as(table_dir / name)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Location]:
        """Yield a staging path that is renamed to the child ``name`` if the block succeeds."""
        with self.staging() as staging_dir:
            yield staging_dir
            staging_dir.publish_as(self / name)

    def remembered(self, value_factory: Callable[[], object]) -> str:
        """Get or create a persistent value, stored as the name of this directory's only entry."""
        if not self.names():
            (self / str(value_factory())).create()
        return self.names()[0]


RowFilter = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[RowFilter]:
    """Yield a function that materializes a DataFrame in the shared folder until the block exits."""
    with Location(spark, get_shared_folder(spark)).staging() as scratch_dir:
        yield lambda df: write_and_read(df, f"{scratch_dir.path}/{uuid.uuid4().hex}")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism; by default Spark lists many directories with one task each."""
    return default_settings(
        spark, {_LISTING_PARALLELISM_SETTING: str(get_parallelism(spark))}
    )


def write_parquet(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as Parquet to ``target``, which must not exist."""
    with default_settings(df.sparkSession, PARQUET_DEFAULTS):
        df.write.partitionBy(*partition_by).parquet(target.path)


def range_partition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort by ``sort_columns``, so evenly sized files cover consecutive ranges.

    The source partition ID acts as a salt, so even a heavily skewed key is split.
    """
    return df.repartitionByRange(
        *sort_columns, spark_partition_id()
    ).sortWithinPartitions(*sort_columns)


def next_write_name(table_dir: Location) -> str:
    """Return a zero-padded name that sorts after all numbered writes in ``table_dir``."""
    write_numbers = [int(name) for name in table_dir.names() if name.isdigit()]
    return f"{max(write_numbers, default=0) + 1:010d}"


class AppendTable:
    """An append-only Parquet table with one directory per atomic write."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.schema = spark, schema
        self.location = Location(spark, path)

    def writes(self) -> list[str]:
        """Return the names of the committed writes."""
        return self.location.names()

    def append(self, df: DataFrame, write_name: str | None = None) -> None:
        """Append ``df``, conformed to the table schema. Named writes are idempotent."""
        write_name = write_name or next_write_name(self.location)
        if not (self.location / write_name).exists():
            with self.location.publishing(write_name) as staging_dir:
                write_parquet(df.to(StructType.fromDDL(self.schema)), staging_dir)

    def read(self, write_names: Sequence[str] | None = None) -> DataFrame:
        """Read the given writes, or all writes committed so far."""
        names = self.writes() if write_names is None else write_names
        paths = [f"{self.location.path}/{name}" for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)


class SnapshotTable:
    """A Parquet table in which each write is a full snapshot that supersedes the previous one."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._history = AppendTable(spark, path, schema)

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the new snapshot."""
        self._history.append(df)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._history.read(self._history.writes()[-1:])

    def superseded(self) -> list[str]:
        """Return the paths of older snapshots, which a retention policy may expire."""
        return [
            f"{self._history.location.path}/{name}"
            for name in self._history.writes()[:-1]
        ]
