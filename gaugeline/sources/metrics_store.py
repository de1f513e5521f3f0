"""The metrics store: one scored row per metric, device and millisecond, partitioned by month."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gaugeline.functions.columns import build_schema_string
from gaugeline.functions.times import HOUR, MICROSECOND, MILLISECOND, floor_time, yyyymm
from gaugeline.operators.relational import get_latest_per_key
from gaugeline.sources.database import DatabaseTable
from gaugeline.sources.keyed_table import KeyedTable

STORE_KEY = ("metric_name", "device_id", "event_time")
# The store's eight columns, all non-nullable.
STORE_COLUMNS = {
    "event_time": "timestamp",
    "device_id": "string",
    "metric_name": "string",
    "metric_value": "double",
    "moving_avg": "double",
    "moving_stddev": "double",
    "z_score": "double",
    "is_spc_anomaly": "bigint",
}
STORE_VALUE_COLUMNS = tuple(name for name in STORE_COLUMNS if name not in STORE_KEY)
STORE_SCHEMA = build_schema_string(STORE_COLUMNS)
DEFAULT_TABLE = "sensor_metrics"


def to_store_rows(scored_df: DataFrame, *version: str) -> DataFrame:
    """Convert scored readings to store rows, keeping the latest row per key by ``version``.

    Timestamps are truncated to milliseconds, and null device IDs and metric names become empty
    strings.
    """
    truncated_df = scored_df.select(*STORE_COLUMNS, *version).withColumn(
        "event_time", floor_time("event_time", MILLISECOND)
    )
    filled_df = truncated_df.fillna("", ["device_id", "metric_name"])
    # Put event_time first in the key so the underlying sorts rarely need to compare strings.
    return get_latest_per_key(filled_df, STORE_KEY[::-1], version).drop(*version)


class MetricsSink(Protocol):
    """The store interface that streaming jobs depend on."""

    def insert(self, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""

    def read(self) -> DataFrame:
        """Read the current rows, including the ``yyyymm`` month column."""


class MetricsStore(KeyedTable):
    """A file-based metrics store. ``version`` and ``extra`` declare additional bigint columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: tuple[str, ...] = (),
        extra: tuple[str, ...] = (),
        slice_length: timedelta = HOUR,
    ) -> None:
        schema = build_schema_string(
            STORE_COLUMNS | dict.fromkeys((*version, *extra), "bigint")
        )
        month_partition = ("yyyymm", yyyymm("event_time"))
        super().__init__(
            spark, path, schema, STORE_KEY, month_partition, version, slice_length
        )

    def read_range(self, metric_name: str, start: datetime, end: datetime) -> DataFrame:
        """Read one metric's rows from ``start`` (inclusive) to ``end`` (exclusive).

        Month partitions outside the range are pruned. Within the rest, the sort order lets Parquet
        skip the row groups of other metrics.
        """
        if start.tzinfo is None or end.tzinfo is None:
            raise ValueError("the bounds of a range need a time zone")
        first = start.astimezone(UTC)
        last = (end - MICROSECOND).astimezone(UTC)
        df = self.read(
            range(first.year * 100 + first.month, last.year * 100 + last.month + 1)
        )
        time = col("event_time")
        return df.filter(
            (col("metric_name") == metric_name) & (time >= start) & (time < end)
        )


class DatabaseMetricsStore:
    """A JDBC-backed metrics store, in which ``event_time`` is stored as ``timestamp``."""

    def __init__(
        self, spark: SparkSession, url: str, table: str, replaces_by_key: bool
    ) -> None:
        keys = ("metric_name", "device_id", "timestamp")
        self._table = DatabaseTable(spark, url, table, keys, replaces_by_key)
        self._table.create_if_missing(STORE_SCHEMA.replace("event_time", "timestamp"))

    def insert(self, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""
        self._table.upsert(
            df.select(*STORE_COLUMNS).withColumnRenamed("event_time", "timestamp")
        )

    def read(self) -> DataFrame:
        """Read the current rows, including the ``yyyymm`` month column."""
        df = self._table.read(split_by="timestamp").withColumnRenamed(
            "timestamp", "event_time"
        )
        return df.to(StructType.fromDDL(STORE_SCHEMA)).withColumn(
            "yyyymm", yyyymm("event_time")
        )


def open_store(
    spark: SparkSession,
    location: str,
    table: str = DEFAULT_TABLE,
    replaces_by_key: bool = False,
) -> MetricsSink:
    """Open the store at ``location``, which is either a ``jdbc:`` URL or a directory path."""
    if location.startswith("jdbc:"):
        return DatabaseMetricsStore(spark, location, table, replaces_by_key)
    return MetricsStore(spark, location)
