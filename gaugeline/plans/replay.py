"""Run streaming jobs by replaying recorded tables instead of reading from a live broker."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.session import new_scratch_path, get_parallelism
from gaugeline.settings import Run
from gaugeline.sources.feeds import ReplayFeed
from gaugeline.sources.folders import Location, write_parquet
from gaugeline.sources.tables import SCHEMAS, read_table
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.runner import supervise, write_parquet_stream


class ReplayWorkspace:
    """A new scratch directory on shared storage for one run's feeds, checkpoints and outputs."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.folder = new_scratch_path(spark, label)
        self.run = Run(self.path("checkpoints"), start="earliest", once=True)
        self.output = self.path("output")

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.folder}/{name}"

    def further_run(self, job_name: str) -> Run:
        """Return a copy of ``run`` with a separate checkpoint location for an additional job."""
        return replace(self.run, checkpoint=self.path(f"{job_name}-checkpoints"))

    def topic(self, name: str, table_name: str | None = None) -> FolderTopic:
        """Return the named topic, first publishing the records of ``table_name`` to it if given."""
        topic = FolderTopic(self.spark, self.path(name))
        if table_name:
            topic.deliver(read_table(self.spark, self.data_dir, table_name))
        return topic

    def records(self, table_name: str, batch_rows: float = math.inf) -> DataFrame:
        """Stream the broker records of ``table_name`` in arrival order."""
        return self._played(
            FolderTopic(self.spark, self.path(table_name), batch_rows), table_name
        )

    def readings_feed(self, batch_rows: float = math.inf) -> ReplayFeed:
        """Create an empty feed for typed readings."""
        schema = SCHEMAS["device_readings"]
        return ReplayFeed(
            self.spark, self.path("readings"), schema, "reading_id", batch_rows
        )

    def readings(self, batch_rows: float = math.inf) -> DataFrame:
        """Stream all typed readings in arrival order."""
        return self._played(self.readings_feed(batch_rows), "device_readings")

    def shuffled(self, df: DataFrame, id_column: str, num_batches: int) -> DataFrame:
        """Stream ``df`` as ``num_batches`` micro-batches in pseudo-random order."""
        num_files = num_batches * get_parallelism(self.spark)
        location = Location(self.spark, self.path("shuffled"))
        write_parquet(df.repartitionByRange(num_files, xxhash64(id_column)), location)
        files_per_batch = max(1, len(location.names()) // num_batches)
        reader = self.spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(location.path)

    def drained(self, stream: DataFrame) -> DataFrame:
        """Write ``stream`` to Parquet until its input is exhausted, and return the output table."""
        return self.finished(
            [write_parquet_stream(stream, self.output, self.run, "output")],
            stream.schema,
        )

    def finished(
        self, queries: Iterable[StreamingQuery], schema: StructType | str
    ) -> DataFrame:
        """Run ``queries`` to completion and return the table written to ``output``."""
        Location(self.spark, self.output).create()
        supervise(queries, self.run)
        return self.spark.read.schema(schema).parquet(self.output)

    def _played(self, feed: ReplayFeed, table_name: str) -> DataFrame:
        feed.deliver(read_table(self.spark, self.data_dir, table_name))
        return feed.subscribe(self.run)
