"""A Parquet file source that replays rows in arrival order.

A feed lets a streaming job process recorded history as if it were live: in bounded micro-batches,
oldest first, so its state stays as small as it would have been in real time.

Every row carries ``complete_until``, a watermark guaranteeing that no row received before that
time is still pending. It normally equals the row's ``received_at``. The last row of a delivery can
advance it further, which lets subscribers flush buffered state.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    timestamp_millis,
    unix_micros,
    when,
)

from gaugeline.functions.columns import floor_divide
from gaugeline.functions.times import to_micros
from gaugeline.session import get_parallelism
from gaugeline.settings import Run
from gaugeline.sources.folders import (
    AppendTable,
    Location,
    range_partition_and_sort,
    next_write_name,
    write_parquet,
)

COMPLETE_UNTIL = "complete_until"
END_OF_INPUT = datetime(9999, 1, 1, tzinfo=UTC)
ROWS_PER_FILE = 1_000_000
REPLAY_BATCHES_SETTING = "spark.gaugeline.replayBatches"

_DATA_FILES = "[^_]*/*.parquet"


class ReplayFeed(AppendTable):
    """A replayable feed; ``schema`` must include ``received_at`` and a unique numeric ``id_column``.

    Subscribers read one file per task in each micro-batch. Files are sized to cap a batch at
    roughly ``ROWS_PER_FILE`` rows per task and ``batch_rows`` rows in total.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        id_column: str,
        batch_rows: float = math.inf,
    ) -> None:
        super().__init__(spark, path, f"{schema}, {COMPLETE_UNTIL} timestamp")
        self.arrival_order = ("received_at", id_column)
        self.files_per_batch = get_parallelism(spark)
        self.rows_per_file = min(ROWS_PER_FILE, batch_rows / self.files_per_batch)

    def subscribe(self, run_config: Run, whole_deliveries: bool = False) -> DataFrame:
        """Return the feed as a streaming DataFrame.

        A ``latest`` subscriber's start position is resolved on its first run and saved with its
        checkpoint. With ``whole_deliveries``, each micro-batch reads all available files.
        """
        self.location.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if not whole_deliveries:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        start_position = (
            Location(self.spark, run_config.checkpoint) / "start-position"
        ).remembered(
            lambda: (
                self.location.newest_change(_DATA_FILES)
                if run_config.start == "latest"
                else 0
            )
        )
        modified_at = col("_metadata.file_modification_time")
        stream_df = reader.parquet(self.location.path)
        return stream_df.filter(
            modified_at > timestamp_millis(lit(int(start_position)))
        )

    def deliver(
        self,
        df: DataFrame,
        complete_until: datetime = END_OF_INPUT,
        batches: int | None = None,
    ) -> None:
        """Append recorded rows, split so subscribers read them in at least ``batches`` batches.

        ``df`` must contain exactly the undelivered rows received before ``complete_until``.
        By default this delivery marks the end of the feed.
        """
        batches = batches or int(self.spark.conf.get(REPLAY_BATCHES_SETTING, "2"))
        _, id_column = self.arrival_order
        arrival_key = struct(
            unix_micros("received_at").alias("at"), col(id_column).alias("id")
        )
        row_count, last_key = df.agg(count("*"), F.max(arrival_key)).first()
        if not row_count:
            return
        is_last = (arrival_key["at"] == last_key.at) & (
            arrival_key["id"] == last_key.id
        )
        watermark = when(is_last, lit(complete_until)).otherwise(col("received_at"))
        num_files = max(
            batches * self.files_per_batch, math.ceil(row_count / self.rows_per_file)
        )
        partitioned_df = df.repartitionByRange(
            num_files, *self.arrival_order, spark_partition_id()
        )
        with self.location.publishing(next_write_name(self.location)) as staging_dir:
            write_parquet(
                partitioned_df.withColumn(COMPLETE_UNTIL, watermark), staging_dir
            )
            # Spark's file source processes files in modification time order.
            first_mtime_ms = max(
                self.location.newest_change(_DATA_FILES) + 1, time.time_ns() // 10**6
            )
            for index, name in enumerate(staging_dir.names()):
                (staging_dir / name).set_changed(first_mtime_ms + index)

    def deliver_by_period(self, df: DataFrame, period: timedelta) -> Iterator[None]:
        """Append recorded rows one epoch-aligned arrival ``period`` at a time, yielding after each."""
        period_index = floor_divide(unix_micros("received_at"), to_micros(period))
        with_period_df = df.withColumns(
            {COMPLETE_UNTIL: col("received_at"), "period": period_index}
        )
        sorted_df = range_partition_and_sort(
            with_period_df, "period", *self.arrival_order
        )
        with self.location.staging() as staging_dir:
            write_parquet(sorted_df, staging_dir, ["period"])
            for name in sorted(
                staging_dir.names(), key=lambda name: int(name.partition("=")[2])
            ):
                (staging_dir / name).publish_as(
                    self.location / next_write_name(self.location)
                )
                yield
