"""Streaming table maintenance: control limits, metrics store upserts and reading deduplication."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeline.functions.times import MILLISECOND, shift_time
from gaugeline.operators.relational import get_latest_per_key
from gaugeline.settings import DEFAULT_LATENESS, SERIES_KEYS, Chart, LatenessPolicy, Run
from gaugeline.sources.baseline_table import BaselineTable
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.streaming.clocks import is_on_time, on_event_clock
from gaugeline.streaming.combiner import combine_map_side
from gaugeline.streaming.runner import Batch, Job, for_each_batch
from gaugeline.streaming.windows import live_baselines


class LiveLimitsTable:
    """A control limits table that includes each window as soon as its first reading arrives."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        chart: Chart,
        lateness: LatenessPolicy = DEFAULT_LATENESS,
    ) -> None:
        self.chart, self.lateness = chart, lateness
        self._table = BaselineTable(spark, path, chart, "newest_reading timestamp")

    def job(self, records: DataFrame, is_valid: Column, run: Run) -> Job:
        """After each micro-batch, upsert the windows updated by records matching ``is_valid``."""
        updates_df = live_baselines(records, is_valid, self.chart, self.lateness)
        yield for_each_batch(
            updates_df,
            lambda batch: self._table.insert(batch.rows),
            run,
            "limits",
            mode="update",
        )

    def read(self) -> DataFrame:
        """Read all windows, with an ``is_closed`` flag marking those that are final."""
        windows_df = self._table.read()
        watermark = windows_df.agg(
            shift_time(F.max("newest_reading"), -self.lateness.allowed)
        ).scalar()
        return windows_df.withColumn("is_closed", col("win_end") <= watermark)


def upsert_job(updates_df: DataFrame, table: KeyedTable, run: Run) -> Job:
    """Upsert a stream into a versioned table, tolerating out-of-order rows and retries."""

    def upsert_batch(batch: Batch) -> None:
        table.insert(get_latest_per_key(batch.rows, table.keys, table.version))

    yield for_each_batch(updates_df, upsert_batch, run, "upserts")


def deduplicate_readings(
    records: DataFrame, is_valid: Column, lateness: LatenessPolicy = DEFAULT_LATENESS
) -> DataFrame:
    """Deduplicate valid, on-time readings, evicting state once no more duplicates can arrive."""
    dedup_keys = [*SERIES_KEYS, "event_time", "metric_value"]
    # The state store compares keys bitwise; adding zero normalizes -0.0 to 0.0.
    valid_df = records.filter(is_valid & is_on_time(lateness)).withColumn(
        "metric_value", col("metric_value") + 0.0
    )
    combined_df = combine_map_side(
        valid_df, dedup_keys, reading_id=("reading_id", "min")
    )
    # Spark drops rows at the watermark, so add 1 ms to keep readings exactly at the lateness limit.
    padded_lateness = replace(lateness, allowed=lateness.allowed + MILLISECOND)
    return on_event_clock(
        combined_df, records, "event_time", padded_lateness
    ).dropDuplicates(dedup_keys)
