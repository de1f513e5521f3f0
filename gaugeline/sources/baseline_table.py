"""Published control chart baselines, with backfill for late-arriving readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeline.functions.times import yyyymmdd
from gaugeline.operators.baselines import compute_sliding_baselines
from gaugeline.settings import Chart
from gaugeline.sources.keyed_table import KeyedTable

_BASELINE_SCHEMA = (
    "win_start timestamp, win_end timestamp, sample_count bigint, moving_avg double, "
    "moving_stddev double, ucl double, lcl double"
)
_COMPARISON_COLUMNS = {
    "sample_count": "count",
    "moving_avg": "avg",
    "moving_stddev": "stddev",
}


class BaselineTable(KeyedTable):
    """One row per key and window of ``chart``, partitioned by day; key columns must be strings."""

    def __init__(
        self, spark: SparkSession, path: str, chart: Chart, *extra_columns: str
    ) -> None:
        columns = [
            *(f"{key} string" for key in chart.keys),
            _BASELINE_SCHEMA,
            *extra_columns,
        ]
        partition = ("yyyymmdd", yyyymmdd("win_start"))
        super().__init__(
            spark, path, ", ".join(columns), (*chart.keys, "win_start"), partition
        )
        self.chart = chart

    def publish(self, readings: DataFrame) -> None:
        """Compute baselines from ``readings`` and overwrite the hours their windows start in."""
        self.replace_slices(compute_sliding_baselines(readings, self.chart))

    def repair(self, readings: DataFrame, is_late: Column) -> DataFrame:
        """Recompute and upsert only the windows that contain a reading matching ``is_late``.

        Returns each repaired window with its statistics before and after the upsert.
        """
        keys = list(self.keys)

        def select_prefixed_stats(df: DataFrame, prefix: str) -> DataFrame:
            stat_columns = (
                col(name).alias(f"{prefix}_{suffix}")
                for name, suffix in _COMPARISON_COLUMNS.items()
            )
            return df.select(*keys, *stat_columns)

        baselines = compute_sliding_baselines(readings, self.chart, _missed=is_late)
        upsert_result = self.upsert(baselines.filter(col("_missed") > 0))
        return (
            upsert_result.written.select(*keys)
            .join(select_prefixed_stats(upsert_result.before, "old"), keys, "left")
            .join(
                select_prefixed_stats(self.read(upsert_result.partitions), "new"), keys
            )
            .fillna(0, ["old_count"])
            .withColumn(
                "outcome", when(col("old_count") == 0, "inserted").otherwise("updated")
            )
        )
