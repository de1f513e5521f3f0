"""Skew handling: separate groups that fit in one task (short) from those that do not (long).

Most series are short and are best processed whole, by a window function or a single task.
A hot key, such as a device that sends a third of the feed, is not. Operators process the two kinds
separately and incur the cost of the distributed path only when the data has a long group.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from gaugeline.functions.columns import alias_columns
from gaugeline.functions.moments import Moments
from gaugeline.operators.relational import join_summaries, materialise_for_join
from gaugeline.session import materialise, get_parallelism

RANK_COLUMN = "_rank"
GROUP_SIZE_COLUMN = "_group_size"

# A group is long if it has more rows than this setting. The default is the total row count divided
# by the parallelism, clamped between MIN_TASK_ROWS and MAX_TASK_ROWS.
TASK_ROWS_SETTING = "spark.gaugeline.taskRows"
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 2_000_000
BUCKETS_PER_TASK = 4


class SkewSplitGroups:
    """Rows grouped by ``keys`` and split by whether their group is too large for one task.

    The constructor eagerly counts the groups in a pre-aggregated pass over the key columns. If
    ``rows`` is expensive to compute, pass a cheaper superset as ``counted``.

    Attributes:
        short: rows of the groups that fit in one task.
        long: rows of the oversized groups, with the counted size in ``GROUP_SIZE_COLUMN``.
        has_long: whether any group is oversized.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counted: DataFrame | None = None
    ) -> None:
        spark = rows.sparkSession
        counted = rows if counted is None else counted
        sizes = counted.groupBy(*keys).agg(count("*").alias(GROUP_SIZE_COLUMN))
        total_rows, max_group_size = (
            sizes.agg(F.sum(GROUP_SIZE_COLUMN), F.max(GROUP_SIZE_COLUMN))
            .fillna(0)
            .first()
        )
        default_task_rows = min(
            max(total_rows // get_parallelism(spark), MIN_TASK_ROWS), MAX_TASK_ROWS
        )
        self.keys = tuple(keys)
        self.task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(default_task_rows)))
        self.has_long = max_group_size > self.task_rows
        self._tasks = max(get_parallelism(spark), total_rows // MAX_TASK_ROWS)
        if self.has_long:
            joined = join_summaries(
                rows,
                materialise_for_join(
                    sizes.where(col(GROUP_SIZE_COLUMN) > self.task_rows)
                ),
                keys,
            )
            self.short = joined.where(col(GROUP_SIZE_COLUMN).isNull()).drop(
                GROUP_SIZE_COLUMN
            )
            self.long = joined.where(col(GROUP_SIZE_COLUMN).isNotNull())
        else:
            self.short = rows
            self.long = rows.limit(0).withColumn(
                GROUP_SIZE_COLUMN, lit(0).cast("bigint")
            )

    def _replaced(self, short: DataFrame, long: DataFrame) -> Self:
        clone = copy.copy(self)
        clone.short, clone.long = short, long
        return clone

    def rejoined(self) -> DataFrame:
        """Union the short and long groups into one DataFrame."""
        return self.short.unionByName(self.long.select(*self.short.columns))

    def with_moments(self, **values: Column) -> Self:
        """Add the group-level ``Moments`` of ``values`` to each row, prefixed by keyword name."""
        window_exprs, agg_exprs = {}, {}
        for prefix, value in values.items():
            window_exprs |= Moments.of(value, Window.partitionBy(*self.keys)).columns(
                prefix
            )
            agg_exprs |= Moments.of(value).columns(prefix)
        summaries = self.long.groupBy(*self.keys).agg(*alias_columns(agg_exprs))
        long = join_summaries(
            self.long,
            materialise_for_join(summaries) if self.has_long else summaries,
            self.keys,
        )
        return self._replaced(self.short.withColumns(window_exprs), long)

    def with_rank(self, long: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``RANK_COLUMN``, the 1-based row number by ``order`` within each long group.

        Rows are range-partitioned and sorted, then offset by the group's cumulative row count.
        ``order`` should be unique within a group, because tied rows land in the same partition.
        """
        if not self.has_long:
            return long.withColumn(RANK_COLUMN, lit(0).cast("bigint"))
        sort_columns = (*self.keys, *order)
        range_keys = (*self.keys, "_range")
        id_columns = {
            "_range": spark_partition_id(),
            "_id": monotonically_increasing_id(),
        }
        sorted_df = long.repartitionByRange(
            self._tasks, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        sorted_df = materialise(sorted_df.withColumns(id_columns), "sorted-groups")
        range_stats = sorted_df.groupBy(*range_keys).agg(
            count("*").alias("_rows"), F.max("_id").alias("_id")
        )
        last_rank = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy("_range")
        )
        offsets = range_stats.select(
            *range_keys, (last_rank - col("_id")).alias("_shift")
        )
        joined = join_summaries(sorted_df, materialise_for_join(offsets), range_keys)
        return joined.select(
            *long.columns, (col("_id") + col("_shift")).alias(RANK_COLUMN)
        )

    def shared_out(self, rows: DataFrame, *subkeys: str) -> DataFrame:
        """Repartition by the group keys and ``subkeys``, scaling the partition count to the data."""
        return rows.repartition(self._tasks, *self.keys, *subkeys)

    def bundled(self, rows: DataFrame, *subkeys: str) -> GroupedData:
        """Hash-bucket by the group keys and ``subkeys`` so each pandas call handles many groups."""
        bucket = pmod(
            xxhash64(*self.keys, *subkeys), lit(BUCKETS_PER_TASK * self._tasks)
        )
        bucketed = rows.withColumn("_bundle", bucket).repartition(
            self._tasks, "_bundle"
        )
        return bucketed.groupBy("_bundle")
