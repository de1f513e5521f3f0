"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy(series)`` sends a whole series to one task, which fails when one device
sends a third of the feed. ``OrderedGroups`` splits only the long (oversized) groups into blocks of
consecutive rows. Window functions run per block and get context from other blocks either as a few
overlapping rows or as one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
)

from gaugeline.functions.columns import alias_columns, floor_divide
from gaugeline.operators.groups import GROUP_SIZE_COLUMN, RANK_COLUMN, SkewSplitGroups
from gaugeline.operators.relational import join_summaries

BLOCK_COLUMN = "_block"
IS_OWN_COLUMN = "_is_own"
BLOCKS_PER_TASK = 8

Aggregate = Callable[[Column], Column]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class OrderedGroups(SkewSplitGroups):
    """Rows grouped by ``keys``, sorted by ``order`` and split into blocks of bounded size.

    A short group is a single block. If there are no long groups, every operation reduces to plain
    window functions with a single shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        counted: DataFrame | None = None,
    ) -> None:
        super().__init__(rows, keys, counted)
        self.order = tuple(order)
        self.block_rows = math.ceil(self.task_rows / BLOCKS_PER_TASK)
        self.long = self.with_rank(self.long.drop(GROUP_SIZE_COLUMN), order)

    def _block_at(self, offset: int = 0) -> Column:
        """Return the block index of the row ``offset`` rows ahead in a long group."""
        return greatest(
            floor_divide(col(RANK_COLUMN) + (offset - 1), self.block_rows), lit(0)
        )

    def _padded_long(self, before: int, after: int) -> DataFrame:
        target_blocks = explode(
            sequence(self._block_at(-after), self._block_at(before))
        )
        replicated = self.long.withColumn(BLOCK_COLUMN, target_blocks)
        return replicated.withColumn(
            IS_OWN_COLUMN, col(BLOCK_COLUMN) == self._block_at()
        )

    def _with_short(self, long: DataFrame, **columns: Column) -> DataFrame:
        short = self.short.withColumns({BLOCK_COLUMN: lit(0).cast("bigint"), **columns})
        return short.unionByName(long.drop(RANK_COLUMN), allowMissingColumns=True)

    @property
    def rows(self) -> DataFrame:
        """All rows, each with its 0-based block index in ``BLOCK_COLUMN``."""
        return self._with_short(self.long.withColumn(BLOCK_COLUMN, self._block_at()))

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by group and block, sorted by ``order``."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def padded(self, before: int = 0, after: int = 0) -> DataFrame:
        """Return ``rows`` with each block padded by copies of rows from neighbouring blocks.

        ``IS_OWN_COLUMN`` is false for the copies. Drop them after applying the window functions.
        """
        return self._with_short(
            self._padded_long(before, after), **{IS_OWN_COLUMN: lit(True)}
        )

    def with_lags(self, value: str, names: Sequence[str]) -> Self:
        """Add one column per entry of ``names``, holding ``value`` lagged by 1, 2, ... rows."""

        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lag(value, offset).over(window)
                for offset, name in enumerate(names, 1)
            }

        short = self.short.withColumns(
            build_lag_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        long = self._padded_long(len(names), 0).withColumns(
            build_lag_columns(self.window)
        )
        return self._replaced(
            short, long.filter(IS_OWN_COLUMN).drop(BLOCK_COLUMN, IS_OWN_COLUMN)
        )

    def with_carry(
        self, summary: Mapping[str, Column], carry: Mapping[str, Column]
    ) -> DataFrame:
        """Return ``rows`` with aggregates carried over from other blocks of the same group.

        ``summary`` aggregates each block to one row. ``carry`` holds window expressions over those
        rows, whose results are joined back to each block's rows. They are null in short groups.
        """
        block_keys = (*self.keys, BLOCK_COLUMN)
        long = self.long.withColumn(BLOCK_COLUMN, self._block_at())
        carry_df = (
            long.groupBy(*block_keys)
            .agg(*alias_columns(summary))
            .select(*block_keys, *alias_columns(carry))
        )
        return self._with_short(join_summaries(long, carry_df, block_keys))

    def with_running(self, **aggregates: tuple[Aggregate, Column]) -> DataFrame:
        """Add running aggregates up to and including each row, given as ``name=(F.sum, value)``.

        The aggregate must be its own combiner: ``F.sum``, ``F.max`` or ``F.min``.
        """
        combiners = {F.sum: _null_safe_add, F.max: greatest, F.min: least}
        preceding_blocks = preceding_frame(
            Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        )
        summary, carry, result = {}, {}, {}
        for name, (aggregate, value) in aggregates.items():
            carry_column = f"_carried_{name}"
            summary[carry_column] = aggregate(value)
            carry[carry_column] = aggregate(col(carry_column)).over(preceding_blocks)
            in_block = aggregate(value).over(cumulative_frame(self.window))
            result[name] = combiners[aggregate](col(carry_column), in_block)
        return (
            self.with_carry(summary, carry)
            .withColumns(result)
            .drop(BLOCK_COLUMN, *carry)
        )


def compute_ntile_bounds(
    rows: DataFrame, column: str, num_buckets: int
) -> list[tuple | None]:
    """Return the min and max of a unique ``column`` in each of ``num_buckets`` equal-size buckets.

    The row at 0-based position r of n is in bucket ``num_buckets * r // n``. An empty bucket
    yields None.
    """
    global_group = OrderedGroups(
        rows.select(column, lit(0).alias("_whole")), ("_whole",), (column,)
    )
    ranked = global_group.with_running(_position=(F.sum, lit(1)))
    bucket = floor_divide(num_buckets * (col("_position") - 1), max(rows.count(), 1))
    bounds = ranked.groupBy(bucket).agg(F.min(column), F.max(column)).take(num_buckets)
    bounds_by_bucket = {index: (lower, upper) for index, lower, upper in bounds}
    return [bounds_by_bucket.get(index) for index in range(num_buckets)]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
