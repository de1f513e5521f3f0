"""Exact order statistics for groups of any size.

Spark's ``percentile`` buffers all values of a group in memory, so it only suits small groups.
Large groups use a distributed sort instead. ``id_col`` breaks ties between equal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median, row_number, when

from gaugeline.functions.columns import quantile_rank
from gaugeline.operators.groups import GROUP_SIZE_COLUMN, RANK_COLUMN, SkewSplitGroups
from gaugeline.operators.relational import join_summaries, materialise_for_join


def with_medians(
    df: DataFrame, keys: Sequence[str], id_col: str, **value_exprs: Column
) -> DataFrame:
    """Add the per-group median of each of ``value_exprs``, which may reference earlier medians.

    The median of an even number of values is the mean of the two middle values.
    """
    groups = SkewSplitGroups(df, keys)
    small_groups = groups.short
    large_groups = groups.long
    for name, value in value_exprs.items():
        small_groups = small_groups.withColumn(
            name, median(value).over(Window.partitionBy(*keys))
        )
    if not groups.has_long:
        return small_groups
    for name, value in value_exprs.items():
        ranked = groups.with_rank(
            large_groups.withColumn("_value", value), ("_value", id_col)
        )
        middle_rows = ranked.filter(
            F.abs(2 * col(RANK_COLUMN) - col(GROUP_SIZE_COLUMN) - 1) <= 1
        )
        medians = middle_rows.groupBy(*keys).agg(avg("_value").alias(name))
        large_groups = join_summaries(
            ranked.drop("_value", RANK_COLUMN), materialise_for_join(medians), keys
        )
    return small_groups.unionByName(large_groups.drop(GROUP_SIZE_COLUMN))


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, **quantiles: float
) -> DataFrame:
    """Return one column per quantile q, holding each group's value at rank ceil(q * n)."""
    groups = SkewSplitGroups(df.select(*keys, value_col, id_col), keys)
    window = Window.partitionBy(*keys)
    small_groups = groups.short.withColumns(
        {
            RANK_COLUMN: row_number().over(window.orderBy(value_col)),
            GROUP_SIZE_COLUMN: count("*").over(window),
        }
    )
    ranked = small_groups.unionByName(
        groups.with_rank(groups.long, (value_col, id_col))
    )
    quantile_aggs = [
        F.max(
            when(
                col(RANK_COLUMN) == quantile_rank(q, GROUP_SIZE_COLUMN), col(value_col)
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(*quantile_aggs)
