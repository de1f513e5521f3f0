"""Point-in-time statistics of a series: sliding time frames and as-of joins.

Spark recomputes a sliding range frame for every row, which is quadratic in the density of a
series. Here time is split into fixed tiles as long as the frame, so every frame is a suffix of one
tile plus a prefix of the next. Both parts are running aggregates, which take linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from gaugeline.functions.columns import floor_divide
from gaugeline.functions.moments import Moments
from gaugeline.functions.times import to_micros
from gaugeline.operators.ordered import (
    BLOCK_COLUMN,
    OrderedGroups,
    preceding_frame,
    cumulative_frame,
)

# A probe row sorts before readings with the same timestamp.
_PROBE, _THIS_TILE, _LAST_TILE = 0, 1, 2
_SORT_COLUMNS = ("_at", "_role", "_tiebreak")


def _tiebreaker(df: DataFrame) -> Column:
    """Hash each row to break ties, so even a heavily skewed timestamp can be split into blocks."""
    return xxhash64(*df.columns).alias("_tiebreak")


def with_frame_baseline(
    probes: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    end: Column,
    length: timedelta,
) -> DataFrame:
    """Add to each probe row the baseline statistics of its series over ``length`` before ``end``.

    The frame includes its start and excludes ``end``, an expression over the probe row. The new
    columns are ``sample_count``, ``moving_avg`` and ``moving_stddev``; the last two are null for
    an empty frame.
    """

    def build_tile_columns(time: Column, tile_offset: Column | int = 0) -> list[Column]:
        time_us = unix_micros(time)
        return [
            (floor_divide(time_us, to_micros(length)) + tile_offset).alias("_tile"),
            pmod(time_us, lit(to_micros(length))).alias("_at"),
        ]

    role = col("_role")
    value_rows = readings.withColumn(
        "_role", explode(lit([_THIS_TILE, _LAST_TILE]))
    ).select(
        *keys,
        *build_tile_columns(col("event_time"), (role == _LAST_TILE).cast("int")),
        role,
        _tiebreaker(readings),
        col("metric_value").alias("_value"),
    )
    probe_rows = probes.select(
        "*", *build_tile_columns(end), lit(_PROBE).alias("_role"), _tiebreaker(probes)
    )
    tile_keys = (*keys, "_tile")
    tiles = OrderedGroups(
        probe_rows.unionByName(value_rows, allowMissingColumns=True),
        tile_keys,
        _SORT_COLUMNS,
    )

    summary, carry, in_block = {}, {}, {}
    for part, part_role, direction in (
        ("_head", _THIS_TILE, asc),
        ("_tail", _LAST_TILE, desc),
    ):
        value = when(role == part_role, col("_value"))
        block_window = Window.partitionBy(*tile_keys).orderBy(direction(BLOCK_COLUMN))
        row_window = Window.partitionBy(*tile_keys, BLOCK_COLUMN).orderBy(
            *map(direction, _SORT_COLUMNS)
        )
        summary |= Moments.of(value).columns(part)
        carry |= (
            Moments.named(part)
            .pooled(preceding_frame(block_window))
            .columns(f"{part}_rest")
        )
        in_block |= Moments.of(value, cumulative_frame(row_window)).columns(part)

    probe_stats = (
        tiles.with_carry(summary, carry).withColumns(in_block).filter(role == _PROBE)
    )
    frame_moments = Moments.named("_head")
    for part in ("_tail", "_head_rest", "_tail_rest"):
        probe_stats = probe_stats.withColumns(
            frame_moments.merged(Moments.named(part)).columns("_head")
        )
    return probe_stats.select(
        *probes.columns,
        frame_moments.size.alias("sample_count"),
        frame_moments.average.alias("moving_avg"),
        when(frame_moments.size > 0, frame_moments.stddev).alias("moving_stddev"),
    )


def with_previous_reading(
    probes: DataFrame, readings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each probe row to its series' latest reading strictly before its ``event_time``.

    The new columns are ``previous_time`` and ``previous_value``, null if there is no such reading.
    """

    def build_sort_columns(df: DataFrame, role: int) -> list[Column]:
        return [
            col("event_time").alias("_at"),
            lit(role).alias("_role"),
            _tiebreaker(df),
        ]

    reading = struct(
        col("event_time").alias("previous_time"),
        col("metric_value").alias("previous_value"),
    )
    timeline = probes.select("*", *build_sort_columns(probes, _PROBE)).unionByName(
        readings.select(
            *keys, *build_sort_columns(readings, _THIS_TILE), reading.alias("_reading")
        ),
        allowMissingColumns=True,
    )
    return (
        OrderedGroups(timeline, keys, _SORT_COLUMNS)
        .with_running(_previous=(F.max, col("_reading")))
        .filter(col("_role") == _PROBE)
        .select(*probes.columns, "_previous.*")
    )
