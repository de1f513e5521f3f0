"""Detection of devices that stop sending readings, and of when they resume.

Readings are pre-aggregated into activity sessions (``spells`` in the state schema) before the
shuffle, so even a high-volume device sends only a few rows to its task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros

from gaugeline.functions.columns import floor_divide, all_not_null
from gaugeline.functions.times import arrived_within, elapsed, to_micros, micros_between
from gaugeline.settings import DEFAULT_LATENESS, LatenessPolicy
from gaugeline.sources.feeds import COMPLETE_UNTIL
from gaugeline.streaming.clocks import on_arrival_clock
from gaugeline.streaming.combiner import combine_map_side
from gaugeline.streaming.stepping import Step, step_through


class SilenceDetector:
    """Detects devices that send no readings for longer than ``tolerated``."""

    MEMORY: ClassVar = "spells array<array<bigint>>, is_announced boolean"
    OUTPUT: ClassVar = {"last_seen": "bigint", "resumed_at": "bigint"}

    def __init__(self, tolerated: timedelta = timedelta(minutes=5)) -> None:
        if tolerated <= timedelta(0):
            raise ValueError("the tolerated silence must be positive")
        self._gap = to_micros(tolerated)

    def notices(
        self, records: DataFrame, lateness: LatenessPolicy = DEFAULT_LATENESS
    ) -> DataFrame:
        """Return a stream of silence notices with ``device_id``, ``last_seen`` and ``resumed_at``.

        A notice with a null ``resumed_at`` is emitted as soon as the watermark confirms a silence,
        and a complete notice once it confirms that the device has resumed.
        """
        is_valid = all_not_null("device_id") & arrived_within(lateness.allowed)
        readings_df = (
            on_arrival_clock(records, is_valid, lateness)
            .withColumn("time", unix_micros("event_time"))
            .withColumn("interval", floor_divide(col("time"), self._gap))
        )
        # An interval as long as the tolerated gap cannot contain a silence, so only its first and
        # last timestamps matter.
        sessions_df = combine_map_side(
            readings_df,
            ("device_id", "interval"),
            first=("time", "min"),
            last=("time", "max"),
        )
        watermark_field = readings_df.schema[COMPLETE_UNTIL]
        notices_df = step_through(
            sessions_df.drop("interval"), ("device_id",), self, watermark_field
        )
        return notices_df.withColumns(
            {name: timestamp_micros(name) for name in self.OUTPUT}
        )

    def report(self, notices_df: DataFrame) -> DataFrame:
        """Aggregate the notices of a finished feed into one row per silence.

        Every device goes silent when the feed ends. These trailing silences are measured up to the
        latest reading from any device, and are kept only if they exceed the tolerated gap.
        """
        silence_end = coalesce(
            "resumed_at", notices_df.agg(F.max("last_seen")).scalar()
        )
        return (
            notices_df.groupBy("device_id", "last_seen")
            .agg(F.max("resumed_at").alias("resumed_at"))
            .filter(micros_between("last_seen", silence_end) > self._gap)
            .withColumn("silent_seconds", elapsed("last_seen", silence_end))
        )

    def step(self, state: tuple | None, new_rows: list[tuple], watermark: int) -> Step:
        """Emit notices for gaps between sessions that late readings can no longer fill."""
        stored_sessions, is_announced = state or ([], False)
        sessions = self._joined([*map(tuple, stored_sessions), *new_rows])
        notices = []
        missed = sum(start < watermark for start, _ in new_rows)
        while len(sessions) > 1 and sessions[1][0] <= watermark:
            notices.append((sessions.pop(0)[1], sessions[0][0]))
            is_announced = False
        last_seen = sessions[0][1]
        if last_seen + self._gap >= watermark:
            return Step((sessions, False), notices, last_seen + self._gap, missed)
        if not is_announced:
            notices.append((last_seen, None))
        return Step(
            (sessions, True),
            notices,
            sessions[1][0] if len(sessions) > 1 else None,
            missed,
        )

    def _joined(self, sessions: Iterable[tuple[int, int]]) -> list[list[int]]:
        """Sort the sessions and merge those separated by at most the tolerated gap."""
        merged = []
        for start, end in sorted(sessions):
            if merged and start - merged[-1][1] <= self._gap:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        return merged
