"""Notifications from the dead-letter topic, throttled by a cooldown period per series.

Records are buffered until the watermark passes their arrival time, so they can be sorted and
deduplicated. The state of a series is then just two numbers. Each notification depends on the
previous one, so a single task processes each series sequentially, using 16 bytes for each of its
records in the batch. Limit the batch size to bound memory use.
"""

from __future__ import annotations

from datetime import timedelta
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from gaugeline.functions.detectors import any_detector_fired
from gaugeline.functions.payloads import (
    FLAG_FIELDS,
    NAME_FIELDS,
    name_columns_with_defaults,
)
from gaugeline.functions.times import to_micros
from gaugeline.operators.decoding import decode
from gaugeline.settings import DEFAULT_LATENESS, SERIES_KEYS, LatenessPolicy, Run
from gaugeline.sources.feeds import COMPLETE_UNTIL
from gaugeline.streaming.clocks import on_arrival_clock
from gaugeline.streaming.combiner import combine_map_side, flatten_list_columns
from gaugeline.streaming.holding import in_time_order
from gaugeline.streaming.runner import Job
from gaugeline.streaming.stepping import Step, step_through

NOTIFICATION_SCHEMA = (
    "record_id bigint, device_id string, metric_name string, notified_at timestamp, "
    "suppressed_before bigint"
)
_NEVER_NOTIFIED = np.iinfo(np.int64).min


class Cooldown:
    """Suppresses anomalies that arrive less than ``period`` after a series' last notification."""

    MEMORY: ClassVar = "quiet_until bigint, suppressed bigint"
    OUTPUT: ClassVar = {
        "record_id": "bigint",
        "time": "bigint",
        "suppressed_before": "bigint",
    }

    def __init__(self, period: timedelta = timedelta(minutes=10)) -> None:
        if period <= timedelta(0):
            raise ValueError("the cooldown must be positive")
        self._wait = to_micros(period)

    def step(self, state: tuple | None, new_rows: list[tuple], watermark: int) -> Step:
        """Emit notifications, using binary search to find the first record after each cooldown."""
        cooldown_end, suppressed = state or (_NEVER_NOTIFIED, 0)
        times, ids = flatten_list_columns(new_rows)
        order = np.lexsort((ids, times))
        times, ids = times[order], ids[order]
        notifications, processed = [], 0
        while (index := int(np.searchsorted(times, cooldown_end))) < len(times):
            notifications.append(
                (ids[index], times[index], suppressed + index - processed)
            )
            cooldown_end = int(times[index]) + self._wait
            suppressed = 0
            processed = index + 1
        return Step((cooldown_end, suppressed + len(times) - processed), notifications)


def notification_job(
    records: DataFrame,
    path: str,
    run: Run,
    cooldown: Cooldown = Cooldown(),
    lateness: LatenessPolicy = DEFAULT_LATENESS,
) -> Job:
    """Append notifications to a table, each with the count suppressed since the previous one.

    Out-of-order and duplicate records are handled within the allowed ``lateness``, which delays
    notifications by the same amount.
    """

    def build_notifications(ordered_df: DataFrame) -> DataFrame:
        combined_df = combine_map_side(
            ordered_df, SERIES_KEYS, times=("time", "list"), ids=("record_id", "list")
        )
        notified_at = timestamp_micros("time").alias("notified_at")
        notifications_df = step_through(combined_df, SERIES_KEYS, cooldown)
        return notifications_df.select(
            "record_id", *SERIES_KEYS, notified_at, "suppressed_before"
        )

    decoded_df = decode(records, (*NAME_FIELDS, *FLAG_FIELDS)).withColumns(
        name_columns_with_defaults()
    )
    watermarked_df = on_arrival_clock(decoded_df, any_detector_fired(), lateness)
    anomalies_df = watermarked_df.select(
        *SERIES_KEYS, "record_id", unix_micros("received_at").alias("time")
    )
    watermark_field = watermarked_df.schema[COMPLETE_UNTIL]
    yield in_time_order(
        anomalies_df,
        "record_id",
        watermark_field,
        build_notifications,
        path,
        run,
        distinct=True,
    )
