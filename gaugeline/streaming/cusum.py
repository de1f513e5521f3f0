"""Two-sided CUSUM per series (Page, 1954), with state that persists across batches and restarts.

The sums are order-dependent, so readings are buffered until the watermark passes them. The state
of a series is then its warm-up values and two sums. Each sum depends on the previous one, so a
single task processes each series sequentially, using 24 bytes for each of its readings in the
batch. Limit the batch size to bound memory use.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from gaugeline.functions.times import arrived_within
from gaugeline.settings import DEFAULT_LATENESS, SERIES_KEYS, LatenessPolicy, Run
from gaugeline.sources.feeds import COMPLETE_UNTIL
from gaugeline.streaming.clocks import on_arrival_clock
from gaugeline.streaming.combiner import combine_map_side, flatten_list_columns
from gaugeline.streaming.holding import in_time_order
from gaugeline.streaming.runner import Job
from gaugeline.streaming.stepping import Step, step_through

SIGNAL_SCHEMA = (
    "reading_id bigint, device_id string, metric_name string, event_time timestamp, "
    "direction string, cusum double"
)
_READING_COLUMNS = ("time", "reading_id", "metric_value")


@dataclass(frozen=True)
class Cusum:
    """A two-sided CUSUM detector, with ``slack`` and ``limit`` in standard deviations.

    The first ``warm_up`` readings set a series' mean and standard deviation. Each later reading's
    z-score is added to the upper sum and subtracted from the lower; both are then reduced by
    ``slack`` and floored at 0. A sum above ``limit`` emits a signal and resets both sums to 0.
    """

    warm_up: int = 30
    slack: float = 0.5
    limit: float = 5.0

    MEMORY: ClassVar = "first_values array<double>, high double, low double"
    OUTPUT: ClassVar = {
        "time": "bigint",
        "reading_id": "bigint",
        "direction": "string",
        "cusum": "double",
    }

    def step(self, state: tuple | None, new_rows: list[tuple], watermark: int) -> Step:
        """Update the sums with new readings, which must be later than all previous ones."""
        warm_up_values, high, low = state or ([], 0.0, 0.0)
        times, ids, values = flatten_list_columns(new_rows)
        order = np.lexsort((ids, times))
        warm_up_idx, scored_idx = np.split(order, [self.warm_up - len(warm_up_values)])
        warm_up_values = [*warm_up_values, *values[warm_up_idx].tolist()]

        signals = []
        if len(scored_idx) and min(warm_up_values) < max(warm_up_values):
            z_scores = (values[scored_idx] - np.mean(warm_up_values)) / np.std(
                warm_up_values, ddof=1
            )
            for i, z_score in enumerate(memoryview(z_scores)):
                high = max(0.0, high + z_score - self.slack)
                low = max(0.0, low - z_score - self.slack)
                if high > self.limit or low > self.limit:
                    direction = "up" if high > self.limit else "down"
                    signals.append(
                        (
                            times[scored_idx[i]],
                            ids[scored_idx[i]],
                            direction,
                            max(high, low),
                        )
                    )
                    high = low = 0.0
        return Step((warm_up_values, high, low), signals)


def cusum_job(
    records: DataFrame,
    is_valid: Column,
    path: str,
    run: Run,
    cusum: Cusum = Cusum(),
    lateness: LatenessPolicy = DEFAULT_LATENESS,
) -> Job:
    """Run CUSUM over the on-time records matching ``is_valid`` and append signals to a table."""

    def detect_signals(ordered_df: DataFrame) -> DataFrame:
        combined_df = combine_map_side(
            ordered_df,
            SERIES_KEYS,
            **{name: (name, "list") for name in _READING_COLUMNS},
        )
        event_time = timestamp_micros("time").alias("event_time")
        signals_df = step_through(combined_df, SERIES_KEYS, cusum)
        return signals_df.select(
            "reading_id", *SERIES_KEYS, event_time, "direction", "cusum"
        )

    watermarked_df = on_arrival_clock(
        records, is_valid & arrived_within(lateness.allowed), lateness
    )
    readings_df = watermarked_df.withColumn("time", unix_micros("event_time")).select(
        *SERIES_KEYS, *_READING_COLUMNS
    )
    yield in_time_order(
        readings_df,
        "reading_id",
        watermarked_df.schema[COMPLETE_UNTIL],
        detect_signals,
        path,
        run,
    )
