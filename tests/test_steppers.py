"""Tests that per-series stateful streaming logic is independent of micro-batch boundaries."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.functions.times import MINUTE, to_micros
from gaugeline.streaming.silence import SilenceDetector

TICK_MICROS = to_micros(MINUTE)
LATENESS, END = 10, 1000
# Each reading is a tuple of (event time in minutes, arrival delay in minutes, value).
READINGS = st.lists(
    st.tuples(st.integers(20, 80), st.integers(-5, LATENESS), st.integers(-4, 4)),
    max_size=40,
)
BATCH_BOUNDARIES = st.sets(st.integers(1, 100))


def simulate_stream(stepper, readings, boundaries, make_row):
    """Replay readings in micro-batches by arrival time and return the output rows.

    As in a real stream, the stepper is only called on new data or an event-time timeout.
    """
    state, timeout_at, rows = None, None, []
    for start, end in pairwise([0, *sorted(boundaries), END, END]):
        watermark = (start - LATENESS) * TICK_MICROS
        batch = [
            make_row(
                reading_id,
                event_minute * TICK_MICROS,
                (event_minute + delay) * TICK_MICROS,
                value,
            )
            for reading_id, (event_minute, delay, value) in enumerate(readings)
            if start <= event_minute + delay < end
        ]
        if batch or (timeout_at is not None and timeout_at < watermark):
            state, emitted_rows, timeout_at, missed = stepper.step(
                state, batch, watermark
            )
            assert not missed and (timeout_at is None or timeout_at >= watermark)
            rows += emitted_rows
    return rows


def collect_released_batches(buffer, readings, boundaries, times=1, copies=1):
    """Return the batches the buffer emits for readings first due just after their event time."""

    def make_row(reading_id, event_time, _, value):
        columns = [
            [field] * copies
            for field in (event_time, reading_id, value, event_time + 1, times)
        ]
        return (pa.record_batch(columns, buffer.schema).serialize().to_pybytes(),)

    packed_batches = simulate_stream(buffer, readings, boundaries, make_row)
    return list(
        buffer.unpack(pa.record_batch({"rows": [rows]}) for (rows,) in packed_batches)
    )


def run_stepper_on_batches(stepper, batches, num_columns):
    state, rows = None, []
    for batch in batches:
        step = stepper.step(
            state, [[values.to_numpy() for values in batch.columns[:num_columns]]], 0
        )
        state, rows = step.memory, rows + step.rows
    return rows


@settings(deadline=None, database=None)
@given(READINGS, BATCH_BOUNDARIES)
def test_silence_detector_reports_each_gap_once_without_false_positives(
    readings, boundaries
):
    notices = simulate_stream(
        SilenceDetector(),
        readings,
        boundaries,
        lambda _, event_time, *__: (event_time, event_time),
    )
    event_times = sorted({event_minute * TICK_MICROS for event_minute, *_ in readings})
    expected_gaps = [
        (start, end)
        for start, end in pairwise(event_times)
        if end - start > 5 * TICK_MICROS
    ]
    assert [notice for notice in notices if notice[1] is not None] == expected_gaps
    warnings = [last_seen for last_seen, resumed_at in notices if resumed_at is None]
    assert warnings[-1:] == event_times[-1:]
    assert warnings[:-1] == [start for start, _ in expected_gaps if start in warnings]
