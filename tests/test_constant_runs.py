"""Tests for detecting runs of constant values, regardless of how a series is split into blocks."""

import pytest

from gaugeline.operators.groups import TASK_ROWS_SETTING
from gaugeline.operators.series import find_constant_runs
from tests.small_tables import at, to_sorted_tuples, table

SCHEMA = (
    "reading_id bigint, device_id string, metric_name string, event_time timestamp, "
    "metric_value double"
)


@pytest.fixture
def readings(session):
    """Return a series with three rows per timestamp: a stale value and two copies of its update."""
    values = [1.0] * 12 + [2.0, 3.0] + [4.0] * 9 + [5.0] * 10
    rows = [
        (
            2 * minute + is_resend,
            "mill",
            "heat",
            at(minute),
            value if is_resend else -1.0,
        )
        for minute, value in enumerate(values)
        for is_resend in (0, 1, 1)
    ]
    return table(session, SCHEMA, rows)


@pytest.mark.parametrize("task_rows", [8, 40, 1000])
def test_deduplicates_resends_across_block_boundaries(readings, task_rows):
    readings.sparkSession.conf.set(TASK_ROWS_SETTING, str(task_rows))
    runs = to_sorted_tuples(
        find_constant_runs(readings), "stuck_value", "readings", "is_ongoing"
    )
    assert runs == [(1.0, 12, False), (5.0, 10, True)]


def test_readings_are_shuffled_once_without_hash_aggregation(readings, capsys):
    find_constant_runs(readings).explain()
    _, per_reading_plan, _ = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "Aggregate" not in per_reading_plan
