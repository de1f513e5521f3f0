"""Tests for sliding window boundaries, baseline statistics and anomaly flags."""

import math
import random
import statistics
from dataclasses import replace
from datetime import timedelta

import pytest

from gaugeline.operators.baselines import (
    BaselineScorer,
    compute_sliding_baselines,
    compute_nonfinite_baselines,
)
from gaugeline.settings import DEVICE_CHART
from tests.small_tables import at, to_sorted_tuples, create_series_df

ONE_MINUTE_CHART = replace(DEVICE_CHART, window=timedelta(minutes=1))


def scores(session, points, chart=DEVICE_CHART):
    readings_df = create_series_df(session, points)
    return BaselineScorer.of(readings_df, chart).score_in_windows(readings_df)


def test_window_start_is_inclusive_and_end_is_exclusive(session):
    baselines_df = compute_sliding_baselines(
        create_series_df(session, [(at(), 1), (at(5), 2), (None, 3)]), DEVICE_CHART
    )
    assert to_sorted_tuples(
        baselines_df, "win_start", "win_end", "sample_count", "moving_avg"
    ) == [
        (at(start), at(start + 5), 1, 1 if start <= 0 else 2) for start in range(-4, 6)
    ]


def test_constant_values_have_zero_stddev_despite_floating_point_error(session):
    scored_df = scores(session, [(at(seconds=7 * step), 0.1) for step in range(60)])
    columns = ("moving_avg", "moving_stddev", "ucl", "lcl", "z_score", "is_spc_anomaly")
    assert to_sorted_tuples(scored_df, *columns) == [(0.1, 0, 0.1, 0.1, 0, 0)] * 300


def test_spike_needs_11_samples_for_spc_anomaly_and_15_for_z_score_outlier(session):
    sample_sizes = (10, 11, 14, 15)
    points = [
        (at(size), 900 if step == 0 else 5)
        for size in sample_sizes
        for step in range(size)
    ]
    spikes_df = scores(session, points, ONE_MINUTE_CHART).filter("metric_value = 900")
    flags = to_sorted_tuples(
        spikes_df, "sample_count", "is_spc_anomaly", "is_z_score_outlier"
    )
    assert flags == [(10, 0, 0), (11, 1, 0), (14, 1, 0), (15, 1, 1)]


def test_value_on_control_limit_is_not_flagged(session):
    chart = replace(ONE_MINUTE_CHART, sigmas=1, z_threshold=1)
    scored_df = scores(session, [(at(), value) for value in (-1, 0, 1)], chart)
    flags = to_sorted_tuples(
        scored_df, "z_score", "is_spc_anomaly", "is_z_score_outlier"
    )
    assert flags == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]


@pytest.mark.parametrize(("window", "slide"), [(300, 60), (150, 60), (45, 45)])
def test_z_scores_match_brute_force_for_any_slide_with_large_mean(
    session, window, slide
):
    rng = random.Random(window)
    seconds = [rng.randrange(200) + rng.choice([0, 900]) for _ in range(80)]
    values = [1e8 + rng.random() for _ in seconds]
    expected = {}
    for start in range(-10 * slide, 1200, slide):
        ids_in_window = [
            n for n, second in enumerate(seconds) if start <= second < start + window
        ]
        window_values = [values[n] for n in ids_in_window]
        for n in ids_in_window:
            stddev = (
                statistics.stdev(window_values) if len(window_values) > 1 else math.inf
            )
            expected[n, at(seconds=start)] = (
                abs(values[n] - statistics.mean(window_values)) / stddev
            )

    chart = replace(
        DEVICE_CHART, window=timedelta(seconds=window), slide=timedelta(seconds=slide)
    )
    points = [(at(seconds=second), values[n]) for n, second in enumerate(seconds)]
    scored_rows = to_sorted_tuples(
        scores(session, points, chart), "reading_id", "win_start", "z_score"
    )
    assert len(scored_rows) == len(expected)
    assert {(n, start): z for n, start, z in scored_rows} == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(("nan_as_zero", "deviation"), [(False, math.nan), (True, 0)])
def test_non_finite_values_propagate_only_to_raw_baseline(
    session, nan_as_zero, deviation
):
    values_per_minute = [(1, 3, math.nan), (math.inf,), (math.inf, -math.inf), (4, 5)]
    points = [
        (at(minute), value)
        for minute, values in enumerate(values_per_minute)
        for value in values
    ]
    baselines_df = compute_nonfinite_baselines(
        create_series_df(session, points), ONE_MINUTE_CHART, nan_as_zero
    )
    rows = to_sorted_tuples(
        baselines_df,
        "win_start",
        "raw_avg",
        "raw_stddev",
        "finite_avg",
        "finite_stddev",
    )
    assert [row[1:] for row in rows] == [
        pytest.approx((math.nan, deviation, 2, math.sqrt(2)), nan_ok=True),
        (math.inf, 0, None, 0),
        pytest.approx((math.nan, deviation, None, 0), nan_ok=True),
    ]
