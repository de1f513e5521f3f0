"""Dominant-cycle detection by least-squares fitting of unevenly sampled series (Lomb, 1976).

A fit needs only sufficient statistics of the readings, so a period that is too large for one task
is salted and aggregated in two stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from gaugeline.functions.times import HOUR, MINUTE, elapsed, floor_time
from gaugeline.operators.groups import GROUP_SIZE_COLUMN, SkewSplitGroups
from gaugeline.settings import SERIES_KEYS

CYCLES_PER_HOUR = range(4, 121)
MIN_READINGS = 30
# Below this covariance determinant, the sine and cosine terms are too collinear to fit.
MIN_DETERMINANT = 0.01
_TIE_TOLERANCE = 1e-9
_CHUNK_ROWS = 4096

_PERIOD_KEYS = [*SERIES_KEYS, "_start"]
_KEY_SCHEMA = "device_id string, metric_name string, _start bigint"
_FIT_COLUMNS = ["readings", "cycles_per_hour", "explained_share", "amplitude"]
_FIT_SCHEMA = f"{_KEY_SCHEMA}, readings bigint, cycles_per_hour int, explained_share double, amplitude double"


def fit_dominant_cycles(
    readings: DataFrame,
    period: timedelta = 30 * MINUTE,
    cycles: Sequence[int] = CYCLES_PER_HOUR,
) -> DataFrame:
    """Find the frequency that explains the most variance for each series and ``period``.

    ``cycles`` lists the candidate frequencies in ascending order; ties go to the lowest. Periods
    with too few readings, constant values or no frequency that their timestamps can resolve are
    excluded.
    """
    cycles, period_start = np.asarray(cycles), floor_time("event_time", period)
    samples = readings.select(
        *SERIES_KEYS,
        unix_micros(period_start).alias("_start"),
        "reading_id",
        elapsed(period_start, "event_time", HOUR).alias("hours"),
        "metric_value",
    )

    def compute_partial_stats(pdf: pd.DataFrame) -> pd.DataFrame:
        hours = pdf["hours"].to_numpy()
        values = pdf["metric_value"].to_numpy()
        period_indices = pdf.groupby(_PERIOD_KEYS).indices.items()
        stats = [
            (*key, _compute_sufficient_stats(hours[idx], values[idx], cycles))
            for key, idx in period_indices
        ]
        return pd.DataFrame(stats, columns=[*_PERIOD_KEYS, "sums"])

    def fit_from_stats(stats_pdf: pd.DataFrame) -> pd.DataFrame:
        stats = np.stack(stats_pdf["sums"])
        period_indices = stats_pdf.groupby(_PERIOD_KEYS).indices.items()
        fits = [
            (*key, *best)
            for key, idx in period_indices
            if (best := _find_best_fit(stats[idx], cycles))
        ]
        return pd.DataFrame(fits, columns=[*_PERIOD_KEYS, *_FIT_COLUMNS])

    def fit_from_samples(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf.groupby(_PERIOD_KEYS)["hours"].transform("size") >= MIN_READINGS]
        return (
            fit_from_stats(compute_partial_stats(pdf)) if len(pdf) else pd.DataFrame()
        )

    groups = SkewSplitGroups(samples, _PERIOD_KEYS)
    fits = groups.bundled(groups.short.drop("reading_id")).applyInPandas(
        fit_from_samples, _FIT_SCHEMA
    )
    if groups.has_long:
        salt = pmod(
            xxhash64("reading_id"), ceil(4 * col(GROUP_SIZE_COLUMN) / groups.task_rows)
        )
        salted_groups = groups.bundled(groups.long.withColumn("_piece", salt), "_piece")
        partial_stats = salted_groups.applyInPandas(
            compute_partial_stats, f"{_KEY_SCHEMA}, sums array<double>"
        )
        fits = fits.union(
            partial_stats.groupBy(*_PERIOD_KEYS).applyInPandas(
                fit_from_stats, _FIT_SCHEMA
            )
        )
    return fits.select(
        *SERIES_KEYS, timestamp_micros("_start").alias("period_start"), *_FIT_COLUMNS
    )


def _compute_sufficient_stats(
    hours: np.ndarray, values: np.ndarray, cycles: np.ndarray
) -> np.ndarray:
    """Return count, mean, sum of squared deviations, min, max and three complex sums per frequency.

    With ``wave = cos + i sin``, these are the sums of the wave, its square, and the wave times the
    value's deviation from the mean.
    """
    deviations = values - values.mean()
    sums = np.zeros((3, len(cycles)), complex)
    for chunk_start in range(0, len(values), _CHUNK_ROWS):
        chunk = slice(chunk_start, chunk_start + _CHUNK_ROWS)
        phasors = np.exp(2j * np.pi * hours[chunk])
        waves = np.cumprod(
            np.broadcast_to(phasors, (cycles.max(), len(phasors))), axis=0
        )[cycles - 1]
        sums += (
            waves.sum(axis=1),
            (waves * waves).sum(axis=1),
            waves @ deviations[chunk],
        )
    moments = (
        len(values),
        values.mean(),
        deviations @ deviations,
        values.min(),
        values.max(),
    )
    return np.concatenate([moments, sums.view(float).ravel()])


def _find_best_fit(partial_stats: np.ndarray, cycles: np.ndarray) -> tuple | None:
    counts, means, sum_squares, minima, maxima = partial_stats[:, :5].T
    count = counts.sum()
    if count < MIN_READINGS or minima.min() == maxima.max():
        return None
    sums = partial_stats[:, 5:].copy().view(complex).reshape(len(partial_stats), 3, -1)
    mean_offsets = means - counts @ means / count
    variance = (sum_squares.sum() + counts @ mean_offsets**2) / count
    mean_wave, mean_square, value_cov = sums.sum(axis=0) / count
    value_cov = value_cov + mean_offsets @ sums[:, 0] / count

    cos_var = (1 + mean_square.real) / 2 - mean_wave.real**2
    sin_var = (1 - mean_square.real) / 2 - mean_wave.imag**2
    sin_cos_cov = mean_square.imag / 2 - mean_wave.real * mean_wave.imag
    determinant = cos_var * sin_var - sin_cos_cov**2
    if determinant.max() < MIN_DETERMINANT:
        return None
    determinant[determinant < MIN_DETERMINANT] = np.nan
    sin_coef = (value_cov.imag * cos_var - value_cov.real * sin_cos_cov) / determinant
    cos_coef = (value_cov.real * sin_var - value_cov.imag * sin_cos_cov) / determinant
    r_squared = (sin_coef * value_cov.imag + cos_coef * value_cov.real) / variance
    best_idx = np.argmax(r_squared >= np.nanmax(r_squared) - _TIE_TOLERANCE)
    return (
        int(count),
        cycles[best_idx],
        r_squared[best_idx],
        np.hypot(sin_coef[best_idx], cos_coef[best_idx]),
    )
