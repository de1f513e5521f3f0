"""Features that describe the local shape of a series around each reading.

The features are scaled by local noise, use both preceding and following rows, and are symmetric
for upward and downward faults. Most rely on rolling medians, for which Spark would re-sort the
window on every row, so each block of a series is processed with NumPy instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from gaugeline.functions.columns import build_schema_string
from gaugeline.operators.ordered import BLOCK_COLUMN, IS_OWN_COLUMN, OrderedGroups
from gaugeline.settings import SERIES_KEYS, SERIES_ORDER

SHAPE_FEATURES = (
    "repeats_next_door",
    "repeats_nearby",
    "lesser_step",
    "greater_step",
    "step_across",
    "from_neighbours",
    "from_level",
    "neighbours_from_level",
    "entry_jump",
    "exit_jump",
    "lesser_jump",
    "roughness",
    "lesser_roughness",
    "greater_roughness",
)

# Rows of context on each side of a reading, and the maximum length of an excursion.
_CONTEXT_ROWS = 30
_EXCURSION_ROWS = 18
_CHUNK_ROWS = 20_000


def compute_shape_features(readings: DataFrame) -> DataFrame:
    """Return ``reading_id``, ``event_time`` and the ``SHAPE_FEATURES`` for each reading."""
    series = OrderedGroups(readings, SERIES_KEYS, SERIES_ORDER)
    block_keys = [*SERIES_KEYS, BLOCK_COLUMN]

    def compute_block_features(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf["number"] = pdf.groupby(block_keys, sort=False).ngroup()
        pdf = pdf.sort_values(["number", *SERIES_ORDER])
        # Pack all blocks into one array, separated by enough NaNs that no window spans two blocks.
        positions = np.arange(len(pdf)) + pdf["number"].to_numpy() * (_CONTEXT_ROWS + 1)
        values = np.full(positions[-1] + 1, np.nan)
        values[positions] = pdf["metric_value"]
        output_pdf = pdf[pdf[IS_OWN_COLUMN]]
        output_positions = positions[pdf[IS_OWN_COLUMN]]
        features = {
            name: column[output_positions]
            for name, column in _compute_feature_arrays(values).items()
        }
        return output_pdf[list(SERIES_ORDER)].assign(**features)

    padded_df = (
        series.padded(_CONTEXT_ROWS + 1, _CONTEXT_ROWS)
        .withColumn("event_time", unix_micros("event_time"))
        .select(*block_keys, *SERIES_ORDER, IS_OWN_COLUMN, "metric_value")
    )
    column_types = dict.fromkeys(SERIES_ORDER, "bigint") | dict.fromkeys(
        SHAPE_FEATURES, "double"
    )
    features_df = series.bundled(padded_df, BLOCK_COLUMN).applyInPandas(
        compute_block_features, build_schema_string(column_types)
    )
    return features_df.withColumn("event_time", timestamp_micros("event_time"))


def _compute_feature_arrays(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the features at each position of ``values``, where NaN marks a missing reading."""
    prev_values = _sliding_window(values, -1, -1)[:, 0]
    next_values = _sliding_window(values, 1, 1)[:, 0]
    step = np.abs(values - prev_values)
    next_step = np.abs(next_values - values)
    smoothed = np.where(np.isnan(values), np.nan, _rolling_median(values, -2, 2))
    level = _rolling_median(values, -_CONTEXT_ROWS, _CONTEXT_ROWS)
    smoothed_diff = np.diff(smoothed, prepend=np.nan)

    def max_jump(sign: int, start: int, end: int) -> np.ndarray:
        if_above, if_below = (
            np.fmax.reduce(_sliding_window(direction * smoothed_diff, start, end), 1)
            for direction in (sign, -sign)
        )
        return np.where(smoothed >= level, if_above, if_below)

    entry_jump = max_jump(1, -_EXCURSION_ROWS, 0)
    exit_jump = max_jump(-1, 1, _EXCURSION_ROWS)
    roughness_before = _rolling_median(step, -4, 0)
    roughness_after = _rolling_median(step, 1, 5)
    distances = {
        "lesser_step": np.fmin(step, next_step),
        "greater_step": np.fmax(step, next_step),
        "step_across": np.abs(next_values - prev_values),
        "from_neighbours": np.abs(values - smoothed),
        "from_level": np.abs(values - level),
        "neighbours_from_level": np.abs(smoothed - level),
        "entry_jump": entry_jump,
        "exit_jump": exit_jump,
        "lesser_jump": np.fmin(entry_jump, exit_jump),
        "roughness": _rolling_median(step, -3, 4),
        "lesser_roughness": np.fmin(roughness_before, roughness_after),
        "greater_roughness": np.fmax(roughness_before, roughness_after),
    }
    # The geometric mean of the non-zero steps is robust to spikes and ignores stuck values.
    has_changed = step > 0
    frame = (-_CONTEXT_ROWS, _CONTEXT_ROWS)
    with np.errstate(all="ignore"):
        noise = np.exp(
            _rolling_sum(np.log(np.where(has_changed, step, 1)), *frame)
            / _rolling_sum(has_changed, *frame)
        )
        scaled = {name: distance / noise for name, distance in distances.items()}
    return {
        "repeats_next_door": _rolling_sum(step == 0, 0, 1),
        "repeats_nearby": _rolling_sum(step == 0, -3, 4),
        **{
            name: np.where(np.isfinite(column), column, 0)
            for name, column in scaled.items()
        },
    }


def _sliding_window(
    values: np.ndarray, start: int, end: int, outside: float = np.nan
) -> np.ndarray:
    """Return a view of the values at offsets ``start`` to ``end`` (inclusive) from each position."""
    pad_width = max(abs(start), abs(end))
    padded = np.pad(values.astype(float), pad_width, constant_values=outside)
    return sliding_window_view(padded, end - start + 1)[pad_width + start :][
        : len(values)
    ]


def _rolling_sum(values: np.ndarray, start: int, end: int) -> np.ndarray:
    return _sliding_window(values, start, end, outside=0).sum(axis=1)


def _rolling_median(values: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the rolling median, ignoring NaNs and taking the upper median for even counts."""
    windows = _sliding_window(values, start, end)
    median_idx = _rolling_sum(~np.isnan(values), start, end) // 2
    medians = np.empty(len(values))
    for chunk_start in range(0, len(values), _CHUNK_ROWS):
        chunk = slice(chunk_start, chunk_start + _CHUNK_ROWS)
        sorted_windows = np.sort(windows[chunk].copy(order="C"), axis=1)
        medians[chunk] = sorted_windows[
            np.arange(len(sorted_windows)), median_idx[chunk].astype(int)
        ]
    return medians
