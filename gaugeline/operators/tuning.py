"""Detector evaluation and backtesting of alternative window lengths and thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_micros,
)

from gaugeline.functions.columns import ratio_or_zero
from gaugeline.functions.detectors import ANOMALY_TYPES, z_score
from gaugeline.functions.times import MINUTE, to_micros
from gaugeline.operators.baselines import (
    BaselineScorer,
    pane_start,
    aggregate_panes,
    merge_panes_into_windows,
)
from gaugeline.operators.relational import HotKeySalting, join_summaries
from gaugeline.session import materialise
from gaugeline.settings import Chart

_SETTING_COLUMNS = ("window_minutes", "slide_minutes")


def count_alarms(
    readings: DataFrame, chart: Chart, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count windows and alarms per metric and setting (window length and slide, in minutes).

    All settings share two passes over the readings: one to aggregate them, and one to score
    them in the few windows whose minimum or maximum value triggers an alarm.
    """
    pane_length = MINUTE * math.gcd(
        *(minutes for setting in settings for minutes in setting)
    )
    panes = aggregate_panes(readings, chart, pane_length)

    def build_windows(window_minutes: int, slide_minutes: int) -> DataFrame:
        candidate_chart = replace(
            chart, window=window_minutes * MINUTE, slide=slide_minutes * MINUTE
        )
        windows = merge_panes_into_windows(panes, candidate_chart)
        return windows.withColumns(
            {"window_minutes": lit(window_minutes), "slide_minutes": lit(slide_minutes)}
        )

    windows = reduce(
        DataFrame.unionByName, (build_windows(*setting) for setting in settings)
    )
    windows = materialise(windows, "candidate-windows")
    # A reading is part of its own baseline, so with n values no z-score exceeds (n - 1) / sqrt(n).
    sample_count = col("sample_count")
    group_keys = [*_SETTING_COLUMNS, "metric_name"]
    totals = windows.groupBy(*group_keys).agg(
        count("*").alias("windows"),
        count_if((sample_count - 1) / sqrt(sample_count) <= chart.sigmas).alias(
            "thin_windows"
        ),
        F.sum(sample_count).alias("scored_pairs"),
    )
    z = col("z_score")
    alarm_counts = (
        _find_alarms(readings, windows, chart, pane_length)
        .groupBy(*group_keys, "reading_id")
        .agg(count_if(z > chart.sigmas).alias("spc_pairs"), F.max(z).alias("z_score"))
        .groupBy(*group_keys)
        .agg(
            F.sum("spc_pairs").alias("spc_pairs"),
            count_if(z > chart.sigmas).alias("spc_readings"),
            count_if(z > chart.z_threshold).alias("outlier_readings"),
        )
    )
    return totals.join(alarm_counts, group_keys, "left").fillna(0)


def _find_alarms(
    readings: DataFrame, windows: DataFrame, chart: Chart, pane_length: timedelta
) -> DataFrame:
    """Return the (reading, window) pairs whose ``z_score`` exceeds either chart threshold."""
    threshold = min(chart.sigmas, chart.z_threshold)
    pane_micros = to_micros(pane_length)
    pane_starts = sequence(
        unix_micros("win_start"), unix_micros("win_end") - pane_micros, lit(pane_micros)
    )
    alarm_windows = windows.filter(
        greatest(z_score("least"), z_score("greatest")) > threshold
    )
    with_pane = readings.select("*", pane_start(chart.time, pane_length))
    join_keys = (*chart.keys, "_pane")
    salting = HotKeySalting.of(with_pane, join_keys, chart.identity)
    return (
        join_summaries(
            with_pane,
            alarm_windows.withColumn("_pane", explode(pane_starts)),
            join_keys,
            salting,
        )
        .filter(col("win_start").isNotNull())
        .withColumn("z_score", z_score(chart.value))
        .filter(col("z_score") > threshold)
    )


def join_labels(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join readings to the labels that have a non-null ``fault_kind``."""
    return readings.join(labels.filter(col("fault_kind").isNotNull()), "reading_id")


def count_detector_hits(flagged: DataFrame) -> DataFrame:
    """Count labelled readings flagged in any window, per fault kind and detector (including ``ANY``).

    For the fault kind ``normal``, these are false positives.
    """
    detectors = list(ANOMALY_TYPES.values())
    return (
        flagged.groupBy("reading_id", "fault_kind")
        .agg(
            *(
                F.max(flag_col).alias(detector)
                for flag_col, detector in ANOMALY_TYPES.items()
            )
        )
        .withColumn("ANY", greatest(*detectors))
        .unpivot("fault_kind", [*detectors, "ANY"], "detector", "fired")
        .groupBy("fault_kind", "detector")
        .agg(count("*").alias("labelled"), F.sum("fired").alias("flagged"))
        .withColumn("flagged_share", col("flagged") / col("labelled"))
    )


def evaluate_thresholds(
    readings: DataFrame, labels: DataFrame, chart: Chart, thresholds: Sequence[float]
) -> DataFrame:
    """Compute each threshold's precision, recall and F1 for detecting readings labelled ``spike``.

    All thresholds share one global aggregation, which returns a row even if nothing is labelled.
    """
    scored = BaselineScorer.of(readings, chart).with_z_scores(
        join_labels(readings, labels)
    )
    labelled_scores = scored.select(
        array_max("z_scores").alias("peak"),
        (col("fault_kind") == "spike").alias("is_spike"),
    )
    max_z, is_spike = col("peak"), col("is_spike")
    confusion_counts = [
        struct(
            lit(float(threshold)).alias("threshold"),
            count_if(is_spike & (max_z > threshold)).alias("true_positives"),
            count_if(~is_spike & (max_z > threshold)).alias("false_positives"),
            count_if(is_spike & (max_z <= threshold)).alias("false_negatives"),
        )
        for threshold in thresholds
    ]
    tp = col("true_positives")
    fn = col("false_negatives")
    fp = col("false_positives")
    f1_rank_window = Window.orderBy(desc("f1"), desc("threshold"))
    return (
        labelled_scores.agg(array(*confusion_counts).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("precision_rate", ratio_or_zero(tp, tp + fp))
        .withColumn("recall_rate", ratio_or_zero(tp, tp + fn))
        .withColumn("f1", ratio_or_zero(2 * tp, 2 * tp + fp + fn))
        .withColumn("is_best", row_number().over(f1_rank_window) == 1)
    )
