"""Classic control charts computed over entire series.

All functions expect valid readings: non-null timestamp, device and metric, and a finite value.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sqrt,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import (
    alias_columns,
    any_of,
    finite_or_null,
    flag,
    floor_divide,
)
from gaugeline.functions.detectors import control_limits, outside_limits, signed_z_score
from gaugeline.functions.moments import Moments, mean_of, stddev_of
from gaugeline.functions.times import floor_time
from gaugeline.operators.groups import RANK_COLUMN
from gaugeline.operators.ordered import BLOCK_COLUMN, OrderedGroups
from gaugeline.operators.relational import (
    join_summaries,
    broadcast_if_small,
    materialise_for_join,
)
from gaugeline.settings import SERIES_KEYS, SERIES_ORDER, SIGMAS

# Standard control chart constants for moving ranges of two readings.
D2 = 1.128
E2 = 2.66
D4 = 3.267

# Readings within this many standard deviations of the centre line are treated as lying on it.
LIMIT_TOLERANCE = 1e-9


class RunRule(NamedTuple):
    """A run rule for a control chart.

    A reading violates the rule if at least ``hits`` of the last ``span`` readings, including
    itself, are more than ``sigmas`` standard deviations from the centre line on the same side.
    """

    number: int
    sigmas: float
    hits: int
    span: int


WESTERN_ELECTRIC_RULES = (
    RunRule(number=1, sigmas=3, hits=1, span=1),
    RunRule(number=2, sigmas=2, hits=2, span=3),
    RunRule(number=3, sigmas=1, hits=4, span=5),
    RunRule(number=4, sigmas=0, hits=8, span=8),
)


def find_run_rule_violations(
    readings: DataFrame, rules: tuple[RunRule, ...] = WESTERN_ELECTRIC_RULES
) -> DataFrame:
    """Return one row per reading and violated rule, with the signed z-score in ``sigmas``."""
    lag_cols = [f"_back_{offset}" for offset in range(max(rule.span for rule in rules))]
    lagged = OrderedGroups(readings, SERIES_KEYS, SERIES_ORDER).with_lags(
        "metric_value", lag_cols[1:]
    )
    value = col("metric_value")
    series_moments = Moments.named("_series")

    def standardise(name: str) -> Column:
        sigmas = signed_z_score(name, "center", "sigma")
        return when(F.abs(sigmas) < LIMIT_TOLERANCE, 0.0).otherwise(sigmas)

    def is_violated(rule: RunRule, sign: int) -> Column:
        exceedances = [
            flag(sign * col(name) > rule.sigmas) for name in lag_cols[: rule.span]
        ]
        return (exceedances[0] == 1) & (sum(exceedances) >= rule.hits)

    violations = [
        when(any_of(is_violated(r, sign) for sign in (1, -1)), r.number) for r in rules
    ]
    return (
        lagged.with_moments(_series=value)
        .rejoined()
        .withColumns(
            {
                lag_cols[0]: value,
                "center": series_moments.average,
                "sigma": series_moments.stddev,
            }
        )
        .withColumns({name: standardise(name) for name in lag_cols})
        .withColumn("rule_no", explode(array(*violations)))
        .where(col("rule_no").isNotNull())
        .select(*readings.columns, "rule_no", col(lag_cols[0]).alias("sigmas"))
    )


def compute_xbar_s(
    readings: DataFrame, subgroup_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute X-bar and S charts, with limits from each series' pooled standard deviation."""
    n = col("sample_count")
    mean = col("subgroup_avg")
    stddev = col("subgroup_stddev")
    subgroups = (
        readings.groupBy(
            *SERIES_KEYS,
            floor_time("event_time", subgroup_duration).alias("subgroup_start"),
        )
        .agg(
            count("*").alias("sample_count"),
            mean_of("metric_value").alias("subgroup_avg"),
            stddev_of("metric_value").alias("subgroup_stddev"),
        )
        .where(n > 1)
    )

    def series_sum(value: Column) -> Column:
        # The number of subgroups per window partition is bounded by the time range.
        return F.sum(value).over(Window.partitionBy(*SERIES_KEYS))

    sigma = col("sigma")
    c4 = 4 * (n - 1) / (4 * n - 3)
    return (
        subgroups.withColumn("center", series_sum(n * mean) / series_sum(n))
        .withColumn(
            "sigma", sqrt(series_sum((n - 1) * stddev * stddev) / series_sum(n - 1))
        )
        .withColumns(control_limits("center", sigma / sqrt(n)))
        .withColumn("s_ucl", sigma * (c4 + SIGMAS * sqrt(1 - c4 * c4)))
        .withColumn("mean_signal", flag((sigma > 0) & outside_limits(mean)))
        .withColumn("spread_signal", flag((sigma > 0) & (stddev > col("s_ucl"))))
    )


def _with_previous_value(readings: DataFrame) -> OrderedGroups:
    return OrderedGroups(readings, SERIES_KEYS, SERIES_ORDER).with_lags(
        "metric_value", ["_previous"]
    )


def _moving_range() -> Column:
    return F.abs(col("metric_value") - col("_previous"))


def with_moving_range(readings: DataFrame) -> DataFrame:
    """Add ``moving_range``, the absolute difference from the series' previous value, if any."""
    lagged = _with_previous_value(readings).rejoined()
    return lagged.select(*readings.columns, _moving_range().alias("moving_range"))


def find_individuals_signals(readings: DataFrame) -> DataFrame:
    """Return readings that are out of control on the individuals or moving-range (I-MR) chart."""
    value = col("metric_value")
    mean_range = col("mean_range")
    series = _with_previous_value(readings).with_moments(
        _values=value, _ranges=_moving_range()
    )
    chart_df = series.rejoined().select(
        *readings.columns,
        _moving_range().alias("moving_range"),
        Moments.named("_values").average.alias("center"),
        Moments.named("_ranges").mean.alias("mean_range"),
    )
    signals = {
        "value_signal": flag(F.abs(value - col("center")) > E2 * mean_range),
        "range_signal": flag(col("moving_range") > D4 * mean_range),
    }
    return chart_df.withColumns(signals).where(
        any_of(col(name) == 1 for name in signals)
    )


def compute_ewma(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute the exponentially weighted moving average and limits of each non-constant series.

    The EWMA is initialised to the series mean. Because it is linear, each block of a long series
    is smoothed independently from 0, and the carry-in from earlier blocks is then added with its
    exact decay.
    """
    decay = 1 - alpha
    series = OrderedGroups(readings, SERIES_KEYS, SERIES_ORDER)
    block_keys = [*SERIES_KEYS, BLOCK_COLUMN]
    block_rows = series.block_rows

    def smooth_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(SERIES_ORDER))
        offsets = pdf.groupby(block_keys, sort=False)["offset"]
        steps = offsets.cumcount() + 1
        # pandas normalises by the sum of the weights; undo that to get an EWMA initialised to 0.
        local_ewma = offsets.ewm(alpha=alpha).mean().droplevel(block_keys) * (
            1 - decay**steps
        )
        pdf["offset"] = local_ewma + pdf["_carried"] * decay**steps
        pdf["seq_no"] = pdf[BLOCK_COLUMN] * block_rows + steps
        return pdf[["reading_id", *SERIES_KEYS, "seq_no", "offset", "center", "sigma"]]

    statistics = {"center": mean_of("metric_value"), "sigma": stddev_of("metric_value")}
    baselines = materialise_for_join(
        readings.groupBy(*SERIES_KEYS).agg(*alias_columns(statistics))
    )

    def with_offsets(df: DataFrame) -> DataFrame:
        non_constant_df = join_summaries(df, baselines, SERIES_KEYS).where(
            col("sigma") > 0
        )
        return non_constant_df.withColumn("offset", col("metric_value") - col("center"))

    offsets = with_offsets(series.rows).withColumn(
        "event_time", unix_micros("event_time")
    )
    if series.has_long:
        carry_in = materialise_for_join(
            _compute_ewma_carry_in(with_offsets(series.long), block_rows, alpha)
        )
        offsets = join_summaries(offsets, carry_in, block_keys).fillna(
            0.0, ["_carried"]
        )
    else:
        offsets = offsets.withColumn("_carried", lit(0.0))
    offsets = offsets.select(
        *block_keys, *SERIES_ORDER, "offset", "_carried", "center", "sigma"
    )
    smoothed = series.bundled(offsets, BLOCK_COLUMN).applyInPandas(
        smooth_blocks,
        "reading_id bigint, device_id string, metric_name string, seq_no bigint, "
        "offset double, center double, sigma double",
    )
    variance_factor = alpha / (2 - alpha) * (1 - F.pow(lit(decay), 2 * col("seq_no")))
    return smoothed.select(
        "reading_id",
        *SERIES_KEYS,
        "seq_no",
        (col("center") + col("offset")).alias("ewma"),
        *alias_columns(control_limits("center", col("sigma") * sqrt(variance_factor))),
    ).withColumn("is_drift", flag(outside_limits("ewma")))


def _compute_ewma_carry_in(
    ranked_df: DataFrame, block_rows: int, alpha: float
) -> DataFrame:
    """Return the EWMA of ``offset`` immediately before each block of a long series."""
    decay = 1 - alpha
    row_index = col(RANK_COLUMN) - 1
    decay_to_block_end = F.pow(lit(decay), block_rows - 1 - row_index % block_rows)
    block_ewmas = ranked_df.groupBy(
        *SERIES_KEYS, floor_divide(row_index, block_rows).alias(BLOCK_COLUMN)
    ).agg(F.sum(alpha * decay_to_block_end * col("offset")).alias("_carried"))

    def propagate_carry(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(BLOCK_COLUMN)
        block_decay = decay**block_rows
        local_ewmas = blocks["_carried"].iloc[:-1]
        carry_in = accumulate(
            local_ewmas, lambda acc, x: acc * block_decay + x, initial=0.0
        )
        return blocks.assign(_carried=list(carry_in))

    return block_ewmas.groupBy(*SERIES_KEYS).applyInPandas(
        propagate_carry, block_ewmas.schema
    )


def with_spec_limits(df: DataFrame, specs: DataFrame) -> DataFrame:
    """Add each metric's specification limits, ``lsl`` and ``usl``; null if missing or non-finite."""
    limits = alias_columns({name: finite_or_null(name) for name in ("lsl", "usl")})
    return join_summaries(
        df, broadcast_if_small(specs.select("metric_name", *limits)), ("metric_name",)
    )


def compute_capability_indices(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute Cp/Cpk (short-term variation) and Pp/Ppk (overall variation) for each series."""
    value, mean, lsl, usl = map(col, ("metric_value", "mean_value", "lsl", "usl"))
    summaries = (
        with_spec_limits(with_moving_range(readings), specs)
        .groupBy(*SERIES_KEYS, lsl, usl)
        .agg(
            count("*").alias("readings"),
            mean_of(value).alias("mean_value"),
            stddev_of(value).alias("sigma_overall"),
            (zeroifnull(avg("moving_range")) / D2).alias("sigma_within"),
            count_if((value < lsl) | (value > usl)).alias("out_of_spec"),
        )
    )
    nearest_limit_distance = least(usl - mean, mean - lsl)
    indices = {}
    for name, sigma in (("cp", col("sigma_within")), ("pp", col("sigma_overall"))):
        indices[name] = try_divide(usl - lsl, 6 * sigma)
        indices[f"{name}k"] = try_divide(nearest_limit_distance, 3 * sigma)
    return summaries.withColumns(indices)
