"""Control limits, z-scores and the anomaly flags derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, try_divide, when

from gaugeline.functions.columns import ColumnOrName, any_of, column, flag
from gaugeline.settings import SIGMAS, Z_THRESHOLD

# Maps each detector's flag column to its anomaly type in the alerts table.
ANOMALY_TYPES = {
    "is_spc_anomaly": "SPC_3SIGMA",
    "is_z_score_outlier": "Z_SCORE_OUTLIER",
    "is_iforest_anomaly": "ISOLATION_FOREST",
}
ANOMALY_FLAG_COLUMNS = tuple(ANOMALY_TYPES)


def control_limits(
    mean: ColumnOrName = "moving_avg",
    stddev: ColumnOrName = "moving_stddev",
    sigmas: float = SIGMAS,
) -> dict[str, Column]:
    """Return the ``ucl`` and ``lcl`` columns: the mean +/- ``sigmas`` standard deviations."""
    margin = sigmas * column(stddev)
    return {"ucl": column(mean) + margin, "lcl": column(mean) - margin}


def outside_limits(value: ColumnOrName) -> Column:
    """Return true where the value is strictly below ``lcl`` or above ``ucl``."""
    return ~column(value).between(col("lcl"), col("ucl"))


def signed_z_score(
    value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName
) -> Column:
    """Return the signed z-score, or 0 if the standard deviation is 0."""
    z = try_divide(column(value) - column(mean), stddev)
    return coalesce(z, when(column(stddev) == 0, 0.0))


def z_score(
    value: ColumnOrName,
    mean: ColumnOrName = "moving_avg",
    stddev: ColumnOrName = "moving_stddev",
) -> Column:
    """Return the absolute z-score."""
    return F.abs(signed_z_score(value, mean, stddev))


def z_score_flag_columns(
    z: Column, sigmas: float = SIGMAS, z_threshold: float = Z_THRESHOLD
) -> dict[str, Column]:
    """Return the ``z_score``, ``is_spc_anomaly`` and ``is_z_score_outlier`` columns."""
    return {
        "z_score": z,
        "is_spc_anomaly": flag(z > sigmas),
        "is_z_score_outlier": flag(z > z_threshold),
    }


def any_detector_fired() -> Column:
    """Return true where any anomaly flag is 1. Never returns null, so it is safe to negate."""
    return any_of(col(name).eqNullSafe(1) for name in ANOMALY_FLAG_COLUMNS)


def rounded_z_score() -> Column:
    """Scale and round ``z_score`` as a feature, dropping digits that vary with summation order."""
    return rint(col("z_score") * 1e5)
