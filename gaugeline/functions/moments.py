"""Mergeable means and standard deviations that are exact for constant data.

A stuck sensor must have a standard deviation of exactly 0: a rounding error of 1e-16 would produce
an arbitrary z-score. Every statistic here therefore also tracks the minimum and maximum.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    covar_samp,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import ColumnOrName


def mean_of(value: ColumnOrName) -> Column:
    """Compute the group mean, which is exact when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def stddev_of(value: ColumnOrName) -> Column:
    """Compute the sample standard deviation, or 0 for fewer than two distinct values."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).otherwise(0.0)


def correlation_of(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation, or null if either column is constant."""
    return try_divide(covar_samp(left, right), stddev_of(left) * stddev_of(right))


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


class Moments(NamedTuple):
    """Mergeable summary statistics: count, mean, sum of squares, minimum and maximum.

    ``squares`` is the sum of squared deviations from the mean. For empty input, ``size`` is 0 or
    null and the other fields are null.
    """

    size: Column
    mean: Column
    squares: Column
    least: Column
    greatest: Column

    @classmethod
    def of(cls, value: ColumnOrName, window: WindowSpec | None = None) -> Moments:
        """Compute the moments of the non-null values in a group, or over ``window``."""
        size = _apply_window(count(value), window)
        return cls(
            size,
            _apply_window(avg(value), window),
            _apply_window(var_pop(value), window) * size,
            _apply_window(F.min(value), window),
            _apply_window(F.max(value), window),
        )

    @classmethod
    def named(cls, prefix: str) -> Moments:
        """Build moments from the columns produced by ``columns(prefix)``."""
        return cls(*(col(f"{prefix}_{field}") for field in cls._fields))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the fields as columns named ``<prefix>_<field>``."""
        return {f"{prefix}_{field}": value for field, value in self._asdict().items()}

    def pooled(self, window: WindowSpec | None = None) -> Moments:
        """Merge the partial moments across the rows of a group, or over ``window``.

        For sizes n, means m and pooled mean M, the between-group sum of squares is
        sum(n * (m - M) ** 2) = Sxy(n * m, m) - M * Sxy(n, m). Spark centres these co-moments
        incrementally, so a large common offset is never squared, which limits cancellation error.
        """
        size = _apply_window(F.sum(self.size), window)
        partial_sum = self.size * self.mean
        mean = try_divide(_apply_window(F.sum(partial_sum), window), size)
        sum_covariance, size_covariance = (
            _apply_window(covar_pop(weights, self.mean), window)
            for weights in (partial_sum, self.size)
        )
        between_group_ss = _apply_window(count(self.mean), window) * (
            sum_covariance - mean * size_covariance
        )
        return Moments(
            size,
            mean,
            _apply_window(F.sum(self.squares), window) + F.abs(between_group_ss),
            _apply_window(F.min(self.least), window),
            _apply_window(F.max(self.greatest), window),
        )

    def merged(self, other: Moments) -> Moments:
        """Merge two sets of moments in the same row (Chan, Golub and LeVeque, 1983)."""
        self_size = zeroifnull(self.size)
        other_size = zeroifnull(other.size)
        size = self_size + other_size
        delta = zeroifnull(other.mean - self.mean)
        mean_shift = delta * try_divide(other_size, size)
        return Moments(
            size,
            coalesce(self.mean, other.mean) + mean_shift,
            zeroifnull(self.squares)
            + zeroifnull(other.squares)
            + self_size * delta * mean_shift,
            F.least(self.least, other.least),
            F.greatest(self.greatest, other.greatest),
        )

    def without_inner(self, value: Column) -> Moments:
        """Remove one value, which must not be the unique minimum or the unique maximum."""
        delta = value - self.mean
        mean_shift = try_divide(delta, self.size - 1)
        return self._replace(
            size=self.size - 1,
            mean=self.mean - mean_shift,
            squares=self.squares - self.size * delta * mean_shift,
        )

    @property
    def average(self) -> Column:
        """The mean, which is exact when all values are equal."""
        return when(self.least == self.greatest, self.least).otherwise(self.mean)

    @property
    def stddev(self) -> Column:
        """The sample standard deviation, or 0 for fewer than two distinct values."""
        variance = try_divide(self.squares, self.size - 1)
        return when(self.least < self.greatest, sqrt(variance)).otherwise(0.0)
