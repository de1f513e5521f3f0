"""General-purpose column helpers shared across the package."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    get,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def build_schema_string(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    value = column(value)
    # Spark orders NaN above infinity, so the comparison excludes it as well.
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return when(is_finite(value), column(value))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("bigint")


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def quantile_rank(quantile: float, count: ColumnOrName) -> Column:
    """Return the rank ceil(quantile * count), using decimals to avoid floating-point error."""
    return ceil(lit(Decimal(f"{quantile:.12f}")) * column(count)).cast("bigint")


def in_hash_sample(hash_value: Column, fraction: Column | float) -> Column:
    """Return true where the hash falls in the lowest ``fraction`` of the 64-bit range."""
    return hash_value / float(2**64) + 0.5 < fraction


def array_median(values: Column) -> Column:
    """Return the median of a small array (the upper one for even sizes), or null if it is empty."""
    return get(sort_array(values), shiftright(size(values), 1))
