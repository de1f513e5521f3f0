"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.plans.statements import prepend_shared_ctes
from gaugeline.sources.tables import SCHEMAS

Table = DataFrame | pa.Table | pd.DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a statement that may reference the shared CTEs and return a pandas DataFrame."""
    return to_pandas(run_sql(prepend_shared_ctes(statement), data_dir))


def to_arrow(table: Table) -> pa.Table:
    if isinstance(table, DataFrame):
        return table.toArrow()
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table


def to_pandas(table: Table) -> pd.DataFrame:
    """Convert a table to pandas with timestamps in UTC, regardless of the session time zone."""
    df = to_arrow(table).to_pandas()
    timestamp_columns = df.select_dtypes("datetimetz")
    return df.assign(
        **{name: df[name].dt.tz_convert("UTC") for name in timestamp_columns}
    )


def _normalised_types(table: pa.Table) -> list[str]:
    """Return the column types, dropping time zones and mapping DuckDB's 128-bit sums to int64."""
    type_names = (
        str(data_type).replace("decimal128(38, 0)", "int64")
        for data_type in table.schema.types
    )
    return [name.partition(", tz")[0] for name in type_names]


def assert_same_rows(actual: Table, expected: Table) -> None:
    """Assert that the columns and rows match, ignoring row order. Null and NaN are distinct."""
    check_types = not isinstance(expected, pd.DataFrame)
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert actual.column_names == expected.column_names
    if check_types:
        assert _normalised_types(actual) == _normalised_types(
            expected
        ), f"{_normalised_types(actual)} instead of {_normalised_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    if not actual.num_rows:
        return
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *float_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-7,
            atol=1e-8,
            err_msg=name,
        )
