"""Apply Arrow batch functions to the ``text`` column of a DataFrame with any schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    inline,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.llm.memory import release_memory
from gaugeline.llm.words import SLICE_BYTES, slice_by_bytes
from gaugeline.operators.relational import materialise_for_join

BatchColumns = Sequence[pa.Array | np.ndarray | list]


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each matrix row, or each slice between ``offsets``, as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = np.arange(len(values) + 1) if offsets is None else offsets
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Decode the concatenated values of a binary column as a matrix with ``width`` columns."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def add_text_columns(
    docs_df: DataFrame, batch_fn: Callable[[pa.Array], BatchColumns], schema: str
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from a batch of texts, one row per text.

    Null texts are passed as empty strings. The new columns replace existing columns with the same
    names, and all other columns stay in the JVM.
    """
    output_schema = arrow_schema(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("") if texts.null_count else texts
        batches = [
            pa.record_batch(list(batch_fn(texts[row_slice])), output_schema)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_struct = arrow_udf(compute_columns, StructType.fromDDL(schema))(col("text"))
    passthrough_cols = [
        name.replace("`", "``")
        for name in docs_df.columns
        if name.lower() not in output_schema.names
    ]
    # Filters are not pushed below a generator, so filtering the result does not run the UDF twice.
    return docs_df.select(
        *(f"`{name}`" for name in passthrough_cols), inline(array(result_struct))
    )


def flat_map_batches(
    docs_df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of documents; it may return any number of rows."""
    output_schema = arrow_schema(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(list(batch_fn(batch[row_slice])), output_schema)
        release_memory()

    return docs_df.mapInArrow(expand_batches, schema)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the maximum ``content_col`` for each id, plus all rows with a null id.

    If the ids are already unique, this costs one scan of the id column and returns ``df`` as is.
    """
    counts_df = (
        df.where(col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(count("*").alias("copies"))
    )
    duplicate_ids_df = counts_df.where(col("copies") > 1).select(id_col)
    if not duplicate_ids_df.count():
        return df
    duplicate_ids_df = materialise_for_join(duplicate_ids_df)
    max_row = max_by(struct("*"), struct(content_col)).alias("row")
    deduplicated_df = (
        df.join(duplicate_ids_df, id_col, "semi")
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return df.join(duplicate_ids_df, id_col, "anti").union(deduplicated_df)


def materialize_for_join(df: DataFrame, max_broadcast_rows: int) -> DataFrame | None:
    """Eagerly compute a narrow DataFrame for use in a join, or return None if it is empty.

    Up to ``max_broadcast_rows`` rows are broadcast. A larger result is stored and its size measured.
    """
    head = df.limit(max_broadcast_rows + 1).toArrow()
    if len(head) > max_broadcast_rows:
        return materialise_for_join(df)
    return broadcast(df.sparkSession.createDataFrame(head)) if len(head) else None
