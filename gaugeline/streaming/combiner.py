"""Map-side pre-aggregation for stateful operators that have no partial aggregation in Spark.

``dropDuplicates`` and ``applyInPandasWithState`` shuffle every row of a stream by key. Combining
rows before the shuffle reduces a hot key to a few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


def combine_map_side(
    rows: DataFrame, keys: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Aggregate ``rows`` by ``keys`` within each Arrow batch, without a shuffle.

    ``aggregates`` maps each output name to an input column and one of the Arrow functions ``min``,
    ``max``, ``one`` or ``list``. Watermark metadata on columns is preserved.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        result_columns = [*keys, *map("_".join, aggregates.values())]
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(keys), use_threads=False
            )
            aggregated = groups.aggregate(list(aggregates.values())).select(
                result_columns
            )
            yield from aggregated.rename_columns([*keys, *aggregates]).to_batches()

    input_df = rows.select(
        *dict.fromkeys([*keys, *(column for column, _ in aggregates.values())])
    )
    fields = [input_df.schema[key] for key in keys]
    for name, (column, function) in aggregates.items():
        input_field = input_df.schema[column]
        data_type = (
            ArrayType(input_field.dataType)
            if function == "list"
            else input_field.dataType
        )
        fields.append(StructField(name, data_type, metadata=input_field.metadata))
    return input_df.mapInArrow(aggregate_batches, StructType(fields))


def flatten_list_columns(rows: Sequence[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Concatenate the ``list`` aggregates of several rows into one array per column."""
    return [np.concatenate(arrays) for arrays in zip(*rows, strict=True)]
