"""Helpers for limiting the memory that Python workers use outside the executor heap."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

# Each batch of texts is copied several times, all off-heap, before it reaches a Python worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless the user has already set it."""
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def release_memory() -> None:
    """Return unused Arrow memory to the OS.

    Workers are reused, so each allocator would otherwise hold on to its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
