"""Uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix.

Rows are grouped into source blocks, and shards are split into target blocks of known sizes. The
matrix gives the number of rows each source sends to each target, and is sampled from its
distribution under a uniform permutation (Sanders, 1998; Gustedt, 2008). Permuting each source,
routing rows by the matrix and permuting each target yields a uniform permutation without a global
sort.

Blocks are defined by hashes rather than input partitioning, so task retries are deterministic and
the result does not depend on the cluster. The exception is blocks oversized by a hot key: their
rows are salted by position and materialised before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from gaugeline.llm.arrays import counts_to_offsets
from gaugeline.session import materialise

BLOCK_ROWS = 100_000
_MIN_BLOCKS = 512
_DESTINATION_SCHEMA = "shard int, first_slot long"


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard row counts differ by at most one. All rows are preserved, including nulls, duplicates and
    any number of rows with the same ``key_cols`` values. Existing ``shard`` and ``slot`` columns
    are overwritten, and an empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows = df.count()
    blocks = max(math.ceil(num_rows / block_rows), _MIN_BLOCKS)
    hashed_df = df.drop("shard", "slot").select(
        struct("*").alias("row"), xxhash64(lit(seed), *key_cols).alias("draw")
    )
    hashed_df, source_sizes = assign_source_blocks(
        hashed_df, blocks, most_rows=2 * block_rows
    )

    blocks_per_shard = math.ceil(blocks / num_shards)
    target_sizes = np.array(
        [
            even_sizes(size, blocks_per_shard)
            for size in even_sizes(num_rows, num_shards)
        ]
    )
    first_slots = (np.cumsum(target_sizes, axis=1) - target_sizes).ravel()

    def route_rows(source: pa.Array, rank: pa.Array) -> pa.Array:
        source, rank = source.to_numpy(), rank.to_numpy()
        target = np.empty(len(source), np.int32)
        for block, counts in sample_contingency_rows(
            source_sizes, target_sizes.ravel(), np.unique(source), seed
        ):
            in_block = source == block
            target[in_block] = np.searchsorted(np.cumsum(counts), rank[in_block])
        columns = [target // blocks_per_shard, first_slots[target]]
        return pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    source_rank = row_number().over(Window.partitionBy("source").orderBy("draw"))
    routed_df = hashed_df.withColumn("rank", source_rank).select(
        "row",
        xxhash64("draw", "source", "rank").alias("draw"),
        inline(array(arrow_udf(route_rows, _DESTINATION_SCHEMA)("source", "rank"))),
    )
    target_rank = row_number().over(
        Window.partitionBy("shard", "first_slot").orderBy("draw")
    )
    return routed_df.withColumn("slot", col("first_slot") + target_rank - 1).select(
        "row.*", "shard", "slot"
    )


def assign_source_blocks(
    hashed_df: DataFrame, blocks: int, most_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Assign each row a ``source`` block by hashing its ``draw``, and count the rows per block.

    Rows with the same ``draw`` share a block. If a block exceeds ``most_rows``, its rows are salted
    by position. Positions can change when a task is retried, so the salted rows are materialised.
    """
    source = pmod(xxhash64("draw"), lit(blocks))

    def count_block_rows(df: DataFrame) -> np.ndarray:
        counts = df.groupBy(source.alias("source")).count().toArrow()
        sizes = np.zeros(blocks, np.int64)
        sizes[counts["source"].to_numpy()] = counts["count"].to_numpy()
        return sizes

    sizes = count_block_rows(hashed_df)
    if skewed_blocks := np.flatnonzero(sizes > most_rows).tolist():
        salted_hash = xxhash64("draw", monotonically_increasing_id())
        salted_df = hashed_df.filter(source.isin(skewed_blocks)).withColumn(
            "draw", salted_hash
        )
        hashed_df = hashed_df.filter(~source.isin(skewed_blocks)).union(
            materialise(salted_df, "redrawn")
        )
        sizes = count_block_rows(hashed_df)
    return hashed_df.withColumn("source", source), sizes


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write shuffled rows as Parquet partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def even_sizes(total: int, num_parts: int) -> np.ndarray:
    """Split ``total`` into ``num_parts`` integers that differ by at most one."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def sample_contingency_rows(
    source_sizes: np.ndarray,
    target_sizes: np.ndarray,
    row_indices: np.ndarray,
    seed: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the requested rows of a random contingency table with the given margins.

    ``row_indices`` must be sorted in ascending order. The sources are bisected recursively, and
    each split divides the target capacities using its own seed. Any task can therefore sample its
    rows independently, without building the full matrix.
    """
    offsets = counts_to_offsets(source_sizes)
    stack = [(0, len(source_sizes), target_sizes)]
    while stack:
        low, high, capacities = stack.pop()
        if np.searchsorted(row_indices, low) == np.searchsorted(row_indices, high):
            continue
        if high - low == 1:
            yield low, capacities
            continue
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = sample_hypergeometric(
            capacities, offsets[middle] - offsets[low], rng
        )
        stack += [(middle, high, capacities - left_counts), (low, middle, left_counts)]


def sample_hypergeometric(
    category_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's one-billion-item limit.

    Items are independently added to or removed from the sample until it reaches ``sample_size``.
    All items are treated symmetrically, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(category_sizes)
    while deficit := sample_size - sampled.sum():
        pool = category_sizes - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled
