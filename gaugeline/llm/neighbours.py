"""Nearest-neighbour search by inner product, using one vantage-point tree per shard of vectors.

Input tables have a long ``vec_id`` and an array ``embedding``. Rows with a null id are skipped, as
are vectors that are null, all zeros, or contain a null or non-finite component. Rows with the same
id are deduplicated, keeping the maximum vector. Vectors of different dimensions are never compared,
ties are broken by the smaller id, other columns are ignored, and empty inputs give empty results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from gaugeline.functions.columns import is_finite
from gaugeline.llm.documents import arrow_schema, deduplicate_by_id
from gaugeline.llm.vantage_tree import VantageTree
from gaugeline.session import materialise

SHARD_ROWS = 8_192
LEAF_ROWS = 128
QUERIES_PER_BLOCK = 4_096
TARGET_RECALL = 0.98
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Build a materialised table of trees that together index every valid vector.

    Vectors are sharded by id hash, so duplicate vectors do not cause skew.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(*_ids_and_vectors(shard), leaf_rows)
        return shard.select(["width", "shard"])[:1].append_column(
            "tree", [[tree.to_bytes()]]
        )

    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    sharded = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", _hash_partition_id(num_shards))
        .groupBy("width", "shard")
    )
    return materialise(
        sharded.applyInArrow(build_tree, "width int, shard int, tree binary"), "trees"
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float | None = None,
    target_recall: float = TARGET_RECALL,
    block_rows: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query, excluding the query itself.

    The result has columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    With ``factor`` 1 the search is exact. A larger factor prunes more, and each neighbour returned
    is at most ``factor`` times as far away, in its tree's metric, as the true neighbour of that rank.
    The loss of recall depends on the data, so by default the factor is tuned automatically: each
    query block first measures its recall in each tree against an exact search on a small sample.
    """
    if k < 1 or (factor is not None and factor < 1):
        raise ValueError("k and the pruning factor must be at least 1")
    schema = arrow_schema(_NEIGHBOUR_SCHEMA)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        tree = VantageTree.from_bytes(shard["tree"][0].as_py())
        search_args = (*_ids_and_vectors(block), k)
        neighbours = tree.search(
            *search_args, factor or tree.tuned_factor(*search_args, target_recall)
        )
        return pa.table(list(neighbours), schema=schema)

    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    (max_shard_id,) = index.agg(zeroifnull(F.max("shard"))).first()
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(max_shard_id)))
    )
    trees = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    group_keys = ("width", "shard", "block")
    candidates = (
        query_blocks.groupBy(*group_keys)
        .cogroup(trees.groupBy(*group_keys))
        .applyInArrow(search_shard, _NEIGHBOUR_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    rows = vectors.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    return rows.filter(is_valid).withColumn("width", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)
