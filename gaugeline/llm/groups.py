"""Connected components, and pairwise comparison within groups of any size using bounded tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from gaugeline.llm.arrays import reduce_to_star_edges, run_offsets
from gaugeline.llm.documents import BatchColumns, arrow_schema, materialize_for_join
from gaugeline.operators.components import connected_components
from gaugeline.operators.relational import materialise_for_join
from gaugeline.session import SHUFFLE_PARTITIONS_SETTING
from gaugeline.sources.folders import RowFilter

EDGE_SCHEMA = "id long, other long"
EDGES_PER_TASK = 2_000_000
_MAX_BROADCAST_GROUPS = 500_000
_MIN_CHUNK_MEMBERS = 128
_LARGE_GROUP_CHUNK_THRESHOLD = 6
_RESULT_BATCH_ROWS = 4096


def linked_groups(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` in the materialized ``edges_df`` to its component's minimum id, ``group``.

    Bounded blocks of edges are first reduced locally to spanning stars. If there are several
    blocks, a distributed connected components pass then merges their results.
    """
    num_blocks = max(math.ceil(edges_df.count() / edges_per_task), 1)

    def reduce_block(block: pa.Table) -> pa.Table:
        ids, group_ids = reduce_to_star_edges(
            block["id"].to_numpy(), block["other"].to_numpy()
        )
        roots = np.unique(group_ids)
        return pa.table(
            {"id": np.append(ids, roots), "group": np.append(group_ids, roots)}
        )

    partitioned_df = edges_df.select(
        "id", "other", pmod(xxhash64("id"), lit(num_blocks)).alias("block")
    )
    members_df = partitioned_df.groupBy("block").applyInArrow(
        reduce_block, "id long, group long"
    )
    if num_blocks == 1:
        return members_df
    members_df = connected_components(members_df).toDF("id", "group")
    return members_df.union(members_df.select("group", "group").distinct())


def label_components(
    num_nodes: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the lowest index in its connected component.

    ``is_linked(node, candidates)`` is called only with unvisited candidates, so a set of duplicates
    costs one comparison per member.
    """
    labels = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            if is_neighbor.any():
                labels[unvisited[is_neighbor]] = root
                frontier.extend(unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
    return labels


def compute_chunk_size(members_df: DataFrame, most: int) -> int:
    """Return the rows per shuffle partition, clamped between ``_MIN_CHUNK_MEMBERS`` and ``most``.

    This lets a skewed group be split even in a small table. ``members_df`` should be materialized.
    """
    num_partitions = int(members_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return min(
        max(math.ceil(members_df.count() / num_partitions), _MIN_CHUNK_MEMBERS), most
    )


def assign_chunks(members_df: DataFrame, weight: Column) -> tuple[DataFrame, bool]:
    """Split each ``group`` into chunks, adding the chunk count ``parts`` and chunk index ``part``.

    ``weight`` is the fraction of a chunk that one member fills. Also returns whether any group
    satisfies ``is_large_group``.
    """
    chunk_counts_df = members_df.groupBy("group").agg(
        _required_chunks(weight).alias("parts")
    )
    split_groups_df = materialize_for_join(
        chunk_counts_df.filter(col("parts") > 1), _MAX_BROADCAST_GROUPS
    )
    if split_groups_df is None:
        return members_df.withColumns({"parts": lit(1), "part": lit(0)}), False
    counted_df = members_df.join(split_groups_df, "group", "left").fillna(1, ["parts"])
    chunked_df = counted_df.withColumn("part", pmod(xxhash64("id"), "parts"))
    return chunked_df, split_groups_df.filter(is_large_group()).count() > 0


def is_large_group() -> Column:
    """Return a predicate for groups where finding a core is cheaper than pairing all chunks."""
    return col("parts") > _LARGE_GROUP_CHUNK_THRESHOLD


def rechunk_by_core(members_df: DataFrame, weight: Column) -> DataFrame:
    """Reassign chunks so that chunks of ``core`` members are never paired with each other.

    Non-core (rim) chunks are numbered first and are paired with all chunks; core chunks are paired
    only with those. A group of duplicates with few non-core members then takes linear work.
    """
    is_core, id_hash = col("core"), xxhash64("id")
    non_core_chunks = col("rim_parts")
    core_chunks = col("core_parts")
    chunk_counts_df = members_df.groupBy("group").agg(
        _required_chunks(when(~is_core, weight).otherwise(0)).alias("rim_parts"),
        _required_chunks(when(is_core, weight).otherwise(0)).alias("core_parts"),
    )
    chunk_id = when(is_core, non_core_chunks + pmod(id_hash, core_chunks)).otherwise(
        pmod(id_hash, non_core_chunks)
    )
    num_partners = when(is_core, non_core_chunks).otherwise(
        non_core_chunks + core_chunks
    )
    rechunked_df = members_df.join(
        materialise_for_join(chunk_counts_df), "group"
    ).withColumns({"part": chunk_id, "parts": num_partners})
    return rechunked_df.drop("core", "rim_parts", "core_parts")


def compare_in_tiles(
    members_df: DataFrame, compare_fn: Callable[[pa.Table], BatchColumns], schema: str
) -> DataFrame:
    """Compare each member's chunk (``part``) with the first ``parts`` chunks of its ``group``.

    Each call to ``compare_fn`` receives one chunk or two different ones, so its input is bounded
    regardless of group size; ``tile`` packs their indices into its high and low 32 bits. With
    chunks from ``assign_chunks``, every pair of members in a group shares a tile.
    """
    output_schema = arrow_schema(schema)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most tiles are tiny, so a grouped UDF call per tile would cost more than the comparison.
        keyed_slices = (
            keyed_slice
            for batch in batches
            for keyed_slice in _split_by_key(batch, "cell")
        )
        results, buffered_rows = [], 0
        for _, tile_slices in groupby(keyed_slices, itemgetter(0)):
            tile = pa.Table.from_batches(
                [batch_slice for _, batch_slice in tile_slices]
            )
            results.append(pa.record_batch(list(compare_fn(tile)), output_schema))
            buffered_rows += len(results[-1]) + 1
            if buffered_rows >= _RESULT_BATCH_ROWS:
                yield pa.concat_batches(results)
                results, buffered_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    partner_chunks = when(
        col("parts") > 0, sequence(lit(0), col("parts").cast("long") - 1)
    )
    paired_df = members_df.withColumn("partner", explode(partner_chunks))
    tile_id = shiftleft(least("part", "partner"), 32) + greatest("part", "partner")
    tiles_df = (
        paired_df.withColumn("tile", tile_id)
        .drop("parts", "partner")
        .repartition("group", "tile")
    )
    # A single sort key lets Spark sort without comparing full rows.
    sorted_df = tiles_df.withColumn(
        "cell", xxhash64("group", "tile")
    ).sortWithinPartitions("cell")
    return sorted_df.mapInArrow(compare_tiles, schema)


def connect_in_tiles(
    members_df: DataFrame,
    weight: Column,
    connect_fn: Callable[[pa.Table], BatchColumns],
    checkpoint: RowFilter,
    enrich_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return edges with the same connectivity as applying ``connect_fn`` to each whole ``group``.

    In a large group, every chunk is first compared with chunk 0, and the largest resulting
    component becomes the core. ``enrich_fn`` adds large columns just before members are compared.
    """
    members_df, has_large_groups = assign_chunks(members_df, weight)
    if not has_large_groups:
        return compare_in_tiles(enrich_fn(members_df), connect_fn, EDGE_SCHEMA)
    large_groups_df = checkpoint(members_df.filter(is_large_group()))
    first_pass_df = large_groups_df.withColumn(
        "parts", when(col("part") == 0, col("parts")).otherwise(1)
    )
    first_edges_df = checkpoint(
        compare_in_tiles(enrich_fn(first_pass_df), connect_fn, EDGE_SCHEMA)
    )
    labeled_df = checkpoint(
        large_groups_df.join(
            linked_groups(first_edges_df).toDF("id", "component"), "id", "left"
        )
    )
    component_sizes_df = (
        labeled_df.dropna(subset="component").groupBy("group", "component").count()
    )
    cores_df = materialise_for_join(
        component_sizes_df.groupBy("group").agg(
            max_by("component", "count").alias("largest")
        )
    )
    is_core = coalesce(col("component") == col("largest"), lit(False))
    flagged_df = labeled_df.join(cores_df, "group", "left").select(
        *large_groups_df.columns, is_core.alias("core")
    )
    remaining_df = members_df.filter(~is_large_group()).unionByName(
        rechunk_by_core(flagged_df, weight)
    )
    return first_edges_df.union(
        compare_in_tiles(enrich_fn(remaining_df), connect_fn, EDGE_SCHEMA)
    )


def _split_by_key(
    batch: pa.RecordBatch, key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    keys = batch[key_col].to_numpy()
    return (
        (keys[start], batch[start:end])
        for start, end in pairwise(run_offsets(keys).tolist())
    )


def _required_chunks(weight: Column) -> Column:
    return ceil(F.sum(least(weight, lit(1.0))))
