"""Chosen Path candidates for a set similarity join (Christiani, Pagh and Sivertsen, 2018).

Sets are represented by their MinHash tokens. A path is a sequence of sampled tokens, and its
bucket holds the sets that contain all of them. Each step samples 1 / threshold tokens on average,
so a pair at the threshold shares one path in expectation at every depth, while less similar pairs
share fewer and fewer. Small buckets are searched by brute force, oversized ones are split further,
and independent runs are repeated until the target recall is reached. All runs are processed
together, so they share their shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    xxhash64,
)

from gaugeline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    reduce_to_star_edges,
    mix64,
    parent_row_indices,
    concat_ranges,
)
from gaugeline.llm.documents import arrow_schema, materialize_for_join, binary_to_matrix
from gaugeline.llm.groups import EDGE_SCHEMA, label_components
from gaugeline.llm.shingles import SIGNATURE_TOKENS
from gaugeline.sources.folders import RowFilter

STEPS_PER_ROUND, ROUNDS = 4, 3
# Allow signatures to underestimate a similarity by this many standard deviations.
_STDDEV_MARGIN = 4
_MAX_BROADCAST_BUCKETS = 100_000
_FRONTIER_SCHEMA = "id long, signature binary, paths array<long>, other long"


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds each pair with similarity at or above ``threshold`` with probability >= ``recall``.

    The recall bound covers the worst case: a pair exactly at the threshold, at maximum depth.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_sets: int = 128

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_sets > 1
        ):
            raise ValueError(
                "threshold and recall must be shares, and buckets must hold pairs"
            )

    def runs(self) -> int:
        """Return the minimum number of runs for the target recall.

        This is derived from the survival probability of the branching process.
        """
        shared_counts = np.arange(SIGNATURE_TOKENS + 1)
        coefficients = np.array(
            [math.comb(SIGNATURE_TOKENS, k) for k in shared_counts], np.float64
        )
        pmf = (
            coefficients
            * self.threshold**shared_counts
            * (1 - self.threshold) ** shared_counts[::-1]
        )
        extra_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(shared_counts))
        for _ in range(STEPS_PER_ROUND * ROUNDS):
            child_miss_prob = 1 - shared_counts / SIGNATURE_TOKENS * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        return next(
            num_runs
            for num_runs in count(1)
            if pmf @ miss_prob**num_runs <= 1 - self.recall
        )

    def first_paths(self, signatures: np.ndarray, num_runs: int) -> pa.Array:
        """Return the paths of each set after the first round of every run."""
        seeds = mix64(np.arange(1, num_runs + 1, dtype=np.uint64))
        set_indices = np.repeat(np.arange(len(signatures)), num_runs)
        return self._extended(np.tile(seeds, len(signatures)), set_indices, signatures)

    def candidate_edges(self, sets_df: DataFrame, checkpoint: RowFilter) -> DataFrame:
        """Return edges that connect potentially similar sets, directly or transitively.

        ``sets_df`` is a materialized table of ``id``, ``signature`` and initial ``paths``. Only
        spanning edges are returned, so their number is linear in the size of a near-duplicate group.
        """
        frontier_df, leaf_dfs, edge_dfs = sets_df, [], []
        for round_number in range(1, ROUNDS + 1):
            paths_df = frontier_df.select(
                "id", "signature", explode("paths").alias("path")
            )
            oversized_df = self._crowded_buckets(paths_df, sets_df)
            if oversized_df is None:
                leaf_dfs.append(paths_df.select("path", "id"))
                break
            leaf_dfs.append(
                paths_df.join(oversized_df, "path", "anti").select("path", "id")
            )
            frontier_df = checkpoint(
                self._split(paths_df.join(oversized_df, "path"), round_number == ROUNDS)
            )
            edge_dfs.append(frontier_df.select("id", "other").dropna())
        edge_dfs.append(self._brute_force(reduce(DataFrame.union, leaf_dfs), sets_df))
        return reduce(DataFrame.union, edge_dfs)

    def _extended(
        self, paths: np.ndarray, set_indices: np.ndarray, signatures: np.ndarray
    ) -> pa.Array:
        """Extend ``paths`` by one round; the sorted ``set_indices`` map each path to its set."""
        extra_prob, min_children = math.modf(1 / self.threshold)
        for _ in range(STEPS_PER_ROUND):
            child_counts = int(min_children) + (paths < extra_prob * 2.0**64)
            parents = parent_row_indices(child_counts)
            child_hashes = mix64(
                paths[parents]
                + concat_ranges(1, child_counts).view(np.uint64) * GOLDEN_GAMMA
            )
            set_indices = set_indices[parents]
            paths = mix64(
                child_hashes
                + signatures[set_indices, child_hashes % np.uint64(SIGNATURE_TOKENS)]
            )
        offsets = counts_to_offsets(np.bincount(set_indices, minlength=len(signatures)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), paths.view(np.int64))

    def _crowded_buckets(
        self, paths_df: DataFrame, sets_df: DataFrame
    ) -> DataFrame | None:
        """Return the buckets too large for brute force, each with its minimum id as leader."""
        sizes_df = paths_df.groupBy("path").agg(
            F.count("*").alias("sets"), F.min("id").alias("leader")
        )
        leaders_df = sets_df.select(
            col("id").alias("leader"), col("signature").alias("leading")
        )
        oversized_df = sizes_df.filter(col("sets") > self.bucket_sets).drop("sets")
        return materialize_for_join(
            oversized_df.join(leaders_df, "leader"), _MAX_BROADCAST_BUCKETS
        )

    def _split(self, paths_df: DataFrame, is_last_round: bool) -> DataFrame:
        """Extend the paths of oversized buckets, except for sets that splitting cannot separate.

        A set that is similar to its bucket's leader gets an edge to it and is not extended. By the
        triangle inequality its own matches are within twice the distance, so those get an edge
        too. In the last round every set gets one, which leaves the rest to the exact comparison.
        """
        output_schema = arrow_schema(_FRONTIER_SCHEMA)

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                signatures, leader_signatures = (
                    _decode_signatures(batch[name]) for name in ("signature", "leading")
                )
                similarity = (
                    np.ones(len(signatures))
                    if is_last_round
                    else (signatures == leader_signatures).mean(axis=1)
                )
                active_rows = np.flatnonzero(similarity < self.threshold)
                paths = self._extended(
                    batch["path"].to_numpy().view(np.uint64)[active_rows],
                    active_rows,
                    signatures,
                )
                is_distant = similarity < 2 * self.threshold - 1 - self._slack() / 2
                leader_ids = pa.array(batch["leader"].to_numpy(), mask=is_distant)
                yield pa.record_batch(
                    [batch["id"], batch["signature"], paths, leader_ids], output_schema
                )

        return paths_df.mapInArrow(split_batches, _FRONTIER_SCHEMA)

    def _brute_force(self, leaves_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Compare signatures within each small bucket, deduplicating buckets by their members."""
        min_matching_tokens = (self.threshold - self._slack()) * SIGNATURE_TOKENS

        def label_bucket(signatures: np.ndarray) -> np.ndarray:
            return label_components(
                len(signatures),
                lambda i, candidates: (signatures[candidates] == signatures[i]).sum(
                    axis=1
                )
                >= min_matching_tokens,
            )

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                members = batch["members"].flatten()
                ids, signatures = members.field("id").to_numpy(), _decode_signatures(
                    members.field("signature")
                )
                bucket_ranges = pairwise(
                    counts_to_offsets(batch["members"].value_lengths().to_numpy())
                )
                labels = [
                    start + label_bucket(signatures[start:end])
                    for start, end in bucket_ranges
                ]
                edges = reduce_to_star_edges(ids, ids[np.concatenate(labels)])
                yield pa.record_batch(list(edges), ["id", "other"])

        counted_df = leaves_df.withColumn(
            "sets", F.count("*").over(Window.partitionBy("path"))
        )
        sorted_ids = sort_array(collect_list("id")).alias("ids")
        buckets_df = counted_df.filter(col("sets") > 1).groupBy("path").agg(sorted_ids)
        members_df = buckets_df.select(
            xxhash64("ids").alias("bucket"), explode("ids").alias("id")
        )
        signatures_df = (
            members_df.repartition("id")
            .distinct()
            .join(sets_df.select("id", "signature"), "id")
        )
        member_list = collect_list(struct("id", "signature")).alias("members")
        return (
            signatures_df.groupBy("bucket")
            .agg(member_list)
            .mapInArrow(compare_batches, EDGE_SCHEMA)
        )

    def _slack(self) -> float:
        return _STDDEV_MARGIN * math.sqrt(
            self.threshold * (1 - self.threshold) / SIGNATURE_TOKENS
        )


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return binary_to_matrix(signatures, np.uint16, SIGNATURE_TOKENS)
