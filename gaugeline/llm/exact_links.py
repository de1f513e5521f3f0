"""Compute exact link counts and connectivity within groups of near-duplicate candidates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from gaugeline.llm.documents import BatchColumns
from gaugeline.llm.groups import (
    rechunk_by_core,
    compare_in_tiles,
    label_components,
    is_large_group,
    assign_chunks,
)
from gaugeline.llm.shingles import Postings
from gaugeline.operators.relational import broadcast_if_small, materialise_for_join
from gaugeline.sources.folders import RowFilter

SETS_PER_CHUNK = 1024
_SHINGLES_PER_CHUNK = 2_000_000


@dataclass(frozen=True)
class ExactJaccardMatcher:
    """Matches texts by the exact Jaccard similarity of their shingles of ``words`` words.

    Texts are compared in pairs of chunks, each holding at most about ``part_sets`` texts.
    """

    threshold: float
    words: int
    part_sets: int = SETS_PER_CHUNK

    def among(
        self, members_df: DataFrame, docs_df: DataFrame, checkpoint: RowFilter
    ) -> DataFrame:
        """Return rows of ``id``, a connected ``other`` id, and partial ``links`` counts to sum.

        ``members_df`` has ``id``, ``group``, and the counts ``copies`` and ``shingles``. Only the
        texts of these members are taken from ``docs_df``.
        """
        texts_df = docs_df.withColumnRenamed("doc_id", "id")
        members_df, has_large_groups = assign_chunks(members_df, self._load())
        members_df = checkpoint(members_df)
        if not has_large_groups:
            return self._compare(members_df, texts_df)
        large_groups_df = members_df.filter(is_large_group())
        core_flags_df = self._cores(
            texts_df.join(broadcast_if_small(large_groups_df), "id"), checkpoint
        )
        large_groups_df = checkpoint(large_groups_df.join(core_flags_df, "id"))
        core_df = large_groups_df.filter("core")
        core_totals_df = core_df.groupBy("group").agg(
            F.min("id").alias("other"), F.sum("copies").alias("core_copies")
        )
        link_count = (col("core_copies") - col("copies")).alias("links")
        core_links_df = core_df.join(
            materialise_for_join(core_totals_df), "group"
        ).select("id", "other", link_count)
        remaining_df = members_df.filter(~is_large_group()).unionByName(
            rechunk_by_core(large_groups_df, self._load())
        )
        return self._compare(remaining_df, texts_df).union(core_links_df)

    def _load(self) -> Column:
        return greatest(lit(1 / self.part_sets), col("shingles") / _SHINGLES_PER_CHUNK)

    def _postings(self, table: pa.Table) -> Postings:
        return Postings(table["text"].combine_chunks(), self.words)

    def _compare(self, members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        def count_links(tile: pa.Table) -> BatchColumns:
            ids, copies, chunk_ids = (
                tile[name].to_numpy() for name in ("id", "copies", "part")
            )
            adjacency = self._postings(tile).similarities() >= self.threshold
            labels = label_components(
                len(ids), lambda i, candidates: adjacency[i, candidates]
            )
            # Count pairs within a chunk only in its diagonal tile, to avoid double counting.
            left_chunk, right_chunk = divmod(tile["tile"][0].as_py(), 2**32)
            exclusion_keys = ids if left_chunk == right_chunk else chunk_ids
            return [
                ids,
                ids[labels],
                (adjacency & (exclusion_keys[:, None] != exclusion_keys)) @ copies,
            ]

        member_texts_df = texts_df.join(broadcast_if_small(members_df), "id")
        return compare_in_tiles(
            member_texts_df, count_links, "id long, other long, links long"
        )

    def _cores(self, members_df: DataFrame, checkpoint: RowFilter) -> DataFrame:
        """Flag whether each ``id`` is in its group's ``core``, which needs no pairwise comparison.

        The core lies within half the maximum Jaccard distance of a centroid, so by the triangle
        inequality all its texts are linked. Any centroid gives correct results; the shingles found
        in most texts of the first chunk make an effective one.
        """
        core_threshold = (1 + self.threshold) / 2 + 1e-12

        def compute_centroid(first_chunk: pa.Table) -> pa.Table:
            centroid = self._postings(first_chunk).majority().tobytes()
            return first_chunk.select(["group", "parts"])[:1].append_column(
                "centre", [[centroid]]
            )

        def flag_core_members(chunk: pa.Table, centroid: pa.Table) -> pa.Table:
            if not len(chunk) or not len(centroid):
                return pa.table({"id": chunk["id"], "core": np.zeros(len(chunk), bool)})
            centroid_shingles = np.frombuffer(centroid["centre"][0].as_py(), np.uint64)
            is_core = (
                self._postings(chunk).similarities_to(centroid_shingles)
                >= core_threshold
            )
            return pa.table({"id": chunk["id"], "core": is_core})

        members_df = checkpoint(
            members_df.select("group", "part", "parts", "id", "text")
        )
        first_chunks = members_df.filter(col("part") == 0).groupBy("group")
        centroids_df = checkpoint(
            first_chunks.applyInArrow(
                compute_centroid, "group long, parts long, centre binary"
            )
        )
        replicated_df = centroids_df.withColumn(
            "part", explode(sequence(lit(0), col("parts") - 1))
        )
        cogrouped = members_df.groupBy("group", "part").cogroup(
            replicated_df.groupBy("group", "part")
        )
        return cogrouped.applyInArrow(flag_core_members, "id long, core boolean")
