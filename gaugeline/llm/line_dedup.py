"""Exact and near-duplicate line removal across a corpus.

Lines are compared by their lowercased words. Exact duplicates are first reduced to their first
occurrence. Each distinct line gets a SimHash fingerprint, which is split into blocks: by the
pigeonhole principle, fingerprints whose Hamming distance is less than the number of blocks share a
block, and using several bit permutations gives more distant pairs several chances to collide. Lines
that share a block and have close fingerprints form candidate groups, which are verified by edit
similarity. The first occurrence in each connected component, by document id and line number, is kept.

Lines without words are always kept, null texts stay null, and rows with a null id pass through
unchanged. Rows with the same id are deduplicated, keeping the maximum text. Output columns overwrite
existing columns of the same name, and an empty input gives an empty result.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeline.functions.columns import let
from gaugeline.llm.arrays import reduce_to_star_edges, parent_row_indices, concat_ranges
from gaugeline.llm.documents import BatchColumns, flat_map_batches, deduplicate_by_id
from gaugeline.llm.edit_distance import are_similar
from gaugeline.llm.groups import (
    connect_in_tiles,
    label_components,
    linked_groups,
    compute_chunk_size,
)
from gaugeline.llm.simhash import (
    FINGERPRINT_BITS,
    block_masks,
    find_close_pairs,
    hamming_distances,
    simhash_fingerprints,
)
from gaugeline.llm.words import (
    NORMALIZATION_TABLE,
    WORD_CHARACTER_PATTERN,
    WordBatch,
    sequence_hashes,
)
from gaugeline.operators.relational import broadcast_if_small
from gaugeline.session import materialise
from gaugeline.sources.folders import RowFilter, scratch_tables

_OCCURRENCE_SCHEMA = "id long, high long, low long, size long, doc_id long, line_no int"
# Normalise digits so that lines differing only in dates or counters still reach verification.
_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_CHUNK_BYTES = 32 * 2**20
# A permutation's index seeds its bit shuffle, so it determines which distant lines are compared.
_FIRST_PERMUTATION = 3


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for near-duplicate line matching.

    Lines match if their fingerprints differ by at most ``max_bits`` bits and their edit similarity
    is at least ``similarity``.

    Fingerprints are joined on ``blocks`` blocks under each of ``cuts`` bit permutations. Increasing
    either finds more distant pairs, at the cost of one shuffled row per distinct line and block.
    Fewer, wider blocks keep buckets small, which matters because all pairs in a bucket are compared.
    A task compares up to about ``part_lines`` lines against as many others at a time.
    """

    similarity: float = 0.8
    max_bits: int = 20
    blocks: int = 8
    part_lines: int = 100_000
    cuts: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.blocks <= FINGERPRINT_BITS
            and self.cuts > 0
            and 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"need 1 to {FINGERPRINT_BITS} blocks, a cut, and a similarity that is a share"
            )


def deduplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove lines from each ``text`` that are exact or near duplicates of an earlier line.

    Adds ``kept_lines`` and ``removed_lines``, which only count lines containing words.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    first_occurrence = F.min(struct("doc_id", "line_no")).alias("first")
    with scratch_tables(docs.sparkSession) as checkpoint:
        occurrences = flat_map_batches(texts, _fingerprint_lines, _OCCURRENCE_SCHEMA)
        lines = occurrences.groupBy("id", "high", "low").agg(
            F.max("size").alias("size"), first_occurrence
        )
        lines = checkpoint(lines.select("id", "high", "low", "size", "first.*"))
        candidates = checkpoint(
            linked_groups(
                checkpoint(_find_candidate_edges(lines, matching, checkpoint))
            )
        )
        verified_edges = checkpoint(
            _verify_candidate_edges(texts, lines, candidates, matching, checkpoint)
        )
        groups = broadcast_if_small(checkpoint(linked_groups(verified_edges)))
        unmatched = lines.join(groups, "id", "anti").select("doc_id", "line_no")
        representatives = (
            lines.join(groups, "id")
            .groupBy("group")
            .agg(first_occurrence)
            .select("first.*")
        )
        retained = (
            unmatched.union(representatives).repartition("doc_id").groupBy("doc_id")
        )
        retained = materialise(
            retained.agg(collect_list("line_no").alias("kept")), "kept-lines"
        )
    return _rebuild_texts(docs, retained)


def drop_emptied_documents(deduplicated: DataFrame) -> DataFrame:
    """Drop documents from which ``deduplicate_lines`` removed every line containing words."""
    return deduplicated.filter((col("kept_lines") > 0) | (col("removed_lines") == 0))


def _fingerprint_lines(docs: pa.RecordBatch) -> BatchColumns:
    """Return an ``_OCCURRENCE_SCHEMA`` row per line with words; ``id`` is a hash of those words."""
    words = WordBatch(pc.utf8_lower(docs["text"]))
    line_ends = np.flatnonzero(words.raw == ord("\n"))
    bounds = np.append(0, np.searchsorted(words.starts, line_ends))
    lines_per_text = np.diff(np.searchsorted(line_ends, words.byte_bounds))
    has_words = np.diff(bounds) > 0
    high, low = simhash_fingerprints(
        words.hashes(_DIGITS_TO_ZERO), np.diff(bounds)[has_words]
    ).T
    return [
        sequence_hashes(words.hashes(), bounds)[has_words].view(np.int64),
        high,
        low,
        np.diff(line_ends, prepend=0)[has_words],
        docs["doc_id"].to_numpy()[parent_row_indices(lines_per_text)[has_words]],
        concat_ranges(0, lines_per_text)[has_words].astype(np.int32),
    ]


def _find_candidate_edges(
    lines: DataFrame, matching: LineMatchConfig, checkpoint: RowFilter
) -> DataFrame:
    """Connect close fingerprints that share a block. Buckets are batched into groups for the shuffle."""
    masks = block_masks(
        matching.blocks, range(_FIRST_PERMUTATION, _FIRST_PERMUTATION + matching.cuts)
    )
    groups_per_block = max(math.ceil(4 * lines.count() / matching.part_lines), 1)
    buckets = (
        xxhash64(col("high").bitwiseAND(high), col("low").bitwiseAND(low))
        for high, low in masks.tolist()
    )
    groups = (pmod(bucket, lit(groups_per_block)) * len(masks) for bucket in buckets)
    groups = array(*(group + block for block, group in enumerate(groups)))
    entries = lines.select("id", "high", "low", explode(groups).alias("group"))

    def compare_tile(tile: pa.Table) -> BatchColumns:
        ids = tile["id"].to_numpy()
        block_mask = masks[tile["group"][0].as_py() % len(masks)]
        left, right = find_close_pairs(
            _fingerprint_matrix(tile), block_mask[None], matching.max_bits
        )
        return reduce_to_star_edges(ids[left], ids[right])

    return connect_in_tiles(
        entries, lit(1 / matching.part_lines), compare_tile, checkpoint
    )


def _verify_candidate_edges(
    texts: DataFrame,
    lines: DataFrame,
    candidates: DataFrame,
    matching: LineMatchConfig,
    checkpoint: RowFilter,
) -> DataFrame:
    """Look up the text of one occurrence of each candidate, and return edges between matches."""
    lines_per_chunk = compute_chunk_size(candidates, matching.part_lines)
    row_weight = greatest(lit(1 / lines_per_chunk), col("size") / _CHUNK_BYTES)
    members = checkpoint(lines.join(broadcast_if_small(candidates), "id"))
    numbered_lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )

    def with_text(line_refs: DataFrame) -> DataFrame:
        joined = numbered_lines.join(
            broadcast_if_small(line_refs), ["doc_id", "line_no"]
        )
        return joined.drop("doc_id", "line_no", "size")

    return connect_in_tiles(
        members, row_weight, partial(_verify_tile, matching), checkpoint, with_text
    )


def _verify_tile(matching: LineMatchConfig, tile: pa.Table) -> BatchColumns:
    ids = tile["id"].to_numpy()
    fingerprints = _fingerprint_matrix(tile)
    lowercased = pc.utf8_lower(tile["line"]).cast(pa.binary()).to_pylist()
    lines = [
        b" ".join(line.translate(NORMALIZATION_TABLE).split()).decode()
        for line in lowercased
    ]

    def match_mask(index: int, others: np.ndarray) -> np.ndarray:
        is_match = (
            hamming_distances(fingerprints[others], fingerprints[index])
            <= matching.max_bits
        )
        is_match[is_match.copy()] = [
            are_similar(lines[index], lines[other], matching.similarity)
            for other in others[is_match]
        ]
        return is_match

    root_ids = ids[label_components(len(ids), match_mask)]
    return [ids[ids != root_ids], root_ids[ids != root_ids]]


def _fingerprint_matrix(tile: pa.Table) -> np.ndarray:
    return np.column_stack([tile["high"].to_numpy(), tile["low"].to_numpy()])


def _rebuild_texts(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Rebuild each text from its ``retained`` line numbers and its lines without words."""

    def rebuild_text(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        wordless_indices = F.filter(
            indices, lambda i: ~lines[i].rlike(WORD_CHARACTER_PATTERN)
        )
        return let(wordless_indices, partial(build_result, lines, indices))

    def build_result(
        lines: Column, indices: Column, wordless_indices: Column
    ) -> Column:
        passthrough_indices = when(
            col("doc_id").isNull(), array_except(indices, wordless_indices)
        )
        retained_indices = coalesce("kept", passthrough_indices, array())
        output_lines = transform(
            sort_array(concat(retained_indices, wordless_indices)), lambda i: lines[i]
        )
        return struct(
            when(col("row.text").isNotNull(), array_join(output_lines, "\n")).alias(
                "text"
            ),
            size(retained_indices).alias("kept_lines"),
            (size(lines) - size(wordless_indices) - size(retained_indices)).alias(
                "removed_lines"
            ),
        )

    rows = docs.drop("kept_lines", "removed_lines").select(
        "doc_id", struct("*").alias("row")
    )
    lines = split(coalesce("row.text", lit("")), "\n")
    joined = rows.join(retained, "doc_id", "left").select(
        "row", inline(array(let(lines, rebuild_text)))
    )
    updated = joined.withColumn("row", col("row").withField("text", col("text")))
    return updated.select("row.*", "kept_lines", "removed_lines")
