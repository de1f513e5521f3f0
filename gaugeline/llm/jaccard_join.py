"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are first deduplicated into one shingle set. A chosen-path search then builds
candidate groups of potentially similar sets, and each group is verified exactly in bounded tiles.
Pairs are only materialised within a tile, which outputs a link count and one spanning edge per set.

Null texts are treated as empty, and texts without words only match identical texts. Rows with a
null id are excluded from matching. Rows with the same id are deduplicated, keeping the maximum
text. Other columns are ignored, and an empty input gives an empty result.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first

from gaugeline.llm.chosen_path import ChosenPathSearch
from gaugeline.llm.documents import (
    BatchColumns,
    to_binary_array,
    flat_map_batches,
    deduplicate_by_id,
)
from gaugeline.llm.exact_links import SETS_PER_CHUNK, ExactJaccardMatcher
from gaugeline.llm.groups import linked_groups, compute_chunk_size
from gaugeline.llm.shingles import SHINGLE_WORDS, shingle_hashes, minhash_signatures
from gaugeline.operators.relational import (
    HotKeySalting,
    join_summaries,
    broadcast_if_small,
)
from gaugeline.session import materialise
from gaugeline.sources.folders import scratch_tables

_SIGNATURE_SCHEMA = (
    "doc_id long, digest binary, shingles long, signature binary, paths array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = SHINGLE_WORDS,
    part_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if their similarity is at least the search threshold. ``n_links``
    counts a document's matches, including exact duplicates, and ``class_id`` is the smallest id
    in its connected component.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _classes(docs, search, shingle_words, part_sets)


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, plus all rows with a null id."""
    docs = deduplicate_by_id(docs)
    clusters = _classes(docs, search, shingle_words, SETS_PER_CHUNK)
    duplicate_ids = clusters.filter(col("doc_id") != col("class_id")).select("doc_id")
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")


def _classes(
    docs: DataFrame, search: ChosenPathSearch, words: int, part_sets: int
) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    with scratch_tables(docs.sparkSession) as checkpoint:
        signatures = checkpoint(
            flat_map_batches(
                docs,
                partial(_compute_signatures, search, search.runs(), words),
                _SIGNATURE_SCHEMA,
            )
        )
        signature_aggs = [
            first(name).alias(name) for name in ("shingles", "signature", "paths")
        ]
        copy_count = count("*").alias("copies")
        shingle_sets = checkpoint(
            signatures.groupBy("digest").agg(
                F.min("doc_id").alias("id"), copy_count, *signature_aggs
            )
        )

        candidates = checkpoint(
            linked_groups(checkpoint(search.candidate_edges(shingle_sets, checkpoint)))
        )
        members = shingle_sets.select("id", "copies", "shingles").join(
            broadcast_if_small(candidates), "id"
        )
        matcher = ExactJaccardMatcher(
            search.threshold, words, compute_chunk_size(candidates, part_sets)
        )
        links = checkpoint(matcher.among(members, docs, checkpoint))
        components = linked_groups(links.filter(col("id") != col("other")))
        set_summaries = (
            shingle_sets.select("id", "digest", (col("copies") - 1).alias("links"))
            .unionByName(links.drop("other"), allowMissingColumns=True)
            .unionByName(components, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max("digest").alias("digest"),
                coalesce(F.min("group"), "id").alias("class_id"),
                F.sum("links").alias("n_links"),
            )
        )
        clustered = join_summaries(
            signatures,
            set_summaries,
            ["digest"],
            HotKeySalting.of(signatures, ["digest"], "doc_id"),
        )
        return materialise(clustered.select("doc_id", "class_id", "n_links"), "classes")


def _compute_signatures(
    search: ChosenPathSearch, runs: int, words: int, docs: pa.RecordBatch
) -> BatchColumns:
    texts = docs["text"].fill_null("")
    hashes, counts = shingle_hashes(texts, words)
    signatures = minhash_signatures(hashes, counts)
    digests = list(map(xxhash.xxh3_128_digest, texts.cast(pa.binary()).to_pylist()))
    return [
        docs["doc_id"],
        digests,
        counts,
        to_binary_array(signatures),
        search.first_paths(signatures, runs),
    ]
