"""Queries that run each corpus operator on a directory of tables with default settings."""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from gaugeline.llm import quality
from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.jaccard_join import cluster_near_duplicates
from gaugeline.llm.learning import is_held_out
from gaugeline.llm.line_dedup import deduplicate_lines
from gaugeline.llm.masked_model import MaskedLanguageModel
from gaugeline.llm.neighbours import build_index, nearest_neighbours
from gaugeline.llm.packing import pack_documents
from gaugeline.llm.secret_ledger import SecretLedger
from gaugeline.llm.sharding import shuffle_into_shards
from gaugeline.llm.tables import read_table, read_training_labels
from gaugeline.llm.toxicity import ToxicityModel
from gaugeline.session import materialise, new_scratch_path

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
QUALITY_PASS_MARK = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 16
TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text(
    "utf-8"
)
EXACT_NEIGHBOURS_SQL = (files(__package__) / "sql/exact_neighbours.sql").read_text(
    "utf-8"
)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, or else in ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every 20th embedding."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(build_index(vectors), queries, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality, thresholding at the quantile that best fits the training labels."""
    docs = read_table(spark, sf_dir, "documents")
    ranker, boundary = quality.fit_ranker_from_labels(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    ranked_df = materialise(ranker.rank(docs).select("doc_id", "strength"), "strengths")
    distribution = quality.StrengthDistribution.of(ranked_df)
    threshold = distribution.quantile(distribution.share_below(boundary))
    return quality.apply_quality_threshold(
        ranked_df, threshold, QUALITY_PASS_MARK
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
        "strength",
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot in 16 shuffled shards with balanced row counts."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return deduplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model of the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return MaskedLanguageModel.fit(docs).score(docs).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability with the compression-based classifier."""
    docs = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, sf_dir, "toxic"))
    return model.score(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
