"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the full output of the previous stage. All but the last preserve their input
columns, including any extra ones. Empty input produces empty output, and null text is treated as
an empty string. Rows with the same id are deduplicated in the second stage, while rows with a null
id are never compared with other rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from gaugeline.llm import decontamination, jaccard_join, line_dedup, packing, quality
from gaugeline.llm.memory import SMALL_BATCH_CONF, use_small_batches
from gaugeline.llm.queries import END_OF_DOCUMENT, resolve_tokenizer_path
from gaugeline.llm.tables import read_table, read_training_labels
from gaugeline.session import default_settings
from gaugeline.sources.folders import scratch_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Enable small batches for a stage. The config stays set because evaluation is lazy."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality quantile that best fits the training labels."""
    ranker, decision_boundary = quality.fit_ranker_from_labels(
        docs, read_training_labels(spark, sf_dir, "quality")
    )
    ranked_df = ranker.rank(_wrap_rows(docs))
    distribution = quality.StrengthDistribution.of(ranked_df)
    threshold = distribution.quantile(distribution.share_below(decision_boundary))
    return (
        quality.apply_quality_threshold(ranked_df, threshold)
        .filter("accepted")
        .select("document.*")
    )


@_with_small_batches
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left empty as a result, and update ``n_chars``."""
    wrapped_df = _wrap_rows(docs).withColumn(
        "document", col("document").withField("text", lit(""))
    )
    deduplicated_df = line_dedup.drop_emptied_documents(
        line_dedup.deduplicate_lines(wrapped_df)
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = when(col("removed_lines") > 0, length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", length)
    return deduplicated_df.select(document.alias("document")).select("document.*")


@_with_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(_wrap_rows(docs)).select("document.*")


@_with_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose content overlaps the benchmark by 5% or more."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        _wrap_rows(docs), benchmark_df
    )
    return decontamination.drop_contaminated_documents(contamination_df).select(
        "document.*"
    )


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their chunks with ids and sequence positions."""
    return packing.pack_documents(docs, resolve_tokenizer_path(), END_OF_DOCUMENT)


STAGES: list[tuple[str, Stage]] = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    with default_settings(spark, SMALL_BATCH_CONF), scratch_tables(
        spark
    ) as write_scratch:
        for _, stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        # Packing materialises its result, so it stays readable after the scratch tables are deleted.
        return packing_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
