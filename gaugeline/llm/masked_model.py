"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

A window network is trained to predict each word from its left and right context. A document's
score is the sum of the log-probabilities of all its words, each conditioned on its context.

Every word in the corpus is counted and gets its own probability. The most frequent words form the
network's vocabulary, and the rest map to a single rare-word token. The network predicts that token
and uses it as context, and its probability is split among the rare words in proportion to their
counts. The counts stay in a Spark table.

Words are masked for training in every document. Training runs in rounds: each bounded shard of
masked windows trains a replica of the network, and Spark averages the replicas.

Null and empty texts have no words, a pseudo-log-likelihood of 0 and a null pseudo-perplexity.
Every row is counted and scored regardless of its id, including duplicates. A model fitted on an
empty corpus gives all words equal probability. Output columns overwrite existing columns of the
same name.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    rint,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from gaugeline.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, row_sums
from gaugeline.llm.documents import (
    BatchColumns,
    add_text_columns,
    to_binary_array,
    flat_map_batches,
    binary_to_matrix,
)
from gaugeline.llm.window_network import NetworkShape, WindowNetwork
from gaugeline.llm.words import WordBatch, slice_by_bytes
from gaugeline.operators.relational import join_summaries, materialise_for_join
from gaugeline.session import materialise
from gaugeline.sources.folders import scratch_tables

MASK_RATE = 0.15
TRAINING_ROUNDS = 3
SHARD_WINDOWS = 600_000
# Token id shared by all out-of-vocabulary words.
_RARE_TOKEN_ID = 0
# Smoothing: an unseen word has non-zero probability, but less than any word in the corpus.
_UNSEEN_COUNT = 0.5
# Log-probabilities are summed as fixed-point integers so the result is independent of order.
_STEPS_PER_NAT = 2**28
_WORD_COUNT_SLICE_BYTES = 32 * 2**20
_REPLICAS_PER_TASK = 32
_REPLICA_SCHEMA = "shard long, windows long, weights binary"


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A window network with its vocabulary hashes and the materialised counts of all words.

    Out-of-vocabulary words occur ``rare_total`` times in total, and split the rare-word token's
    probability in proportion to their ``word_counts``.
    """

    shape: NetworkShape
    vocabulary: np.ndarray
    word_counts: DataFrame
    rare_total: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        mask_rate: float = MASK_RATE,
        rounds: int = TRAINING_ROUNDS,
        shard_windows: int = SHARD_WINDOWS,
        seed: int = 0,
    ) -> MaskedLanguageModel:
        """Train on all documents, masking a fraction ``mask_rate`` of the words in each.

        Each document is used in one round. The result does not depend on how the input is
        partitioned. With zero rounds, the initial unigram model is returned.
        """
        model = cls._from_counts(docs.select("text"), shape, seed)
        if not rounds:
            return model
        keyed_docs = docs.select(
            xxhash64(lit(seed), "doc_id", "text").alias("key"), "text"
        )
        round_col = pmod("key", lit(rounds))
        with scratch_tables(docs.sparkSession) as checkpoint:
            masked_windows = checkpoint(model._masked_windows(keyed_docs, mask_rate))
            round_sizes = (
                masked_windows.groupBy(round_col).agg(F.sum("count")).toPandas()
            )
            for round_id, num_windows in sorted(round_sizes.itertuples(index=False)):
                num_shards = math.ceil(num_windows / shard_windows)
                model = model._trained(
                    masked_windows.where(round_col == round_id), num_shards
                )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``pseudo_log_likelihood`` in nats and ``pseudo_perplexity``."""
        shape = self.shape
        vocabulary = self.vocabulary
        weights = self.weights

        def score_batch(texts: pa.Array) -> BatchColumns:
            words = WordBatch(texts)
            windows = _build_context_windows(shape, vocabulary, words)
            log_probs = WindowNetwork(shape, weights).log_probabilities(windows)
            return [words.counts, row_sums(log_probs, words.bounds)]

        network_scores = add_text_columns(
            docs, score_batch, "n_tokens long, pseudo_log_likelihood double"
        )
        rows = network_scores.select(_text_key(), struct("*").alias("row"))
        total_log_likelihood = col("row.pseudo_log_likelihood") + zeroifnull(
            "log_shares"
        )
        row = (
            col("row")
            .withField("pseudo_log_likelihood", total_log_likelihood)
            .alias("row")
        )
        scored = join_summaries(
            rows, materialise_for_join(self._rare_shares(docs)), ["key"]
        ).select(row)
        cross_entropy = -try_divide("pseudo_log_likelihood", "n_tokens")
        return scored.select("row.*").withColumn(
            "pseudo_perplexity", exp(cross_entropy)
        )

    @classmethod
    def _from_counts(
        cls, texts: DataFrame, shape: NetworkShape, seed: int
    ) -> MaskedLanguageModel:
        partial_counts = flat_map_batches(
            texts, _count_words, "word long, count long", _WORD_COUNT_SLICE_BYTES
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        word_counts = materialise(word_counts, "word-counts")
        # Safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct counts.
        histogram = (
            word_counts.groupBy("count").agg(count("*").alias("words")).toPandas()
        )
        histogram = histogram.sort_values("count", ascending=False)
        cutoff_counts = histogram["count"][
            histogram["words"].cumsum() >= shape.tokens - 1
        ]
        frequent_words = word_counts.where(
            col("count") >= int(max(cutoff_counts, default=0))
        )
        top_words = (
            frequent_words.orderBy(desc("count"), "word")
            .limit(shape.tokens - 1)
            .toArrow()
        )
        token_counts = np.zeros(shape.tokens)
        token_counts[1 : len(top_words) + 1] = top_words["count"].to_numpy()
        token_counts[_RARE_TOKEN_ID] = (
            histogram["count"] @ histogram["words"] - token_counts.sum()
        )
        weights = WindowNetwork.untrained(shape, token_counts, seed).weights
        return cls(
            shape,
            top_words["word"].to_numpy(),
            word_counts,
            int(token_counts[_RARE_TOKEN_ID]),
            weights,
        )

    def _rare_shares(self, docs: DataFrame) -> DataFrame:
        """Return ``log_shares`` per text ``key``: the sum of log P(word | rare) over its rare words.

        Texts without rare words are omitted.
        """
        vocabulary = self.vocabulary

        def extract_rare_words(batch: pa.RecordBatch) -> BatchColumns:
            words = WordBatch(batch["text"])
            hashes = words.hashes().view(np.int64)
            rare_indices = np.flatnonzero(
                _lookup_token_ids(vocabulary, hashes) == _RARE_TOKEN_ID
            )
            bounds = np.searchsorted(rare_indices, words.bounds).astype(np.int32)
            return [
                batch["key"],
                pa.ListArray.from_arrays(bounds, hashes[rare_indices]),
            ]

        rare_words = flat_map_batches(
            docs.select(_text_key(), "text"),
            extract_rare_words,
            "key long, words array<long>",
        )
        occurrences = rare_words.dropDuplicates(["key"]).select(
            "key", explode("words").alias("word")
        )
        # The counts grow with the corpus, so use a sort-merge join rather than hold them in memory.
        with_counts = occurrences.join(self.word_counts.hint("merge"), "word", "left")
        probability = coalesce("count", lit(_UNSEEN_COUNT)) / (
            self.rare_total + _UNSEEN_COUNT
        )
        scaled_log_prob = rint(log(probability) * _STEPS_PER_NAT).cast("long")
        return with_counts.groupBy("key").agg(
            (F.sum(scaled_log_prob) / _STEPS_PER_NAT).alias("log_shares")
        )

    def _masked_windows(self, keyed_docs: DataFrame, mask_rate: float) -> DataFrame:
        shape, vocabulary = self.shape, self.vocabulary

        def mask_batch(docs: pa.RecordBatch) -> BatchColumns:
            words = WordBatch(docs["text"])
            keys = np.repeat(docs["key"].to_numpy().view(np.uint64), words.counts)
            random_values = mix64(
                keys + concat_ranges(1, words.counts).view(np.uint64) * GOLDEN_GAMMA
            )
            masked_indices = np.flatnonzero(random_values <= mask_rate * 2.0**64)
            bounds = np.searchsorted(masked_indices, words.bounds)
            windows = _build_context_windows(shape, vocabulary, words)[masked_indices]
            return [docs["key"], np.diff(bounds), to_binary_array(windows, bounds)]

        return flat_map_batches(
            keyed_docs, mask_batch, "key long, count long, windows binary"
        ).where("count > 0")

    def _trained(
        self, masked_windows: DataFrame, num_shards: int
    ) -> MaskedLanguageModel:
        """Train one replica of this model per shard of the windows, and return their average."""
        shape, initial_weights = self.shape, self.weights

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("key")
            windows = binary_to_matrix(shard["windows"], np.uint16, 2 * shape.reach + 1)
            network = WindowNetwork(shape, initial_weights.copy())
            network.train(windows, np.random.default_rng(abs(shard["key"][0].as_py())))
            return _build_replica_table(
                shard["shard"][0].as_py(), len(windows), network.weights
            )

        sharded = masked_windows.withColumn(
            "shard", pmod(xxhash64("key"), lit(num_shards)).cast("int")
        )
        # Hash partitioning would leave some tasks idle and give others several shards.
        replicas = (
            sharded.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, _REPLICA_SCHEMA)
        )
        while num_shards > 1:
            num_shards = math.ceil(num_shards / _REPLICAS_PER_TASK)
            regrouped = replicas.withColumn("shard", col("shard") % num_shards)
            replicas = regrouped.groupBy("shard").applyInArrow(
                _average_replicas, _REPLICA_SCHEMA
            )
        (weights,) = replicas.toArrow()["weights"].to_pylist()
        return replace(self, weights=np.frombuffer(weights, np.float32))


def _text_key() -> Column:
    return xxhash64("text").alias("key")


def _lookup_token_ids(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy() + 1


def _build_context_windows(
    shape: NetworkShape, vocabulary: np.ndarray, words: WordBatch
) -> np.ndarray:
    return shape.windows(
        _lookup_token_ids(vocabulary, words.hashes().view(np.int64)), words.counts
    )


def _count_words(docs: pa.RecordBatch) -> BatchColumns:
    texts = docs["text"]
    hashes = np.concatenate(
        [WordBatch(texts[chunk]).hashes() for chunk in slice_by_bytes(texts)]
    )
    return np.unique(hashes.view(np.int64), return_counts=True)


def _average_replicas(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("weights")
    weights = np.stack(
        [np.frombuffer(buffer, np.float32) for buffer in copies["weights"].to_pylist()]
    )
    window_counts = copies["windows"].to_numpy()
    mean_weights = np.average(weights, axis=0, weights=window_counts.astype(np.float32))
    return _build_replica_table(
        copies["shard"][0].as_py(), int(window_counts.sum()), mean_weights
    )


def _build_replica_table(
    shard_id: int, num_windows: int, weights: np.ndarray
) -> pa.Table:
    return pa.table(
        {"shard": [shard_id], "windows": [num_windows], "weights": [weights.tobytes()]}
    )
