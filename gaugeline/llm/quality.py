"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a linear function of features of its full text. The probability that one
document is preferred to another is the sigmoid of their strength difference, so the weights are
fitted by logistic regression on feature differences. Documents below a quantile of the strength
distribution are rejected.

Null texts are treated as empty strings. Every row is scored regardless of its id, and identical
texts get identical scores and predictions. Output columns overwrite columns of the same name.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, xxhash64

from gaugeline.llm.arrays import distinct_per_row, mix64, concat_ranges, row_sums
from gaugeline.llm.documents import add_text_columns, to_binary_array, binary_to_matrix
from gaugeline.llm.learning import fit_logistic, sample_ids_by_label, filter_by_ids
from gaugeline.llm.words import WordBatch, window_hashes

LABELS_PER_CLASS = 4_000
MAX_PAIRS = 32_000
_PAIRS_PER_DOCUMENT = 8
_L2_PENALTY = 1.0
# Strengths are rounded and clipped so that their exact histogram stays small.
_DECIMALS, _STRONGEST = 2, 200.0

_CHARACTER_SETS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
)
_SYMBOLS = set(string.punctuation) - set(".,")
_CHARACTER_SET_LOOKUP = np.array(
    [
        [chr(byte) in charset for charset in (*_CHARACTER_SETS, _SYMBOLS)]
        for byte in range(256)
    ],
    np.float64,
)
_NUM_FEATURES = _CHARACTER_SET_LOOKUP.shape[1] + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute character-class, repetition, word-length and word-count features for each text."""
    words = WordBatch(texts)
    spans = zip(words.byte_bounds, words.byte_bounds[1:] - 1)
    histograms = np.stack(
        [np.bincount(words.raw[start:end], minlength=256) for start, end in spans]
    )
    char_ratios = (
        histograms @ _CHARACTER_SET_LOOKUP / np.diff(words.byte_bounds)[:, None]
    )

    hashes = words.hashes()
    num_words = np.maximum(words.counts, 1)
    is_consecutive_repeat = hashes == np.roll(hashes, 1)
    is_consecutive_repeat[words.bounds[:-1][words.counts > 0]] = False
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigrams = mix64(window_hashes(hashes, 3))[
        concat_ranges(words.bounds[:-1], trigram_counts)
    ]
    repeat_counts = [
        row_sums(is_consecutive_repeat, words.bounds),
        trigram_counts - np.diff(distinct_per_row(trigrams, trigram_counts)[1]),
        words.counts - np.diff(distinct_per_row(hashes, words.counts)[1]),
    ]
    mean_word_length = row_sums(words.ends - words.starts, words.bounds) / num_words
    ratios = np.column_stack(
        [char_ratios, *(counts / num_words for counts in repeat_counts)]
    )
    size_features = [
        np.log1p(mean_word_length),
        np.log1p(words.counts) / 10,
        words.counts == 0,
    ]
    return np.column_stack([10 * np.sqrt(ratios), *size_features])


@dataclass(frozen=True)
class Ranker:
    """A linear Bradley-Terry ranking model."""

    weights: np.ndarray

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> Ranker:
        """Fit the weights to the winner and loser features of each preference pair."""
        return cls(fit_logistic(winners - losers, np.ones(len(winners)), _L2_PENALTY))

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the clipped and rounded strength of each feature row."""
        strengths = (features * self.weights).sum(axis=1)
        return np.round(np.clip(strengths, -_STRONGEST, _STRONGEST), _DECIMALS)

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add a ``strength`` column to the documents."""
        return add_text_columns(
            docs,
            lambda texts: [self.strengths(text_features(texts))],
            "strength double",
        )


@dataclass(frozen=True)
class StrengthDistribution:
    """A histogram of a corpus's strengths: distinct values in ascending order and their counts."""

    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ranked_df: DataFrame) -> StrengthDistribution:
        """Build the histogram from all ranked documents."""
        counts = ranked_df.groupBy("strength").count().toArrow().sort_by("strength")
        return cls(counts["strength"].to_numpy(), counts["count"].to_numpy())

    def share_below(self, strength: float) -> float:
        """Return the fraction of documents strictly below ``strength``."""
        return float(
            self.counts[self.strengths < strength].sum() / max(self.counts.sum(), 1)
        )

    def quantile(self, fraction: float) -> float:
        """Return a threshold with at most ``fraction`` of the documents below it.

        Ties are never split: a tied group that would exceed the fraction stays above the threshold.
        """
        max_rejected = fraction * self.counts.sum() * (1 + 1e-12)
        split_idx = np.searchsorted(np.cumsum(self.counts), max_rejected, side="right")
        padded = np.concatenate(
            [self.strengths[:1] - 2, self.strengths, self.strengths[-1:] + 2]
        )
        return float(padded[split_idx : split_idx + 2].mean()) if len(padded) else 0.0


def fit_ranker_from_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker to at most ``max_pairs`` distinct (``winner``, ``loser``) id pairs.

    Pairs that reference a missing document are ignored. With no pairs, all strengths are equal.
    """
    pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = (
        pairs.orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
        .toPandas()
        .to_numpy()
    )
    ids, features = _collect_features(docs, np.unique(pairs).tolist())
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    return Ranker.fit(features[winners], features[losers])


def fit_ranker_from_labels(
    docs: DataFrame, labels: DataFrame, max_per_class: int = LABELS_PER_CLASS
) -> tuple[Ranker, float]:
    """Fit a ranker that prefers ``label`` 1 to 0, and return it with the best decision threshold.

    At most ``max_per_class`` documents are sampled per label. If either label is missing, the
    weights are zero and the threshold rejects nothing.
    """
    ids_by_label, positive_rate = sample_ids_by_label(labels, max_per_class)
    ids, features = _collect_features(docs, ids_by_label[0] + ids_by_label[1])
    neg, pos = (features[np.isin(ids, label_ids)] for label_ids in ids_by_label)
    if not len(neg) or not len(pos):
        return Ranker(np.zeros(_NUM_FEATURES)), -np.inf
    pair_idx = np.arange(_PAIRS_PER_DOCUMENT * max(len(neg), len(pos)))
    shuffled_idx = np.random.default_rng(0).permutation(pair_idx)
    ranker = Ranker.fit(pos[pair_idx % len(pos)], neg[shuffled_idx % len(neg)])
    return ranker, _find_best_threshold(
        ranker.strengths(neg), ranker.strengths(pos), positive_rate
    )


def apply_quality_threshold(
    ranked_df: DataFrame, threshold: float, min_score: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and an ``accepted`` flag for scores of at least ``min_score``.

    A document whose strength equals ``threshold`` scores ``min_score``. With the default of 0.5,
    the score is the probability of being preferred to such a document.
    """
    odds_against = exp(lit(threshold) - col("strength")) * (1 - min_score) / min_score
    scored_df = ranked_df.withColumn("score", 1 / (1 + odds_against))
    return scored_df.withColumn("accepted", col("score") >= min_score)


def _collect_features(docs: DataFrame, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``ids`` present in ``docs``, in ascending order, and their feature matrix."""
    features_df = add_text_columns(
        filter_by_ids(docs, ids),
        lambda texts: [to_binary_array(text_features(texts))],
        "features binary",
    )
    deduped = features_df.groupBy("doc_id").agg(F.min("features").alias("features"))
    deduped = deduped.toArrow().sort_by("doc_id")
    return deduped["doc_id"].to_numpy(), binary_to_matrix(
        deduped["features"], np.float64, _NUM_FEATURES
    )


def _find_best_threshold(
    negatives: np.ndarray, positives: np.ndarray, positive_rate: float
) -> float:
    """Return the strength threshold that minimises the error rate, weighted by the class prior."""
    strengths = np.unique(np.concatenate([negatives, positives]))
    thresholds = np.concatenate([[-np.inf], (strengths[1:] + strengths[:-1]) / 2])
    fn_rate = np.searchsorted(np.sort(positives), thresholds) / len(positives)
    fp_rate = 1 - np.searchsorted(np.sort(negatives), thresholds) / len(negatives)
    return float(
        thresholds[np.argmin(positive_rate * fn_rate + (1 - positive_rate) * fp_rate)]
    )
