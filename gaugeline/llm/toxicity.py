"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and the score is based on the windows where the toxic dictionary
saves the most bytes. The mapping from bytes saved to a probability is calibrated on texts held
out from dictionary training.

Null texts are treated as empty strings. Every row is scored regardless of its id, and identical
texts get identical scores. Output columns overwrite columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, xxhash64

from gaugeline.llm.dictionaries import (
    CompressionComparator,
    extract_fragments,
    preprocess_text,
    train_dictionary,
)
from gaugeline.llm.documents import BatchColumns, add_text_columns
from gaugeline.llm.learning import (
    fit_logistic,
    sample_ids_by_label,
    sigmoid,
    filter_by_ids,
)
from gaugeline.llm.shingles import shingle_hashes, minhash_signatures
from gaugeline.operators.relational import cached

LABELS_PER_CLASS = 3_000
BYTES_PER_CLASS = 6 * 2**20
DICTIONARY_BYTES = 2**14
_MIN_EVIDENCE = 4.0
_NUM_FOLDS = 2
_LSH_BANDS = 8
_L2_PENALTY = 0.1
# Number of top windows used as features, and a cap on their savings so no single window dominates.
_DECIDING_WINDOWS, _DECISIVE_BYTES = 4, 12


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and logistic weights that map their savings to a probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = LABELS_PER_CLASS,
        bytes_per_class: int = BYTES_PER_CLASS,
    ) -> ToxicityModel:
        """Fit the model to full texts with ``label`` 1 (toxic) or 0 (non-toxic).

        Each class is limited to ``max_per_class`` documents and ``bytes_per_class`` bytes. If
        either label is missing, every document's score is the fraction of toxic labels.
        """
        ids_by_label, toxic_share = sample_ids_by_label(labels, max_per_class)
        non_toxic, toxic = _collect_training_texts(docs, ids_by_label, bytes_per_class)
        return cls.fit_texts(non_toxic, toxic, toxic_share)

    @classmethod
    def fit_texts(
        cls, non_toxic: Sequence[bytes], toxic: Sequence[bytes], toxic_share: float
    ) -> ToxicityModel:
        """Fit the model to UTF-8 texts, using ``toxic_share`` as the class prior of the corpus."""
        weights = np.zeros(_DECIDING_WINDOWS + 2)
        weights[0] = _log_odds(toxic_share)
        if not non_toxic or not toxic:
            return cls(b"", b"", weights)
        non_toxic = _drop_near_duplicate_texts(non_toxic)
        toxic = _drop_near_duplicate_texts(toxic)
        texts = [*non_toxic, *toxic]
        is_toxic = np.arange(len(texts)) >= len(non_toxic)
        fragments = [extract_fragments(preprocess_text(text)) for text in texts]

        def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
            toxic_fragments, non_toxic_fragments = (
                [fragments[row] for row in np.flatnonzero(train_mask & class_mask)]
                for class_mask in (is_toxic, ~is_toxic)
            )
            toxic_dict = train_dictionary(
                toxic_fragments, non_toxic_fragments, DICTIONARY_BYTES, _MIN_EVIDENCE
            )
            # Use equal sizes so that neither dictionary gets more chance matches.
            return toxic_dict, train_dictionary(
                non_toxic_fragments, toxic_fragments, len(toxic_dict), 0.0
            )

        folds = np.arange(len(texts)) % _NUM_FOLDS
        features = np.empty((len(texts), len(weights)))
        for fold in range(_NUM_FOLDS):
            comparator = CompressionComparator(*train_dictionaries(folds != fold))
            features[folds == fold] = _compression_features(
                comparator, texts[fold::_NUM_FOLDS]
            )
        weights += fit_logistic(features, is_toxic.astype(float), _L2_PENALTY)
        weights[0] -= _log_odds(is_toxic.mean())
        return cls(*train_dictionaries(np.ones(len(texts), bool)), weights)

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        features = _compression_features(
            CompressionComparator(self.toxic, self.ordinary), texts
        )
        return sigmoid((features * self.weights).sum(axis=1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` column with the probability that each document is toxic."""

        def score_batch(texts: pa.Array) -> BatchColumns:
            return [self.probabilities(texts.cast(pa.binary()).to_pylist())]

        return add_text_columns(docs, score_batch, "toxicity double")


def _compression_features(
    comparator: CompressionComparator, texts: Iterable[bytes]
) -> np.ndarray:
    """Compute each text's features: an intercept, log window count and capped top savings."""
    rows = []
    for text in texts:
        savings = comparator.savings(preprocess_text(text)).tolist()
        top_savings = sorted(savings + [0] * _DECIDING_WINDOWS)[-_DECIDING_WINDOWS:]
        rows.append(
            [
                1,
                np.log(len(savings)),
                *(min(saved, _DECISIVE_BYTES) for saved in top_savings),
            ]
        )
    return np.array(rows, np.float64).reshape(-1, _DECIDING_WINDOWS + 2)


def _drop_near_duplicate_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Drop near-duplicates with MinHash LSH, keeping the first occurrence.

    Duplicates would make a text's rare fragments look typical of its label.
    """
    signatures = minhash_signatures(*shingle_hashes(pa.array(texts, pa.string())))
    bands = signatures.view(np.uint64)[:, :_LSH_BANDS]
    first_indices = (set(np.unique(band, return_index=True)[1]) for band in bands.T)
    return [texts[row] for row in sorted(set.intersection(*first_indices))]


def _collect_training_texts(
    docs: DataFrame, ids_by_label: list[list[int]], max_bytes: int
) -> list[list[bytes]]:
    """Collect each label's distinct texts in the given order, skipping any that exceed the budget.

    Each label has its own budget of ``max_bytes``.
    """
    text = coalesce(F.max("text"), lit("")).cast("binary").alias("text")
    with cached(
        filter_by_ids(docs, ids_by_label[0] + ids_by_label[1])
        .groupBy("doc_id")
        .agg(text)
    ) as sample_df:
        metadata = sample_df.select(
            "doc_id", octet_length("text"), xxhash64("text")
        ).toPandas()
        metadata = {row[0]: row[1:] for row in metadata.itertuples(index=False)}
        selected_ids = [
            _take_within_budget(ids, metadata, max_bytes) for ids in ids_by_label
        ]
        table = filter_by_ids(sample_df, selected_ids[0] + selected_ids[1]).toArrow()
    texts_by_id = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    return [[texts_by_id[doc_id] for doc_id in ids] for ids in selected_ids]


def _take_within_budget(
    ids: list[int], metadata: dict[int, tuple[int, int]], budget: int
) -> list[int]:
    ids_by_digest = {}
    for doc_id in filter(metadata.__contains__, ids):
        size, digest = metadata[doc_id]
        if size <= budget and digest not in ids_by_digest:
            ids_by_digest[digest] = doc_id
            budget -= size
    return list(ids_by_digest.values())


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
