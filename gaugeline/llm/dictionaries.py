"""Train Zstandard dictionaries for two classes of text and compare how well they compress.

Zstandard's built-in trainer selects the most frequent fragments of its samples. Two classes of
text in the same language share those, so this trainer selects discriminative fragments instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard
from xxhash import xxh32_digest

from gaugeline.llm.arrays import run_offsets
from gaugeline.llm.words import NORMALIZATION_TABLE

# The length of a fragment (a byte n-gram), equal to the compressor's minimum match length.
FRAGMENT_BYTES = 7
WINDOW_BYTES = 240
# A wide separator lets short words and word prefixes fill a fragment on their own.
_WORD_SEPARATOR = b" " * 3
# Windows overlap by one fragment plus the trailing bytes in which the compressor starts no match.
_WINDOW_OVERLAP = 16
# Zstandard stores a window uncompressed unless it can save several bytes. This prefix ensures it can.
_PRIMER = b"\1" * 32
_MAX_CANDIDATES = 4096
_MIN_RATIO = 20
# A sample's weight is multiplied by this factor each time a selected fragment covers it.
_COVERED_WEIGHT = 0.97
# A positive target length disables entropy coding of literals, which would obscure match savings.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": FRAGMENT_BYTES,
    "hash_log": 17,
    "window_log": 17,
}


def preprocess_text(text: bytes) -> bytes:
    """Lowercase the words of a UTF-8 text, append a checksum to each, and join with separators.

    A fragment that overlaps a checksum matches only that word. Without it, an insult made of
    common syllables would compress no better than the harmless words that share them.
    """
    words = text.translate(NORMALIZATION_TABLE).split()
    return (
        _WORD_SEPARATOR
        + _WORD_SEPARATOR.join([word + xxh32_digest(word) for word in words])
        + _WORD_SEPARATOR
    )


def extract_fragments(text: bytes) -> np.ndarray:
    """Return the distinct fragments of a preprocessed text as sorted integers."""
    num_fragments = max(len(text) - FRAGMENT_BYTES + 1, 0)
    sliding_view = np.ndarray(num_fragments, "<u8", text + bytes(8), strides=(1,))
    fragments = np.sort(sliding_view & np.uint64(2 ** (8 * FRAGMENT_BYTES) - 1))
    return fragments[run_offsets(fragments)[:-1]]


def train_dictionary(
    positives: Sequence[np.ndarray],
    negatives: Sequence[np.ndarray],
    max_bytes: int,
    min_score: float,
) -> bytes:
    """Train a dictionary of at most ``max_bytes`` for ``positives``, one fragment array per text.

    Fragments are selected greedily by the log-likelihood ratio of occurring in ``positives``
    rather than ``negatives``, for as long as that ratio exceeds ``min_score``.
    """
    empty = [np.zeros(0, np.uint64)]
    pos_fragments, neg_fragments = (
        np.sort(np.concatenate([*samples, *empty]))
        for samples in (positives, negatives)
    )
    if not len(pos_fragments) or not len(neg_fragments):
        return b""
    pos_prior = len(pos_fragments) / (len(pos_fragments) + len(neg_fragments))
    offsets = run_offsets(pos_fragments)
    fragments = pos_fragments[offsets[:-1]]
    neg_counts = np.searchsorted(neg_fragments, fragments, "right") - np.searchsorted(
        neg_fragments, fragments
    )
    top_indices = np.argsort(
        -_log_likelihood_ratio(np.diff(offsets), neg_counts, pos_prior), kind="stable"
    )[:_MAX_CANDIDATES]
    top_indices.sort()
    fragments, neg_counts = fragments[top_indices], neg_counts[top_indices]
    incidence = np.array(
        [_isin_sorted(fragments, sample) for sample in positives if len(sample)]
    )

    weights = np.ones(len(incidence))
    pos_counts = incidence.sum(axis=0, dtype=np.float64)
    selected = []
    while len(selected) < max_bytes // fragments.itemsize:
        scores = _log_likelihood_ratio(pos_counts, neg_counts, pos_prior)
        scores[selected] = 0
        if scores.max() <= min_score:
            break
        selected.append(scores.argmax())
        is_covered = incidence[:, selected[-1]]
        pos_counts -= (
            (1 - _COVERED_WEIGHT) * weights[is_covered] @ incidence[is_covered]
        )
        weights[is_covered] *= _COVERED_WEIGHT
    # The eighth byte of each fragment is zero, which stops matches from spanning two fragments.
    return fragments[selected[::-1]].astype("<u8").tobytes()


class CompressionComparator:
    """Compares the compressed size of text windows under two dictionaries."""

    def __init__(self, first: bytes, second: bytes) -> None:
        self._compressors = [_build_compressor(first), _build_compressor(second)]

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes the first dictionary saves over the second, per preprocessed window."""
        padded = text + bytes(range(2, 2 + _WINDOW_OVERLAP))
        windows = [
            _PRIMER + padded[start : start + WINDOW_BYTES + _WINDOW_OVERLAP]
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        first_sizes, second_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int64, len(windows)
            )
            for compressor in self._compressors
        )
        return second_sizes - first_sizes


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The match table is sized by the dictionary, so pad it to keep fragments from evicting each other.
    padded = content.rjust(2**16, b"\0") + bytes(_WINDOW_OVERLAP)
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values[np.searchsorted(sorted_values, values) % len(sorted_values)]
        == values
    )


def _log_likelihood_ratio(
    pos_counts: np.ndarray, neg_counts: np.ndarray, pos_prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio against the prior.

    The result is 0 unless the positive rate is at least ``_MIN_RATIO`` times the negative rate.
    """
    pos_counts = np.maximum(pos_counts, 1e-9)
    neg_clipped = np.maximum(neg_counts, 1e-9)
    total = pos_counts + neg_counts
    llr = pos_counts * np.log(pos_counts / total / pos_prior) + neg_counts * np.log(
        neg_clipped / total / (1 - pos_prior)
    )
    return np.where(
        pos_counts / pos_prior >= _MIN_RATIO * neg_counts / (1 - pos_prior), llr, 0.0
    )
