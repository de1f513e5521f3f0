"""Word shingling, MinHash signatures and exact Jaccard similarity for texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeline.llm.arrays import (
    counts_to_offsets,
    mix64,
    parent_row_indices,
    concat_ranges,
    run_offsets,
)
from gaugeline.llm.words import WordBatch, slice_by_bytes, window_hashes

SHINGLE_WORDS = 5
SIGNATURE_TOKENS = 128
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Shingles in more than _FEW_HOLDERS texts are counted by matrix product, _COLUMNS at a time.
_FEW_HOLDERS, _COLUMNS = 8, 2048


def shingle_hashes(
    texts: pa.Array, length: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased ``length``-word shingles and the count per text.

    A shorter text yields a single shingle: all its words, or its characters if it has no words.
    """
    words = WordBatch(pc.utf8_lower(texts))
    counts = np.maximum(words.counts - length + 1, 1)
    windows = window_hashes(
        np.append(words.hashes(), np.zeros(length, np.uint64)), length
    )
    hashes = windows[concat_ranges(words.bounds[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for row in np.flatnonzero(words.counts < length):
        if words.counts[row]:
            shingle = words.phrase(words.bounds[row], words.bounds[row + 1])
        else:
            shingle = words.raw[words.byte_bounds[row] : words.byte_bounds[row + 1]]
        hashes[offsets[row]] = xxhash.xxh3_64_intdigest(shingle)
    return mix64(hashes), counts


def minhash_signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute one MinHash signature per shingle set.

    Two signatures match at each position with a probability given by their Jaccard similarity.
    """
    values = hashes.astype(np.uint32)
    offsets = counts_to_offsets(counts)[:-1]
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), offsets)
        for multiplier in _MULTIPLIERS
    ]
    return np.column_stack(min_hashes).astype(np.uint16)


class Postings:
    """An inverted index from each distinct shingle to the texts that contain it.

    ``holders`` stores the concatenated posting lists, and ``bounds`` stores their offsets.
    """

    def __init__(self, texts: pa.Array, length: int) -> None:
        batches = [
            shingle_hashes(texts[batch], length) for batch in slice_by_bytes(texts)
        ]
        hashes, counts = map(np.concatenate, zip(*batches))
        encoded = pa.array(hashes).dictionary_encode()
        keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32
            | parent_row_indices(counts)
        )
        keys = keys[run_offsets(keys)[:-1]]
        self.shingles = encoded.dictionary.to_numpy()
        self.holders = keys & (2**32 - 1)
        self.bounds = run_offsets(keys >> 32)
        self.frequencies = np.diff(self.bounds)
        self.sizes = np.bincount(self.holders, minlength=len(texts))

    def similarities(self) -> np.ndarray:
        """Return the pairwise Jaccard similarity matrix of the texts."""
        num_texts = len(self.sizes)
        starts = self.bounds[:-1]
        overlap = np.full(
            (num_texts, num_texts),
            float(np.count_nonzero(self.frequencies == num_texts)),
        )
        for frequency in range(2, min(_FEW_HOLDERS + 1, num_texts)):
            postings = self.holders[
                starts[self.frequencies == frequency, None] + range(frequency)
            ]
            np.add.at(
                overlap.ravel(),
                (postings[:, :, None] * num_texts + postings[:, None]).ravel(),
                1.0,
            )
        frequent = np.flatnonzero(
            (self.frequencies > _FEW_HOLDERS) & (self.frequencies < num_texts)
        )
        for offset in range(0, len(frequent), _COLUMNS):
            batch = frequent[offset : offset + _COLUMNS]
            frequencies = self.frequencies[batch]
            incidence = np.zeros((len(batch), num_texts), np.float32)
            incidence[
                parent_row_indices(frequencies),
                self.holders[concat_ranges(starts[batch], frequencies)],
            ] = 1
            overlap += incidence.T @ incidence
        np.fill_diagonal(overlap, self.sizes)
        return overlap / (self.sizes[:, None] + self.sizes - overlap)

    def majority(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts."""
        return self.shingles[2 * self.frequencies > len(self.sizes)]

    def similarities_to(self, shingles: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each text to the given shingle set."""
        is_match = np.repeat(np.isin(self.shingles, shingles), self.frequencies)
        overlap = np.bincount(self.holders[is_match], minlength=len(self.sizes))
        return overlap / (self.sizes + len(shingles) - overlap)
