"""Vectorised word tokenisation and hashing that avoids creating a Python object per word.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
)

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 2**19

WORD_CHARACTER_PATTERN = r"[0-9A-Za-z]|[^\x00-\x7F]"
_SPACE = ord(" ")
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``target_bytes`` bytes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = run_offsets(counts_to_offsets(lengths)[:-1] // target_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def utf8_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets.

    Each text is followed by ``terminator``. Nulls are treated as empty strings.
    """
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
    )
    _, offsets_buffer, data_buffer = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``raw`` holds the bytes of the texts, each followed by a newline. ``folded`` is the lowercased
    copy with non-word bytes replaced by spaces. Text ``i`` starts at byte ``byte_bounds[i]`` and
    word ``bounds[i]``; word ``j`` spans the bytes from ``starts[j]`` to ``ends[j]`` (exclusive).
    """

    def __init__(self, texts: pa.Array) -> None:
        self.raw, self.byte_bounds = utf8_bytes(texts, b"\n")
        # Pad so that an 8-byte read is safe at any position.
        self.folded = self.raw.tobytes().translate(NORMALIZATION_TABLE) + b" " * 8
        is_word_byte = np.frombuffer(self.folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def phrase(self, start: int, end: int) -> bytes:
        """Join the words in the non-empty range ``[start, end)`` with single spaces."""
        return b" ".join(self.folded[self.starts[start] : self.ends[end - 1]].split())

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self, translation_table: bytes | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, first applying ``translation_table`` if given."""
        normalized = (
            self.folded.translate(translation_table)
            if translation_table
            else self.folded
        )
        uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        offsets = 8 * concat_ranges(1, tail_counts)
        word_idx = np.repeat(long_words, tail_counts)
        tail_chunks = uint64_view[self.starts[word_idx] + offsets]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_chunks += offsets.view(np.uint64) * GOLDEN_GAMMA
        np.add.at(hashes, word_idx, mix64(tail_chunks))
        return mix64(hashes)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of every complete sliding window (n-gram) of ``window_size`` words."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    ngram_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_windows]
    return ngram_hashes


def sequence_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each row of word hashes, as delimited by ``offsets``."""
    positions = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    return row_sums(mix64(hashes + positions * GOLDEN_GAMMA), offsets, np.uint64)
