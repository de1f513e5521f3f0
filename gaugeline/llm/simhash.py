"""128-bit SimHash fingerprints of word sets (Charikar, 2002) and Hamming-distance pair search."""

from __future__ import annotations

import numpy as np

from gaugeline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    distinct_per_row,
    mix64,
    concat_ranges,
    row_sums,
    run_offsets,
)
from gaugeline.llm.groups import label_components

FINGERPRINT_BITS = 128
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
# Bit counts are summed in the eight byte lanes of a uint64 (SWAR); a lane overflows above this.
_VOTES_PER_BYTE = 255
_SMALL_BUCKET_SIZE = 64
# Distances computed per strip, sized to fit in the CPU cache.
_STRIP_CELLS = 2**15
# Above this many close pairs per fingerprint, labelling components is cheaper than listing pairs.
_PAIRS_PER_MEMBER = 16


def simhash_fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute a fingerprint, as two 64-bit halves, for each row of word hashes.

    Rows must be non-empty. Each distinct word counts once, so frequent words do not make
    unrelated rows look similar.
    """
    words, offsets = distinct_per_row(hashes, counts)
    num_words = np.diff(offsets)
    num_batches = -(-num_words // _VOTES_PER_BYTE)
    starts = (
        np.repeat(offsets[:-1], num_batches)
        + concat_ranges(0, num_batches) * _VOTES_PER_BYTE
    )
    halves = []
    for word_hashes in (mix64(words), mix64(words + GOLDEN_GAMMA)):
        sums = np.empty((len(starts), 8), np.uint64)
        for bit in range(8):
            sums[:, bit] = np.add.reduceat(
                word_hashes >> np.uint64(bit) & _BYTE_LSB_MASK, starts
            )
        bit_counts = row_sums(
            sums.view(np.uint8), counts_to_offsets(num_batches), np.int32
        )
        # Break ties using the row's minimum word hash, which similar rows tend to share.
        tie_breaker = np.unpackbits(
            mix64(word_hashes[offsets[:-1]]).view(np.uint8)
        ).reshape(-1, 64)
        halves.append(
            np.packbits(2 * bit_counts + tie_breaker > num_words[:, None]).view(
                np.int64
            )
        )
    return np.column_stack(halves)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between corresponding fingerprints."""
    bit_counts = np.bitwise_count((left ^ right).view(np.uint64))
    return bit_counts[:, 0] + bit_counts[:, 1]


def block_masks(num_blocks: int, seeds: range) -> np.ndarray:
    """Randomly partition the bits into blocks once per seed, returning a 128-bit mask per block."""
    assignments = [
        np.random.default_rng(seed).permutation(FINGERPRINT_BITS) % num_blocks
        for seed in seeds
    ]
    mask_bits = np.concatenate(
        [block_ids == np.arange(num_blocks)[:, None] for block_ids in assignments]
    )
    return np.packbits(mask_bits, axis=1).view(np.int64)


def find_close_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs connecting fingerprints within ``max_distance`` that match on a mask."""
    high, low = np.ascontiguousarray(fingerprints.T).view(np.uint64)
    pairs = [
        find_close_pairs_in_buckets(
            mix64(high | ~high_mask) + (low & low_mask), fingerprints, max_distance
        )
        for high_mask, low_mask in masks.view(np.uint64)
    ]
    left, right = map(np.concatenate, zip(*pairs))
    return left, right


def find_close_pairs_in_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs connecting all fingerprints within ``max_distance`` in each bucket."""
    order = np.argsort(buckets)
    fingerprints = fingerprints[order]
    high, low = np.ascontiguousarray(fingerprints.T).view(np.uint64)
    offsets = run_offsets(buckets[order])
    sizes = np.diff(offsets)
    left_parts, right_parts = [order[:0]], [order[:0]]

    ends = np.repeat(offsets[1:], sizes)
    active = np.flatnonzero(np.repeat(sizes <= _SMALL_BUCKET_SIZE, sizes))
    for step in range(1, _SMALL_BUCKET_SIZE):
        active = active[active + step < ends[active]]
        if not len(active):
            break
        distances = np.bitwise_count(high[active] ^ high[step:][active])
        distances += np.bitwise_count(low[active] ^ low[step:][active])
        matches = active[distances <= max_distance]
        left_parts.append(matches)
        right_parts.append(matches + step)

    for bucket in np.flatnonzero(sizes > _SMALL_BUCKET_SIZE):
        start, end = offsets[bucket : bucket + 2]
        left, right = _find_close_pairs_in_strips(fingerprints[start:end], max_distance)
        left_parts.append(start + left)
        right_parts.append(start + right)
    return order[np.concatenate(left_parts)], order[np.concatenate(right_parts)]


def _find_close_pairs_in_strips(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs connecting all fingerprints within ``max_distance``, in linear memory."""
    high, low = np.ascontiguousarray(fingerprints.T).view(np.uint64)
    strip_rows = max(_STRIP_CELLS // len(fingerprints), 1)
    left_parts, right_parts, num_pairs = [], [], 0
    for start in range(0, len(fingerprints), strip_rows):
        distances = np.bitwise_count(
            high[start : start + strip_rows, None] ^ high[start:]
        )
        distances += np.bitwise_count(
            low[start : start + strip_rows, None] ^ low[start:]
        )
        left, right = np.divmod(
            np.flatnonzero(distances <= max_distance), len(fingerprints) - start
        )
        upper_triangle = left < right
        left_parts.append(start + left[upper_triangle])
        right_parts.append(start + right[upper_triangle])
        num_pairs += len(left_parts[-1])
        if num_pairs > _PAIRS_PER_MEMBER * len(fingerprints):
            return np.arange(len(fingerprints)), _label_fingerprint_components(
                fingerprints, max_distance
            )
    return np.concatenate(left_parts), np.concatenate(right_parts)


def _label_fingerprint_components(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    return label_components(
        len(fingerprints),
        lambda i, others: hamming_distances(fingerprints[others], fingerprints[i])
        <= max_distance,
    )
