"""Check whether two strings are within a given Levenshtein distance of each other."""

from __future__ import annotations

from collections import defaultdict

_ANCHOR_LENGTH = 12


def are_similar(first: str, second: str, threshold: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``threshold``."""
    max_distance = int((1 - threshold) * max(len(first), len(second)) + 1e-9)
    if abs(len(first) - len(second)) > max_distance:
        return False
    if _word_alignment_bound(first, second) <= max_distance:
        return True
    first, second = _strip_common_affixes(first, second)
    return (
        max(len(first), len(second)) <= max_distance
        or _upper_bound(first, second) <= max_distance
        or edit_distance(first, second) <= max_distance
    )


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks = defaultdict(int)
    for position, char in enumerate(first):
        char_masks[char] |= 1 << position
    column_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = column_mask, 0
    for char in second:
        matches = char_masks[char] | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _word_alignment_bound(first: str, second: str) -> int:
    """Return an upper bound from one greedy pass of word substitutions, deletions and insertions."""
    first_words = first.split(" ")
    second_words = second.split(" ")
    cost = 0
    while first_words and second_words:
        if first_words[-1] == second_words[-1]:
            del first_words[-1], second_words[-1]
        elif first_words[-2:-1] == second_words[-1:]:
            cost += len(first_words.pop()) + 1
        elif second_words[-2:-1] == first_words[-1:]:
            cost += len(second_words.pop()) + 1
        else:
            cost += max(len(first_words.pop()), len(second_words.pop()))
    return cost + sum(len(word) + 1 for word in first_words + second_words)


def _upper_bound(first: str, second: str) -> int:
    """Return an upper bound by aligning on common substrings, which is fast for near-duplicates."""
    first, second = _strip_common_affixes(first, second)
    search_radius = abs(len(first) - len(second)) + len(first) // 16 + _ANCHOR_LENGTH
    if min(len(first), len(second)) >= 2 * _ANCHOR_LENGTH:
        for anchor_pos in (len(first) // 2, len(first) // 3, len(first) // 4):
            anchor = first[anchor_pos : anchor_pos + _ANCHOR_LENGTH]
            match_pos = second.find(
                anchor,
                max(anchor_pos - search_radius, 0),
                anchor_pos + search_radius + _ANCHOR_LENGTH,
            )
            if match_pos >= 0:
                prefix_cost = _upper_bound(first[:anchor_pos], second[:match_pos])
                return prefix_cost + _upper_bound(
                    first[anchor_pos:], second[match_pos:]
                )
    return max(len(first), len(second))


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from both strings."""
    for _ in range(2):
        low, high = 0, min(len(first), len(second))
        while low < high:
            mid = (low + high + 1) // 2
            if first[low:mid] == second[low:mid]:
                low = mid
            else:
                high = mid - 1
        first = first[low:][::-1]
        second = second[low:][::-1]
    return first, second
