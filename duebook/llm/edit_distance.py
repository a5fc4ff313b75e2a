"""Myers' bit-parallel algorithm (1999) for the minimum edit distance between a pattern and any substring of a text.

Each column of the dynamic-programming table is encoded as two bit vectors, marking its positive and negative
vertical deltas. The same code runs on Python integers, for one pattern of any length, and on arrays of 64-bit
words, for many short patterns at once.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def build_match_masks(pattern: Sequence) -> dict:
    """Map each symbol in the pattern to a bitmask of its positions."""
    masks = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def iter_edit_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """Given a match mask per text position, yield the minimum edit distance of any substring ending there."""
    top_bit = pattern_length - 1
    row_mask = ((1 << top_bit) - 1) << 1 | 1
    vertical_pos = row_mask
    vertical_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance + (horizontal_pos >> top_bit & 1) - (horizontal_neg >> top_bit & 1)
        )
        horizontal_pos = horizontal_pos << 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & row_mask
        vertical_neg = diagonal_zero & horizontal_pos & row_mask
        yield distance


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty pattern and any substring of the text."""
    if pattern in text:
        return 0
    masks = build_match_masks(pattern)
    return min(
        iter_edit_distances((masks.get(symbol, 0) for symbol in text), len(pattern)),
        default=len(pattern),
    )
