"""Whitespace tokenization of texts into words.

A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import mix64, lengths_to_offsets, concat_ranges

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: `ids` index `distinct` in text order, and `lengths` counts words per text."""

    distinct: pa.StringArray
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split texts on whitespace. `texts` must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = (
            parts.values if is_word.all() else parts.values.filter(is_word)
        ).dictionary_encode()
        lengths = np.diff(lengths_to_offsets(is_word)[parts.offsets.to_numpy()])
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def as_strings(texts: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of Python strings."""
    return texts.to_numpy(zero_copy_only=False)


def hash_words(
    texts: pa.StringArray, lower: Callable = pc.utf8_lower
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercased word, flattened in text order, and the word count of each text.

    Reads the text buffer directly in 8-byte chunks, which is several times faster than materializing strings.
    """
    delimited = pc.binary_join_element_wise(lower(texts).cast(pa.string()), "", " ")
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    buffer = np.pad(
        np.frombuffer(delimited.buffers()[2], np.uint8, offsets[-1]),
        (0, 8),
        constant_values=ord(" "),
    )
    is_whitespace = (buffer == ord(" ")) | (
        (buffer >= ord("\t")) & (buffer <= ord("\r"))
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
    )
    uint64_view = np.ndarray(offsets[-1], "<u8", buffer, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = 8 * np.maximum(8 - remaining, 0)
        return mix64(
            (uint64_view[positions] << unused_bits.view(np.uint64))
            ^ mix64(remaining.view(np.uint64))
        )

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunk_counts)
    positions = starts[word_indices] + 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes, word_indices, hash_chunks(positions, ends[word_indices] - positions)
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def translate_code_points(
    codes: np.ndarray, translate: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points to integers, calling `translate` once for each distinct character."""
    lookup = np.bincount(codes)
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [translate(chr(code)) for code in unique_codes]
    return lookup.astype(dtype)[codes]
