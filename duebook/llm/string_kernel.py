"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and a support vector machine that uses it.

Two words are similar if they share a three-letter subsequence, contiguous or not; every skipped letter
multiplies an occurrence's weight by `DECAY`. This keeps "stuxpid" and "stupidd" close to "stupid".
The SVM is fitted in the span of a set of landmark words (the Nyström method: Williams and Seeger, 2001).

Each word is encoded as a row of `WIDTH` bytes: a boundary, its letters, a boundary and zero padding. Longer
words are split into several overlapping rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.arrays import to_code_points, lengths_to_offsets, concat_ranges
from duebook.llm.words import as_strings, translate_code_points

DECAY = 0.8
WIDTH, STRIDE = 16, 4
NOTHING, BOUNDARY = 0, 1
LETTER_BITS = 7
NUM_SUBSEQUENCES = 1 << 3 * LETTER_BITS
ASCII_ALPHANUMERICS = digits + ascii_lowercase

# Approximate limit on the number of elements in each intermediate array.
MAX_CELLS_IN_MEMORY = 1 << 16


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word rows, the row index of each occurrence, and the occurrence count per text.

    Case and punctuation are ignored, and letters that are s p a c e d out are merged into one word.
    """
    padded_texts = [text + " " for text in as_strings(pc.utf8_lower(texts))]
    letters = translate_code_points(
        to_code_points(" " + "".join(padded_texts)), _letter_code, np.uint8
    )
    text_starts = lengths_to_offsets([len(text) for text in padded_texts])
    letters, text_starts = _delete_positions(
        np.flatnonzero(letters == NOTHING), letters, text_starts
    )
    boundaries = np.flatnonzero(letters == BOUNDARY)
    is_single_letter = np.diff(boundaries) == 2
    inner_boundaries = np.setdiff1d(
        boundaries[1:-1][is_single_letter[:-1] & is_single_letter[1:]], text_starts
    )
    letters, text_starts = _delete_positions(inner_boundaries, letters, text_starts)

    boundaries = np.flatnonzero(letters == BOUNDARY)
    span_lengths = np.diff(boundaries) + 1
    row_counts = np.where(
        span_lengths > 2, 1 + np.maximum(-((WIDTH - span_lengths) // STRIDE), 0), 0
    )
    offsets = concat_ranges(0, row_counts) * STRIDE
    starts = np.repeat(boundaries[:-1], row_counts) + offsets
    lengths = np.repeat(span_lengths, row_counts) - offsets
    rows = sliding_window_view(np.pad(letters, (0, WIDTH)), WIDTH)[starts]
    rows *= np.tri(WIDTH + 1, WIDTH, -1, np.uint8).take(lengths, axis=0, mode="clip")
    encoded = rows_to_arrow(rows).dictionary_encode()
    rows_per_text = np.diff(np.searchsorted(starts, text_starts))
    return (
        rows_from_arrow(encoded.dictionary),
        encoded.indices.to_numpy(),
        rows_per_text,
    )


def rows_to_arrow(rows: np.ndarray) -> pa.Array:
    """Convert word rows to a fixed-size binary Arrow array."""
    return pa.Array.from_buffers(
        pa.binary(WIDTH), len(rows), [None, pa.py_buffer(rows.tobytes())]
    )


def rows_from_arrow(values: pa.Array) -> np.ndarray:
    """Convert a binary Arrow array to word rows. Inverse of `rows_to_arrow`."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8).reshape(-1, WIDTH)


def kernel_matrix(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the normalised kernel, from 0 to 1, between each word and each landmark."""
    landmark_indices, subsequences, weights = _extract_features(landmarks)
    vocabulary, feature_indices = np.unique(subsequences, return_inverse=True)
    row_lookup = np.full(NUM_SUBSEQUENCES, len(vocabulary), np.int32)
    row_lookup[vocabulary] = np.arange(len(vocabulary))
    landmark_features = np.zeros((len(vocabulary) + 1, len(landmarks)), np.float32)
    np.add.at(landmark_features, (feature_indices, landmark_indices), weights)
    result = np.empty((len(words), len(landmarks)), np.float32)
    for word_indices, subsequences, weights, norms in _iter_length_batches(words):
        for word_index, rows, norm in zip(
            word_indices, row_lookup[subsequences].T, norms
        ):
            result[word_index] = weights @ landmark_features.take(rows, axis=0) / norm
    return result


@dataclass
class KernelMachine:
    """A kernel SVM. A word's margin is `bias` plus the coefficient-weighted sum of its kernel with each landmark."""

    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        words: np.ndarray,
        signs: np.ndarray,
        costs: np.ndarray,
        landmarks: np.ndarray,
    ) -> "KernelMachine":
        """Minimise the squared hinge loss, weighted by each word's cost, by Newton's method (Chapelle, 2007)."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
            eigenvalues[eigenvalues > 1e-3]
        )
        features = np.pad(
            kernel_matrix(words, landmarks) @ whitening,
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        support = np.ones(len(words), bool)
        for _ in range(50):
            weighted = features[support].T * costs[support].astype(np.float32)
            solution = np.linalg.solve(
                weighted @ features[support] + np.eye(len(weighted)),
                weighted @ signs[support],
            )
            prev_support = support
            support = signs * (features @ solution.astype(np.float32)) < 1
            if (support == prev_support).all():
                break
        return cls(landmarks, whitening @ solution[:-1], float(solution[-1]))

    def margins(self, words: np.ndarray) -> np.ndarray:
        """Return each word's margin. Weights are pre-summed per subsequence, so more landmarks add no scoring cost."""
        result = np.empty(len(words))
        for word_indices, subsequences, weights, norms in _iter_length_batches(words):
            result[word_indices] = (
                weights @ self._subsequence_weights.take(subsequences) / norms
            )
        return result + self.bias

    @cached_property
    def _subsequence_weights(self) -> np.ndarray:
        table = np.zeros(NUM_SUBSEQUENCES)
        if len(self.landmarks):
            landmark_indices, subsequences, weights = _extract_features(self.landmarks)
            np.add.at(
                table, subsequences, weights * self.coefficients[landmark_indices]
            )
        return table


def _letter_code(character: str) -> int:
    """Encode a character. Non-ASCII letters share the spare codes; adjacent code points never collide."""
    if not character.isalnum():
        return BOUNDARY if character.isspace() else NOTHING
    first_spare_code = BOUNDARY + 1 + len(ASCII_ALPHANUMERICS)
    if character in ASCII_ALPHANUMERICS:
        return BOUNDARY + 1 + ASCII_ALPHANUMERICS.index(character)
    return first_spare_code + ord(character) % ((1 << LETTER_BITS) - first_spare_code)


def _delete_positions(
    positions: np.ndarray, letters: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(letters, positions), starts - np.searchsorted(positions, starts)


def _extract_features(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the word index, subsequence code and normalised weight of every subsequence occurrence."""
    batches = [
        [
            column.ravel()
            for column in np.broadcast_arrays(
                word_indices, subsequences, weights[:, None] / norms
            )
        ]
        for word_indices, subsequences, weights, norms in _iter_length_batches(words)
    ]
    return tuple(np.concatenate(column) for column in zip(*batches))


def _iter_length_batches(words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the word indices, subsequence codes, gap weights and norms for batches of equal-length words."""
    lengths = np.count_nonzero(words, axis=1)
    for length in np.unique(lengths).tolist():
        (first, second, third), weights, pair_decay = _position_triples(length)
        bucket = np.flatnonzero(lengths == length)
        batch_size = MAX_CELLS_IN_MEMORY // max(len(weights), length**2)
        for word_indices in np.split(
            bucket, range(batch_size, len(bucket), batch_size)
        ):
            letters = np.ascontiguousarray(words[word_indices, :length].T, np.int64)
            subsequences = (letters << 2 * LETTER_BITS)[first]
            subsequences += (letters << LETTER_BITS)[second]
            subsequences += letters[third]
            # The self-kernel sums, over matching middle letters, the weighted matches before times those after.
            matches = (
                (letters[:, None] == letters).reshape(length**2, -1).astype(np.float32)
            )
            squared_norms = np.einsum(
                "pn,pn,pn->n", matches, pair_decay @ matches, pair_decay.T @ matches
            )
            yield word_indices, subsequences, weights, np.sqrt(squared_norms)


@cache
def _position_triples(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all ascending position triples in a word, their weights, and the decay between any two position pairs."""
    triples = np.array(list(combinations(range(length), 3))).T
    decay = np.tril(
        DECAY ** (np.arange(length)[:, None] - np.arange(length) - 1.0), -1
    ).astype(np.float32)
    return (
        triples,
        (DECAY ** (triples[2] - triples[0] - 2)).astype(np.float32),
        np.kron(decay, decay),
    )
