"""SentencePiece vocabulary loading and segmentation lattice construction."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from duebook.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from duebook.llm.words import as_strings

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
CODE_BITS = 21

# A private-use character that appears in no piece, so nothing merges across it.
NO_PIECE_SENTINEL = "\U0010fffd"

# Low bits per character used to index the character-pair table. A collision only makes a unit longer than necessary.
PAIR_BITS = 10


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of texts, with each matching piece as an edge between positions.

    Texts are split into units at boundaries that no piece can span, and each distinct unit has one node per
    prefix. Node `levels[n] + unit` is that unit's prefix of n characters, so dynamic programming can process
    all units at once, level by level. A node's incoming edges range from `first_edge[node]` up to
    `first_edge[node + 1]`, longest piece first; the last edge covers a single character.
    """

    codes: np.ndarray
    text_lengths: np.ndarray
    units: np.ndarray
    unit_lengths: np.ndarray
    levels: np.ndarray
    first_edge: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray


class PieceModel:
    """Vocabulary loaded from a SentencePiece model file, by default `DEFAULT_MODEL` under `TOKENIZER_DIR`.

    The model must be lossless: it leaves text unchanged apart from a leading space, and uses byte fallback
    for unknown characters. Otherwise `ValueError` is raised.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_file=str(path)
        )
        probe = f" ﬁ  A\t{NO_PIECE_SENTINEL} "
        if (
            processor.decode(processor.encode(probe)) != probe
            or processor.encode("a", out_type=str)[0][0] != SPACE_MARK
        ):
            raise ValueError(
                f"{path} is not a lossless model with a leading space and byte fallback"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.spellings = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else processor.id_to_piece(piece).replace(SPACE_MARK, " ")
            )
            for piece in range(len(processor))
        ]
        self.unknown = processor.unk_id()
        # Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces.
        self.scores = np.array(
            [processor.get_score(piece) for piece in range(len(processor))]
        )
        self.is_bpe = bool((self.scores == np.round(self.scores)).all())
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.lengths = np.array([len(piece_text) or 1 for piece_text in self.spellings])

        # Trie of piece strings: transition s leads to state s + 1, and state 0 is the root (the empty string).
        text_to_piece = {
            piece_text: piece for piece, piece_text in enumerate(self.spellings)
        }
        prefixes = sorted(
            {
                piece_text[:length]
                for piece_text in text_to_piece
                for length in range(len(piece_text) + 1)
            }
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [
                prefix_to_state[prefix[:-1]] << CODE_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_after = np.array(
            [text_to_piece.get(prefix, -1) for prefix in prefixes[1:]], np.int32
        )

        bigram_codes = to_code_points(
            "".join(prefix[-2:] for prefix in prefixes if len(prefix) > 1)
        )
        self._joinable = np.zeros(1 << 2 * PAIR_BITS, bool)
        self._joinable[_pair_slots(bigram_codes)[::2]] = True

    def lattice(self, texts: pa.StringArray) -> Lattice:
        """Build the segmentation lattice, prepending a space to each non-empty text."""
        prefixed = [text and " " + text for text in as_strings(texts)]
        codes = to_code_points("".join(prefixed))
        text_lengths = np.array([len(text) for text in prefixed])
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_pair_slots(codes)]
        is_boundary[lengths_to_offsets(text_lengths)] = True
        boundaries = np.flatnonzero(is_boundary)
        units, starts, lengths = _deduplicate_units(codes, boundaries)

        levels = lengths_to_offsets(
            np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        )
        depths = concat_ranges(0, lengths)
        start_nodes = levels[depths] + parent_indices(lengths)
        end_nodes = levels[depths + 1] + parent_indices(lengths)
        matches = list(
            self._occurrences(
                codes[concat_ranges(starts, lengths)],
                np.repeat(lengths, lengths) - depths,
            )
        )
        targets = [
            end_nodes[positions + offset]
            for offset, (positions, _) in enumerate(matches)
        ]
        first_edge = lengths_to_offsets(
            np.bincount(np.concatenate(targets), minlength=levels[-1])
        )
        sources, pieces = np.empty((2, first_edge[-1]), np.int32)
        write_offsets = first_edge[1:].copy()
        for (positions, matched_pieces), nodes in zip(matches, targets):
            write_offsets[nodes] = slots = write_offsets[nodes] - 1
            sources[slots], pieces[slots] = start_nodes[positions], matched_pieces
        return Lattice(
            codes,
            text_lengths,
            units,
            np.diff(boundaries),
            levels,
            first_edge,
            sources,
            pieces,
        )

    def _occurrences(
        self, codes: np.ndarray, remaining_chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of matching pieces for each length 1, 2, ..."""
        positions, length = np.arange(len(codes)), 1
        transitions = self._steps.get_indexer(codes.astype(np.int64))
        yield positions, np.where(
            (transitions < 0) | (self._piece_after[transitions] < 0),
            self.unknown,
            self._piece_after[transitions],
        )
        while len(
            active := np.flatnonzero(
                (transitions >= 0) & (remaining_chars[positions] > length)
            )
        ):
            positions = positions[active]
            transitions = self._steps.get_indexer(
                (transitions[active] + 1) << CODE_BITS | codes[positions + length]
            )
            matched = np.flatnonzero(
                (transitions >= 0) & (self._piece_after[transitions] >= 0)
            )
            yield positions[matched], self._piece_after[transitions[matched]]
            length += 1


def utf8_widths(codes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return np.searchsorted([0, 0x80, 0x800, 0x10000], codes, side="right")


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    low_bits = codes & ((1 << PAIR_BITS) - 1)
    return low_bits[:-1] << PAIR_BITS | low_bits[1:]


def _deduplicate_units(
    codes: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unit's id (assigned longest first), plus a start offset and length for each distinct unit."""
    buffers = [None, pa.py_buffer(boundaries * codes.itemsize), pa.py_buffer(codes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    unit_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[unit_ids] = np.arange(len(unit_ids))
    lengths = np.diff(boundaries)[representatives]
    order = np.argsort(-lengths)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks[unit_ids], boundaries[representatives[order]], lengths[order]
