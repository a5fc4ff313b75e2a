"""Exact BPE token counts for every prefix of a text, for truncation and token budgeting without re-encoding.

Truncating a text changes its last tokens, and a longer prefix may even have fewer tokens, so these counts can't be
derived from a single encoding. However, a piece sequence is a valid BPE encoding if and only if every adjacent pair
is the encoding of its own text (Berglund and van der Merwe, 2023). Exactly one piece can therefore end a prefix: the
one compatible with the last piece of the preceding prefix. The token count is that shorter prefix's count plus one.
"""

from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from duebook.llm.batches import with_batch_columns, sanitized_text
from duebook.llm.pieces import (
    NO_PIECE_SENTINEL,
    SPACE_MARK,
    Lattice,
    PieceModel,
    utf8_widths,
)

MAX_CACHED_PAIRS = 1 << 18

# Lattice levels with fewer nodes than this are faster in a scalar loop. Only unusually long words reach them.
NARROW_LEVEL = 32


def count_prefix_tokens(
    documents: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Add `prefix_tokens`, whose element n is the token count of the text's first n characters, and `n_tokens`.

    Counts match the SentencePiece library for a BPE model, excluding BOS and EOS tokens.
    A null or empty text gives `[0]`.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        PrefixCounter(PieceModel(model_path))
    )

    def count_batch(text: pa.Array) -> dict:
        return {"prefix_tokens": broadcast_counter.value.counts(text)}

    counts = with_batch_columns(
        documents, count_batch, "prefix_tokens array<int>", text=sanitized_text()
    )
    return counts.withColumn("n_tokens", F.element_at("prefix_tokens", -1).cast("long"))


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first `num_chars` characters in `prefix_tokens`, clamping to the text length."""
    return F.get(
        "prefix_tokens",
        F.least(F.lit(num_chars), F.size("prefix_tokens") - 1).cast("int"),
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens. A negative budget is treated as 0.

    Requires the columns added by `count_prefix_tokens`.
    """
    budget = F.greatest(F.lit(budget), F.lit(0))
    position_from_end = F.array_position(
        F.transform(F.reverse("prefix_tokens"), lambda count: count <= budget), True
    )
    return F.size("prefix_tokens") - F.when(F.col("n_tokens") <= budget, 1).otherwise(
        position_from_end
    )


def truncate_to_tokens(budget: Column | int) -> Column:
    """Return the longest prefix with at most `budget` tokens. Requires the columns added by `count_prefix_tokens`."""
    return F.left(sanitized_text(), max_prefix_length(budget).cast("int"))


class PrefixCounter:
    """Counts prefix tokens by dynamic programming over a batch's lattice, with an LRU cache of piece compatibility."""

    def __init__(self, model: PieceModel):
        if not model.is_bpe:
            raise ValueError("Prefix counts need a BPE model")
        self.model = model

    def counts(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token count of every prefix of each text, from the empty prefix to the full text."""
        lattice = self.model.lattice(pc.replace_substring(texts, SPACE_MARK, " "))
        last_pieces, node_counts = self._solve(lattice)
        nodes = lattice.levels[concat_ranges(1, lattice.unit_lengths)] + np.repeat(
            lattice.units, lattice.unit_lengths
        )
        unit_counts = node_counts[nodes]
        unit_starts = lengths_to_offsets(lattice.unit_lengths)[:-1]
        deltas = np.diff(unit_counts, prepend=np.int32(0))
        deltas[unit_starts] = unit_counts[unit_starts]
        unknown_indices = np.flatnonzero((last_pieces == self.model.unknown)[nodes])
        deltas[unknown_indices] += utf8_widths(lattice.codes[unknown_indices]) - 1

        totals = lengths_to_offsets(deltas)
        starts = lengths_to_offsets(lattice.text_lengths)[:-1]
        counts = (totals[1:] - np.repeat(totals[starts], lattice.text_lengths)).astype(
            np.int32
        )
        # The leading space's position represents the empty prefix, which has no tokens.
        is_empty = lattice.text_lengths == 0
        counts[starts[~is_empty]] = 0
        return to_list_array(
            np.insert(counts, starts[is_empty], 0), lattice.text_lengths + is_empty
        )

    def _solve(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece and the piece count for the unit prefix ending at each node."""
        first_edge = lattice.first_edge
        sources = lattice.sources
        pieces = lattice.pieces
        last_pieces = np.full(lattice.levels[-1], self.model.unknown)
        counts = np.zeros(lattice.levels[-1], np.int32)
        wide_levels = lattice.levels[
            1 : 2 + np.count_nonzero(np.diff(lattice.levels[1:]) >= NARROW_LEVEL)
        ]
        for start, end in pairwise(wide_levels):
            edges = first_edge[start:end].copy()
            last_edge = first_edge[start + 1 : end + 1] - 1
            pending = np.flatnonzero(edges < last_edge)
            while len(pending):
                pair_ids, pairs = pd.factorize(
                    last_pieces[sources[edges[pending]]] << 32 | pieces[edges[pending]]
                )
                pending = pending[
                    ~np.fromiter(map(self._are_neighbours, pairs.tolist()), bool)[
                        pair_ids
                    ]
                ]
                edges[pending] += 1
                pending = pending[edges[pending] < last_edge[pending]]
            last_pieces[start:end], counts[start:end] = (
                pieces[edges],
                counts[sources[edges]] + 1,
            )
        for node in range(wide_levels[-1], len(last_pieces)):
            edge = first_edge.item(node)
            last_edge = first_edge.item(node + 1) - 1
            while edge < last_edge and not self._are_neighbours(
                last_pieces.item(sources[edge]) << 32 | pieces.item(edge)
            ):
                edge += 1
            last_pieces[node], counts[node] = pieces[edge], counts[sources[edge]] + 1
        return last_pieces, counts

    @cached_property
    def _are_neighbours(self) -> Callable[[int], bool]:
        """Cached check that two pieces, packed into one integer, stay unmerged when encoded together.

        The unknown piece also represents the absence of a piece.
        """
        tokenizer = self.model.library
        piece_strings = self.model.spellings

        @lru_cache(MAX_CACHED_PAIRS)
        def is_valid_pair(pair: int) -> bool:
            left, right = divmod(pair, 1 << 32)
            return (
                tokenizer.encode(
                    NO_PIECE_SENTINEL + piece_strings[left] + piece_strings[right]
                )[-1]
                == right
            )

        return is_valid_pair
