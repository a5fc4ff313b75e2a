"""Sampled SentencePiece segmentations for subword regularization (Kudo, 2018), and lossless decoding.

A segmentation is sampled with probability proportional to the product of its pieces' probabilities, each raised
to the power `alpha`. A forward pass sums over all segmentations of every prefix, and a backward pass then
samples one piece at a time. Each random draw is a hash of the row's key and the position, so results are
deterministic across partitions, batches and retries.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    from_code_points,
    hash_to_uniform,
)
from duebook.llm.batches import with_batch_columns, sanitized_text
from duebook.llm.pieces import Lattice, PieceModel, utf8_widths
from duebook.llm.words import as_strings


def sample_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of each full text. Use a different `seed` for each epoch.

    An `alpha` of 0 samples uniformly; a large value almost always gives the most likely segmentation.
    A null or empty text has no pieces. Rows with the same key (including null) and the same text get the
    same pieces. Out-of-vocabulary characters and literal U+2581 whitespace markers use byte fallback.
    With `verify`, also add `lossless`, which indicates whether the pieces decode back to the text.
    """
    model = PieceModel(model_path)
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model, alpha * log_probabilities(model), _bytes_of(model))
    )

    def sample_batch(text: pa.Array, row_seed: pa.Array) -> dict:
        model, log_weights, piece_bytes = model_bc.value
        lattice = model.lattice(text)
        piece_by_end = _sample_backward(
            lattice,
            _compute_edge_probabilities(lattice, log_weights),
            model.lengths,
            row_seed.to_numpy(),
        )
        piece_ids = _build_piece_lists(model, lattice, piece_by_end)
        return {
            "piece_ids": piece_ids,
            "lossless": (
                pc.equal(_decode_batch(piece_ids, piece_bytes), text)
                if verify
                else None
            ),
        }

    row_seed = F.xxhash64(F.lit(seed).cast("long"), F.col(key_col).cast("string"))
    schema = (
        "piece_ids array<int>, lossless boolean" if verify else "piece_ids array<int>"
    )
    return with_batch_columns(
        documents, sample_batch, schema, text=sanitized_text(), row_seed=row_seed
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `piece_ids`.

    Null lists, null ids and control pieces decode to empty strings, and invalid UTF-8 becomes U+FFFD.
    An id outside the vocabulary fails the job, since it indicates a model mismatch.
    """
    piece_bytes = _bytes_of(PieceModel(model_path))

    def decode(piece_ids: pa.Array) -> dict:
        return {"decoded": _decode_batch(piece_ids, piece_bytes)}

    return with_batch_columns(
        df, decode, "decoded string", piece_ids=F.col("piece_ids")
    )


def log_probabilities(model: PieceModel) -> np.ndarray:
    """Return each piece's natural log-probability. BPE models have none, so estimate it from rank by Zipf's law."""
    if not model.is_bpe:
        return model.scores
    zipf_weights = 1 / np.arange(1, len(model.scores) + 1)
    return np.log(zipf_weights / zipf_weights.sum())


def _bytes_of(model: PieceModel) -> pa.BinaryArray:
    """Return the UTF-8 bytes of each piece."""
    piece_bytes = [piece_text.encode() for piece_text in model.spellings]
    for byte, piece_id in enumerate(model.byte_pieces):
        piece_bytes[piece_id] = bytes([byte])
    return pa.array(piece_bytes, pa.binary())


def _decode_batch(
    piece_ids: pa.ListArray, piece_bytes: pa.BinaryArray
) -> pa.StringArray:
    lengths = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
    joined = pc.binary_join(
        to_list_array(piece_bytes.take(piece_ids.flatten()).fill_null(b""), lengths),
        b"",
    )
    return pa.array(
        [
            text.removeprefix(b" ").decode(errors="replace")
            for text in as_strings(joined)
        ],
        pa.string(),
    )


def _compute_edge_probabilities(
    lattice: Lattice, log_weights: np.ndarray
) -> np.ndarray:
    """Compute each edge's probability, conditional on its target node, by forward filtering."""
    first_edge = lattice.first_edge
    node_scores = np.zeros(lattice.levels[-1])
    edge_scores = log_weights[lattice.pieces]
    for start, end in pairwise(lattice.levels[1:].tolist()):
        edges = slice(first_edge[start], first_edge[end])
        edge_scores[edges] += node_scores[lattice.sources[edges]]
        node_scores[start:end] = np.logaddexp.reduceat(
            edge_scores[edges], first_edge[start:end] - edges.start
        )
    return np.exp(edge_scores - np.repeat(node_scores, np.diff(first_edge)))


def _sample_backward(
    lattice: Lattice,
    edge_probs: np.ndarray,
    piece_lengths: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Run backward sampling on all units at once, returning the piece that ends at each character, or -1."""
    # A node's last edge absorbs any probability mass left over from rounding.
    edge_probs[lattice.first_edge[lattice.levels[1] + 1 :] - 1] = np.inf
    text_starts = lengths_to_offsets(lattice.text_lengths)
    positions = np.cumsum(lattice.unit_lengths) - 1
    stream_seeds = (seeds - text_starts[:-1])[
        np.searchsorted(text_starts, positions, side="right") - 1
    ]
    nodes = lattice.levels[lattice.unit_lengths] + lattice.units
    piece_by_end = np.full(len(lattice.codes), -1, np.int32)
    while len(nodes):
        edges = lattice.first_edge[nodes]
        draws = hash_to_uniform(mix64(stream_seeds + positions)) - edge_probs[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] += 1
            draws[pending] -= edge_probs[edges[pending]]
            pending = pending[draws[pending] >= 0]
        piece_by_end[positions] = pieces = lattice.pieces[edges]
        nodes = lattice.sources[edges]
        active = np.flatnonzero(nodes >= lattice.levels[1])
        nodes = nodes[active]
        stream_seeds = stream_seeds[active]
        positions = positions[active] - piece_lengths[pieces[active]]
    return piece_by_end


def _build_piece_lists(
    model: PieceModel, lattice: Lattice, piece_by_end: np.ndarray
) -> pa.ListArray:
    """Return each text's piece ids in order, using byte fallback for unknown characters."""
    positions = np.flatnonzero(piece_by_end >= 0)
    pieces = piece_by_end[positions]
    unknown = np.flatnonzero(pieces == model.unknown)
    code_points = lattice.codes[positions[unknown]]
    widths = np.ones(len(pieces), np.int64)
    widths[unknown] = utf8_widths(code_points)
    pieces = np.repeat(pieces, widths)
    pieces[pieces == model.unknown] = model.byte_pieces[
        np.frombuffer(from_code_points(code_points).encode(), np.uint8)
    ]
    return to_list_array(
        pieces,
        np.diff(
            lengths_to_offsets(widths)[
                np.searchsorted(positions, lengths_to_offsets(lattice.text_lengths))
            ]
        ),
    )
