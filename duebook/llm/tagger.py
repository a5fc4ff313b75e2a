"""A character-level bidirectional LSTM with a CRF output layer (Huang, Xu and Yu, 2015), in NumPy.

Tags follow the BIO scheme: 0 is outside any span, and span type k has begin tag 2k + 1 and inside tag 2k + 2. Arrays
have shape (position, ..., window), so each time step is one matrix product over both directions and many windows.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.arrays import to_code_points, lengths_to_offsets, concat_ranges

OUTSIDE_TAG = 0
PADDING = ord(" ")

# Each ASCII character is a symbol, and all other characters share the last one.
NUM_SYMBOLS = 129

# Texts are processed in sliding windows with this stride and overlap.
STRIDE, OVERLAP = 224, 32
WINDOWS_PER_BATCH = 384

# Learning rate multipliers for embeddings, gates, outputs and transitions. A lower rate for transitions makes the
# LSTM confident on its own, which leaves few positions to decode in plain text.
LEARNING_RATE_SCALES = (1, 1, 1, 0.4)


def encode_and_pad(texts: Sequence[str], stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one symbol array, padded so that no window spans two texts, and their start offsets."""
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(-(-(lengths + OVERLAP) // stride) * stride) + OVERLAP
    symbols = np.full(offsets[-1], PADDING, np.uint8)
    symbols[concat_ranges(offsets[:-1], lengths)] = np.minimum(
        to_code_points("".join(texts)), NUM_SYMBOLS - 1
    )
    return symbols, offsets[:-1]


class Tagger:
    """A BiLSTM-CRF tagger for `kinds` span types. An untrained tagger predicts no spans."""

    def __init__(self, kinds: int, hidden: int = 12, embedding: int = 8, seed: int = 0):
        self.hidden = hidden
        self.embedding = embedding
        self._random = np.random.default_rng(seed)
        n_tags = 2 * kinds + 1
        input_size = embedding + hidden + 1
        # Initialise embeddings similarly within digits, uppercase and lowercase, so learning generalises per class.
        characters = [*map(chr, range(NUM_SYMBOLS - 1)), "a"]
        char_classes = [
            ord(
                "0"
                if c.isdigit()
                else "A" if c.isupper() else "a" if c.islower() else c
            )
            for c in characters
        ]
        embeddings = self._normal(1, embedding, NUM_SYMBOLS)[
            :, char_classes
        ] + self._normal(0.3, embedding, NUM_SYMBOLS)
        # The last input to the gates and output layer is a constant 1 for the bias. Forget gate biases start positive.
        gate_weights = self._normal(0.5 * input_size**-0.5, 4, 2, hidden, input_size)
        output_weights = self._normal(0.05, 2, n_tags, hidden + 1)
        gate_weights[1, :, :, -1] = 0.5
        output_weights[:, OUTSIDE_TAG, -1] = 2
        self.parameters = (
            embeddings,
            gate_weights,
            output_weights,
            np.zeros((n_tags, n_tags), np.float32),
        )

    def train(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch_size: int = 48,
        learning_rate: float = 0.02,
    ) -> None:
        """Maximise the likelihood of the tags, one window per row, using Adam with learning rate decay."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(symbols), size=batch_size)
            _, grads = self.loss_and_slopes(
                symbols[batch_indices].T, tags[batch_indices].T
            )
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
            step_size = (
                learning_rate
                * min(1, 3 * (1 - (step - 1) / steps))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, (exp_avg, exp_avg_sq), lr_scale in zip(
                self.parameters, grads, moments, LEARNING_RATE_SCALES
            ):
                clipped_grad = grad / max(grad_norm, batch_size)
                exp_avg += 0.1 * (clipped_grad - exp_avg)
                exp_avg_sq += 0.01 * (clipped_grad**2 - exp_avg_sq)
                param -= lr_scale * step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def spans(self, texts: Sequence[str]) -> list[tuple[int, int, int, int]]:
        """Return the spans in each text's best tag sequence as (text index, start, end, span type).

        Tag scores are linearly blended where windows overlap, and each text is then decoded as a whole.
        """
        symbols, text_starts = encode_and_pad(texts, STRIDE)
        scores = self._blended_scores(symbols)
        transitions = self.parameters[-1]
        positions = find_span_candidates(scores, transitions)
        text_indices = np.searchsorted(text_starts, positions, side="right") - 1
        in_text = (text_indices >= 0) & (
            positions - text_starts[text_indices]
            < np.array([len(text) for text in texts])[text_indices]
        )
        positions = positions[in_text]
        text_indices = text_indices[in_text]
        is_segment_start = np.diff(positions, prepend=-2) > 1
        tags = viterbi_decode(
            scores[positions % STRIDE, :, positions // STRIDE],
            np.flatnonzero(is_segment_start),
            transitions,
        )

        span_types = (tags - 1) // 2
        boundaries = np.flatnonzero(
            is_segment_start | (tags % 2 == 1) | (span_types != np.roll(span_types, 1))
        )
        run_starts = positions[boundaries] - text_starts[text_indices[boundaries]]
        runs = np.column_stack(
            [
                text_indices[boundaries],
                run_starts,
                run_starts + np.diff(boundaries, append=len(tags)),
                span_types[boundaries],
            ]
        )
        return [tuple(run) for run in runs[span_types[boundaries] >= 0].tolist()]

    def loss_and_slopes(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the negative log-likelihood of the tags, and its gradients by backpropagation through time."""
        embeddings, gate_weights, output_weights, transitions = self.parameters
        cache = []
        scores, inputs = self._forward(symbols, cache)
        loss, score_grads, transition_grads = _crf_loss(scores, tags, transitions)

        score_grads = np.stack([score_grads, score_grads[::-1]], axis=1)
        output_weight_grads = (score_grads @ inputs[1:, :, self.embedding :].mT).sum(
            axis=0
        )
        hidden_grads = output_weights[:, :, :-1].mT @ score_grads
        gate_grads = np.empty(
            (len(symbols), 4, 2, self.hidden, symbols.shape[1]), np.float32
        )
        input_grads = np.zeros_like(inputs)
        cell_grad = 0
        gate_weights_t = np.ascontiguousarray(gate_weights.mT)
        for position in reversed(range(len(symbols))):
            (
                (input_gate, forget_gate, output_gate, candidate),
                derivatives,
                prev_cell,
                cell_tanh,
            ) = cache[position]
            hidden_grad = (
                hidden_grads[position]
                + input_grads[position + 1, :, self.embedding : -1]
            )
            cell_grad = cell_grad + hidden_grad * output_gate * (
                1 - cell_tanh * cell_tanh
            )
            activation_grads = [
                cell_grad * candidate,
                cell_grad * prev_cell,
                hidden_grad * cell_tanh,
                2 * cell_grad * input_gate,
            ]
            np.multiply(activation_grads, derivatives, out=gate_grads[position])
            input_grads[position] = (gate_weights_t @ gate_grads[position]).sum(axis=0)
            cell_grad *= forget_gate

        embedded_grads = (
            input_grads[:-1, 0, : self.embedding]
            + input_grads[-2::-1, 1, : self.embedding]
        )
        embedding_table_grads = [
            np.bincount(symbols.ravel(), row.ravel(), NUM_SYMBOLS)
            for row in embedded_grads.swapaxes(0, 1)
        ]
        gate_weight_grads = (gate_grads @ inputs[:-1, None].mT).sum(axis=0)
        return loss, [
            np.array(embedding_table_grads),
            gate_weight_grads,
            output_weight_grads,
            transition_grads,
        ]

    def _forward(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tag scores and each step's input (embedding, state, 1). Save activations to `cache` for backprop."""
        embeddings, gate_weights, output_weights, _ = self.parameters
        inputs = np.empty(
            (len(symbols) + 1, 2, gate_weights.shape[-1], symbols.shape[1]), np.float32
        )
        embedded = embeddings.take(symbols, axis=1).swapaxes(0, 1)
        inputs[:-1, 0, : self.embedding], inputs[:-1, 1, : self.embedding] = (
            embedded,
            embedded[::-1],
        )
        inputs[0, :, self.embedding :], inputs[:, :, -1] = 0, 1
        cell = np.zeros((2, self.hidden, symbols.shape[1]), np.float32)
        for position in range(len(symbols)):
            activations = gate_weights @ inputs[position]
            np.tanh(activations, out=activations)
            derivatives = (
                None if cache is None else 0.5 - 0.5 * activations * activations
            )
            # The sigmoid is a shifted and scaled tanh, so one call covers all three gates and the cell candidate.
            sigmoid_gates = activations[:3]
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            input_gate, forget_gate, output_gate, candidate = activations
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell_tanh = np.tanh(cell)
            inputs[position + 1, :, self.embedding : -1] = output_gate * cell_tanh
            if cache is not None:
                cache.append((activations, derivatives, prev_cell, cell_tanh))
        states = inputs[1:, :, self.embedding :]
        return (
            output_weights[0] @ states[:, 0] + output_weights[1] @ states[::-1, 1],
            inputs,
        )

    def _blended_scores(self, symbols: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(symbols, STRIDE + OVERLAP)[::STRIDE].T
        blended = np.zeros(
            (STRIDE, len(self.parameters[-1]), windows.shape[1] + 1), np.float32
        )
        blend_weights = np.linspace(0, 1, OVERLAP, dtype=np.float32)[:, None, None]
        for start in range(0, windows.shape[1], WINDOWS_PER_BATCH):
            scores, _ = self._forward(windows[:, start : start + WINDOWS_PER_BATCH])
            end = start + scores.shape[2]
            scores[:OVERLAP] *= blend_weights
            blended[:, :, start:end] += scores[:STRIDE]
            blended[:OVERLAP, :, start + 1 : end + 1] += scores[STRIDE:] * (
                1 - blend_weights
            )
        return blended

    def _normal(self, std: float, *shape: int) -> np.ndarray:
        return self._random.normal(0, std, shape).astype(np.float32)


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi tags for concatenated segments, each assumed to have the outside tag before and after it."""
    lengths = np.diff(starts, append=len(scores))
    path_scores = scores.astype(np.float64)
    path_scores[starts] += transitions[OUTSIDE_TAG]
    starts_by_length = starts[np.argsort(-lengths)]
    active_counts = (len(starts) - np.cumsum(np.bincount(lengths))).tolist()
    positions_by_step = [
        starts_by_length[:count] + step
        for step, count in enumerate(active_counts)
        if step and count
    ]
    for positions in positions_by_step:
        path_scores[positions] += (
            (
                np.ascontiguousarray(path_scores[positions - 1].T)[:, None]
                + transitions[:, :, None]
            )
            .max(axis=0)
            .T
        )
    tags = np.empty(len(scores), np.int64)
    ends = starts + lengths - 1
    tags[ends] = (path_scores[ends] + transitions[:, OUTSIDE_TAG]).argmax(axis=1)
    for positions in reversed(positions_by_step):
        tags[positions - 1] = (
            path_scores[positions - 1] + transitions.T[tags[positions]]
        ).argmax(axis=1)
    return tags


def find_span_candidates(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the positions that may be in a span on the best path. All others are outside, so Viterbi can skip them.

    The best path leaves the outside tag only for segments where that improves the score. A position's best tag
    bounds its contribution to that gain, and prefix sums give the highest bound of any segment containing it.
    """
    outside_transition = transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_incoming = transitions[1:].max(axis=0)
    boundary_gain = (
        (transitions[OUTSIDE_TAG] - max_incoming)[1:].max()
        + transitions[1:, OUTSIDE_TAG].max()
        - outside_transition
    )
    gains = np.stack(
        [
            (row[1:] + max_incoming[1:, None]).max(axis=0)
            - row[OUTSIDE_TAG]
            - outside_transition
            for row in scores
        ],
        axis=1,
    )
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
    upper_bounds = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return np.flatnonzero(upper_bounds + boundary_gain >= 0)


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood and its score and transition gradients by the forward-backward algorithm."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale_factors = np.empty_like(exp_scores[:, :1])
    for position in range(len(scores)):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scale_factors[position] = forward[position].sum(axis=0)
        forward[position] /= scale_factors[position]
    exp_scores /= scale_factors
    for position in range(len(scores) - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_scores[position] * backward[position]
        )
    one_hot_tags = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale_factors).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(np.float32),
        expected_counts - observed_counts,
    )
