"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by its position matrix. A symbol's logit
is the dot product of its target embedding with that vector, plus its unigram log-probability, so the untrained
model is the unigram model. The softmax is class-factored: it predicts the class, then the symbol within the class.
Exact normalization therefore takes two small matrix products rather than one over the full vocabulary.
"""

import math

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, concat_ranges

# End-of-text symbol, also used to left-pad the context at the start of a text.
END_SYMBOL = 0

TRAINING_BATCH_SIZE = 4096
SCORING_BATCH_SIZE = 1024

# Number of tokens that share the same noise samples, so their logits can be computed as matrix products.
TOKENS_PER_NOISE_GROUP = 32


class LogBilinear:
    """Log-bilinear model over symbols 0, 1, ..., with unigram probabilities proportional to `frequencies`.

    All parameters are stored as rows of `weights`: a context and a target embedding per symbol, an embedding
    per class, and the position matrices. `dimensions` must be even, and component 0 of a target or class
    embedding is its bias.
    """

    def __init__(
        self, frequencies: np.ndarray, dimensions: int = 32, context_size: int = 3
    ):
        self.context = context_size
        self.classes = math.isqrt(len(frequencies) - 1) + 1
        self.symbols = self.classes**2
        # Symbol s is member s // classes of class s % classes, which roughly balances classes for frequency-ranked symbols.
        unigram_probs = np.pad(
            frequencies / frequencies.sum(),
            (0, self.symbols - len(frequencies)),
            constant_values=1e-30,
        )
        probs_by_class = unigram_probs.reshape(self.classes, self.classes).T
        self.class_shares = probs_by_class.sum(axis=1)
        self.member_shares = probs_by_class / self.class_shares[:, None]

        self.weights = np.zeros(
            (2 * self.symbols + self.classes + context_size * dimensions, dimensions),
            np.float32,
        )
        self.weights[: self.symbols] = np.random.default_rng(0).normal(
            0, 0.1, (self.symbols, dimensions)
        )
        self.positions[:] = (
            np.eye(dimensions) / np.arange(context_size, 0, -1)[:, None, None]
        )

    @property
    def positions(self) -> np.ndarray:
        """The matrix of each context position, oldest first, as a view of the weights."""
        return self.weights[2 * self.symbols + self.classes :].reshape(
            self.context, self.weights.shape[1], -1
        )

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each symbol given the preceding symbols in its text."""
        padded, context_starts = self.padded(symbols, lengths)
        member_ids, class_ids = np.divmod(symbols, self.classes)
        indices_by_class = np.split(
            np.argsort(class_ids.astype(np.uint16), kind="stable"),
            np.cumsum(np.bincount(class_ids))[:-1],
        )
        class_vectors = _to_base2_logit_vectors(
            self.weights[2 * self.symbols :][: self.classes], self.class_shares
        )
        position_weights = self.positions.reshape(-1, self.weights.shape[1])
        log2_probs = np.empty(len(symbols))
        for class_id, token_indices in enumerate(indices_by_class):
            target_embeddings = self.weights[
                self.symbols + class_id : 2 * self.symbols : self.classes
            ]
            member_vectors = _to_base2_logit_vectors(
                target_embeddings, self.member_shares[class_id]
            )
            for start in range(0, len(token_indices), SCORING_BATCH_SIZE):
                batch = token_indices[start : start + SCORING_BATCH_SIZE]
                contexts = padded[context_starts[batch, None] + np.arange(self.context)]
                predicted = (
                    self.weights.take(contexts, axis=0).reshape(len(batch), -1)
                    @ position_weights
                )
                predicted[:, 0] = 1
                class_log2_probs = _log_softmax(class_vectors, predicted, class_id)
                log2_probs[batch] = class_log2_probs + _log_softmax(
                    member_vectors, predicted, member_ids[batch]
                )
        return log2_probs * math.log(2)

    def padded(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts left-padded with a full context of `END_SYMBOL`, and each symbol's context start offset."""
        context_starts = concat_ranges(
            lengths_to_offsets(lengths + self.context)[:-1], lengths
        )
        padded = np.full(len(symbols) + self.context * len(lengths), END_SYMBOL)
        padded[context_starts + self.context] = symbols
        return padded, context_starts


class Trainer:
    """Adagrad trainer for the noise-contrastive loss, which separates true classes and members from unigram noise."""

    def __init__(
        self,
        model: LogBilinear,
        seed: int,
        learning_rate: float = 0.1,
        noise_samples: int = 8,
    ):
        self.model = model
        self.learning_rate = learning_rate
        self.noise_samples = noise_samples
        self._random = np.random.default_rng(seed)
        # Initialize the Adagrad accumulator above 0 so a rare symbol's first update is not a full-size step.
        self._squares = np.ones(len(model.weights), np.float32)
        self._taker = np.empty(len(model.weights), np.int64)
        self._class_ladder = np.cumsum(model.class_shares)[:-1]
        self._member_ladder = np.cumsum(model.member_shares)[:-1]

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Update the model's weights in place with one pass over the texts."""
        padded, context_starts = self.model.padded(symbols, lengths)
        for start in range(0, len(context_starts), TRAINING_BATCH_SIZE):
            batch = context_starts[start : start + TRAINING_BATCH_SIZE]
            self._step(
                padded[batch[0] : batch[-1] + self.model.context + 1], batch - batch[0]
            )

    def _step(self, symbols: np.ndarray, context_starts: np.ndarray) -> None:
        model = self.model
        dim = self.model.weights.shape[1]
        embeddings = model.weights.take(symbols, axis=0)
        num_windows = len(symbols) - model.context
        predicted = embeddings[:num_windows] @ model.positions[0]
        for offset in range(1, model.context):
            predicted += (
                embeddings[offset : offset + num_windows] @ model.positions[offset]
            )
        predicted[:, 0] = 1

        # Pack tokens into single-class groups. Padding slots hold the zero vector, so they contribute no gradient.
        targets = symbols[context_starts + model.context]
        order = np.argsort((targets % model.classes).astype(np.uint16), kind="stable")
        class_counts = np.bincount(targets % model.classes)
        groups_per_class = -(-class_counts // TOKENS_PER_NOISE_GROUP)
        slots = concat_ranges(
            lengths_to_offsets(groups_per_class)[:-1] * TOKENS_PER_NOISE_GROUP,
            class_counts,
        )
        class_ids = np.repeat(range(len(class_counts)), groups_per_class)
        grouped_predicted = np.zeros(
            (len(class_ids), TOKENS_PER_NOISE_GROUP, dim), np.float32
        )
        sorted_predicted = predicted.take(context_starts[order], axis=0)
        _put_rows(grouped_predicted, slots, sorted_predicted)

        # Tokens in a group share these weight rows: the true class first, then the noise samples.
        shared_rows = np.hstack(
            [2 * model.symbols + class_ids[:, None], self._noise_rows(class_ids)]
        )
        shared_embeddings = model.weights.take(shared_rows, axis=0)
        shared_errors = self._chance_of_real(
            grouped_predicted @ shared_embeddings.transpose(0, 2, 1)
        )
        shared_errors[:, :, 0] -= 1
        target_rows = model.symbols + targets[order]
        target_vectors = model.weights.take(target_rows, axis=0)
        target_errors = (
            self._chance_of_real(
                np.einsum("nd,nd->n", sorted_predicted, target_vectors)
            )[:, None]
            - 1
        )

        predicted_grads = np.zeros_like(predicted)
        target_vectors *= target_errors
        target_vectors += (
            (shared_errors @ shared_embeddings).reshape(-1, dim).take(slots, axis=0)
        )
        _put_rows(predicted_grads, context_starts[order], target_vectors)
        predicted_grads[:, 0] = 0
        embedding_grads = np.zeros_like(embeddings)
        position_grads = np.empty_like(model.positions)
        for offset, position_matrix in enumerate(model.positions):
            embedding_grads[offset : offset + num_windows] += (
                predicted_grads @ position_matrix.T
            )
            position_grads[offset] = (
                embeddings[offset : offset + num_windows].T @ predicted_grads
            )

        self._descend(
            shared_rows.ravel(),
            (shared_errors.transpose(0, 2, 1) @ grouped_predicted).reshape(-1, dim),
        )
        self._descend(target_rows, target_errors * sorted_predicted)
        self._descend(symbols, embedding_grads)
        position_rows = np.arange(
            len(model.weights) - model.context * dim, len(model.weights)
        )
        self._descend(position_rows, position_grads.reshape(-1, dim), damping=dim**-0.5)

    def _noise_rows(self, class_ids: np.ndarray) -> np.ndarray:
        """Sample noise classes and same-class noise members for each group, and return their weight row indices."""
        model, (class_draws, member_draws) = self.model, self._random.random(
            (2, len(class_ids), self.noise_samples)
        )
        member_ids = (
            np.searchsorted(self._member_ladder, class_ids[:, None] + member_draws)
            % model.classes
        )
        noise_class_rows = 2 * model.symbols + np.searchsorted(
            self._class_ladder, class_draws
        )
        return np.hstack(
            [
                noise_class_rows,
                model.symbols + member_ids * model.classes + class_ids[:, None],
            ]
        )

    def _chance_of_real(self, dot_products: np.ndarray) -> np.ndarray:
        """Return the NCE posterior, sigmoid(dot product - log k). The model and noise unigram terms cancel."""
        return 0.5 + 0.5 * np.tanh(0.5 * (dot_products - math.log(self.noise_samples)))

    def _descend(
        self, rows: np.ndarray, grads: np.ndarray, damping: float = 1.0
    ) -> None:
        weights = self.model.weights
        # Sum the gradients of duplicate rows into one entry per row. The complex view adds two components at once.
        indices = np.arange(len(rows))
        grad_pairs = grads.view(np.complex64)
        self._taker[rows] = indices
        dest_idx = self._taker[rows]
        unique_idx = np.flatnonzero(dest_idx == indices)
        duplicate_idx = np.flatnonzero(dest_idx != indices)
        flat_dest_idx = (
            np.arange(grad_pairs.size)
            .reshape(grad_pairs.shape)
            .take(dest_idx[duplicate_idx], axis=0)
        )
        np.add.at(
            grad_pairs.ravel(),
            flat_dest_idx.ravel(),
            grad_pairs.take(duplicate_idx, axis=0).ravel(),
        )
        unique_rows = rows[unique_idx]
        row_grads = grads.take(unique_idx, axis=0)
        self._squares[unique_rows] += (
            np.einsum("nd,nd->n", row_grads, row_grads) / weights.shape[1]
        )
        row_grads *= (
            damping * self.learning_rate / np.sqrt(self._squares[unique_rows])
        )[:, None]
        _put_rows(
            weights,
            unique_rows,
            np.subtract(weights.take(unique_rows, axis=0), row_grads, out=row_grads),
        )


def _put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign whole rows through a void view, which is faster than element-wise assignment."""
    row_dtype = np.dtype((np.void, rows.strides[0]))
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))


def _to_base2_logit_vectors(vectors: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Rescale vectors and add log priors to their biases, so dot products with a prediction give base-2 logits."""
    scaled = vectors * math.log2(math.e)
    scaled[:, 0] += np.log2(priors)
    return scaled


def _log_softmax(
    vectors: np.ndarray, predicted: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Return the log2 probability of each prediction's target, normalized over `vectors`."""
    logits = vectors @ predicted.T
    target_logits = logits[targets, np.arange(len(predicted))]
    # Training keeps the normalizers near 1, so the slower overflow-safe fallback is rarely needed.
    with np.errstate(over="ignore", divide="ignore"):
        log_normalizers = np.log2(
            np.ones(len(vectors), np.float32) @ np.exp2(logits, out=logits)
        )
    if not (np.abs(log_normalizers) < 64).all():
        log_normalizers = np.logaddexp2.reduce(vectors @ predicted.T, axis=0)
    return target_logits - log_normalizers
