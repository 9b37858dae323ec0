"""A log-bilinear model of symbol sequences, trained with noise-contrastive estimation (Mnih and Teh, ICML 2012).

The context symbols' embeddings are multiplied by position-specific matrices and summed into a predicted vector. Its
dot product with an output embedding is added to that output's unigram log-probability. The model predicts a symbol's
class first and then the symbol within it, so an exactly normalised probability needs only two small softmaxes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASS_SIZE = 128
NOISE_SAMPLES = 16
NOISE_SHARING_GROUP_SIZE = 64
TRAINING_BATCH_SIZES = (256, 8192)
LEARNING_RATE = 0.25
SCORING_BATCH_SIZE = 1024
SAFE_EXPONENT = 90


@dataclass(frozen=True)
class LogBilinear:
    """A model with all parameters in one `weights` array for easy averaging. The parameter tables are views of it."""

    unigram: np.ndarray
    weights: np.ndarray
    context: int

    @classmethod
    def untrained(
        cls, masses: np.ndarray, embedding_dim: int, context: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that predicts symbols in proportion to `masses`, regardless of context."""
        unigram = np.pad(masses / masses.sum(), (0, -len(masses) % CLASS_SIZE))
        num_rows = (
            2 * len(unigram) + len(unigram) // CLASS_SIZE + context * embedding_dim
        )
        model = cls(unigram, np.zeros((num_rows, embedding_dim), np.float32), context)
        model.inputs[:] = np.random.default_rng(seed).normal(0, 0.1, model.inputs.shape)
        model.positions[:] = np.vstack(
            [np.eye(embedding_dim) / (1 + distance) for distance in range(context)]
        )
        return model

    @property
    def inputs(self) -> np.ndarray:
        return self.weights[: len(self.unigram)]

    @property
    def outcomes(self) -> np.ndarray:
        """Output embeddings for the symbols, followed by those for the classes. The last component is a bias."""
        return self.weights[len(self.unigram) : -self.context * self.weights.shape[1]]

    @property
    def positions(self) -> np.ndarray:
        return self.weights[-self.context * self.weights.shape[1] :]

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        return LogBilinear(
            self.unigram,
            weights.astype(np.float32).reshape(self.weights.shape),
            self.context,
        )

    def predict(
        self, stream: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context symbols, their concatenated embeddings, and the predicted vector for each index."""
        context_ids = np.column_stack(
            [stream.take(indices - distance) for distance in range(1, self.context + 1)]
        )
        context_vectors = self.inputs.take(context_ids, axis=0).reshape(
            len(indices), -1
        )
        predicted = context_vectors @ self.positions
        predicted[:, -1] = 1
        return context_ids, context_vectors, predicted

    def log_probabilities(self, stream: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of the symbol at each index, given its context."""
        member_priors = self.unigram.reshape(-1, CLASS_SIZE)
        num_classes, (class_ids, member_ids) = len(member_priors), np.divmod(
            stream[indices], CLASS_SIZE
        )
        class_table = _with_prior(
            self.outcomes[-num_classes:], member_priors.sum(axis=1)
        )
        class_order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        result = np.empty(len(indices))
        for class_id, rows in enumerate(
            np.split(class_order, np.cumsum(np.bincount(class_ids))[:-1])
        ):
            member_table = _with_prior(
                self.outcomes[class_id * CLASS_SIZE :][:CLASS_SIZE],
                member_priors[class_id],
            )
            for start in range(0, len(rows), SCORING_BATCH_SIZE):
                batch = rows[start : start + SCORING_BATCH_SIZE]
                predicted = self.predict(stream, indices[batch])[2].T
                class_log_probs = _log2_softmax(class_table, predicted, class_id)
                result[batch] = class_log_probs + _log2_softmax(
                    member_table, predicted, member_ids[batch]
                )
        return result * np.log(2)


def _with_prior(vectors: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Return the output embeddings with log-priors added to the bias, scaled to give base-2 logits."""
    table = vectors.copy()
    table[:, -1] += np.log(np.maximum(priors, 1e-30))
    return table / np.float32(np.log(2))


def _log2_softmax(
    table: np.ndarray, predicted: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    """Return the target's log2 softmax probability over `table` for each column of `predicted`.

    Noise-contrastive training leaves the logits nearly self-normalised, so they are exponentiated and summed directly.
    Only columns whose sum falls outside the safe float32 range are recomputed with log-sum-exp.
    """
    logits = table @ predicted
    target_logits = logits[targets, np.arange(logits.shape[1])]
    with np.errstate(all="ignore"):
        log_sums = np.log2(
            np.ones(len(table), np.float32) @ np.exp2(logits, out=logits)
        )
    if (out_of_range := ~(np.abs(log_sums) < SAFE_EXPONENT)).any():
        log_sums[out_of_range] = np.logaddexp2.reduce(
            table @ predicted[:, out_of_range], dtype=np.float64
        )
    return target_logits - log_sums


class Learner:
    """Trains a copy of a model with AdaGrad to distinguish true targets from unigram noise samples."""

    def __init__(self, start: LogBilinear, seed: list[int]):
        self.model = start.with_weights(start.weights)
        self.symbols_seen = 0
        self._gradient = start.with_weights(np.zeros_like(start.weights))
        self._squares = np.ones(len(start.weights), np.float32)
        self._moved = np.zeros(len(start.weights), bool)
        # View adjacent float32 pairs as complex64 to add two components per operation.
        cells = self._gradient.weights.view(
            np.float32 if start.weights.shape[1] % 2 else np.complex64
        )
        self._cells = cells.reshape(-1)
        self._cells_of_row = np.arange(cells.size).reshape(cells.shape)
        self._random = np.random.default_rng(seed)

    def learn(self, stream: np.ndarray, indices: np.ndarray) -> None:
        """Train for one pass over `indices` in random order. The batch size grows as training progresses."""
        indices = self._random.permutation(indices)
        unigram = self.model.unigram
        noise_pool = np.repeat(
            np.arange(len(unigram)), self._random.multinomial(len(indices), unigram)
        )
        while len(indices):
            batch_size = (
                np.clip(self.symbols_seen // 64, *TRAINING_BATCH_SIZES)
                // NOISE_SHARING_GROUP_SIZE
                * NOISE_SHARING_GROUP_SIZE
            )
            batch = indices[:batch_size]
            indices = indices[batch_size:]
            num_groups = -(-len(batch) // NOISE_SHARING_GROUP_SIZE)
            noise = self._random.choice(noise_pool, (num_groups, NOISE_SAMPLES))
            self._add_gradient(
                stream, np.resize(batch, num_groups * NOISE_SHARING_GROUP_SIZE), noise
            )
            self._descend()
            self.symbols_seen += len(batch)

    def _add_gradient(
        self, stream: np.ndarray, indices: np.ndarray, noise: np.ndarray
    ) -> None:
        context_ids, context_vectors, predicted = self.model.predict(stream, indices)
        targets = stream[indices]
        class_offset = len(self.model.unigram)
        error = self._contrast(predicted, targets, noise)
        error += self._contrast(
            predicted,
            class_offset + targets // CLASS_SIZE,
            class_offset + noise // CLASS_SIZE,
        )
        error[:, -1] = 0
        # Multiply group by group so that the matrices fit in the CPU cache.
        context_vectors, error = (
            rows.reshape(len(noise), NOISE_SHARING_GROUP_SIZE, -1)
            for rows in (context_vectors, error)
        )
        self._gradient.positions[:] = (context_vectors.mT @ error).sum(axis=0)
        self._moved[-len(self.model.positions) :] = True
        self._add_rows(context_ids, error @ self.model.positions.T.copy())

    def _contrast(
        self, predicted: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Accumulate the output embedding gradients and return the gradient with respect to `predicted`.

        The noise distribution is the model's own unigram prior, so it cancels out of the target-versus-noise odds.
        """
        target_vectors = self.model.outcomes.take(targets, axis=0)
        noise_vectors = self.model.outcomes.take(noise, axis=0)
        grouped = predicted.reshape(len(noise), NOISE_SHARING_GROUP_SIZE, -1)
        target_error = (
            _true_sample_probability(np.einsum("ij,ij->i", predicted, target_vectors))[
                :, None
            ]
            - 1
        )
        noise_error = _true_sample_probability(grouped @ noise_vectors.mT.copy())
        output_offset = len(self.model.inputs)
        self._add_rows(output_offset + targets, target_error * predicted)
        self._add_rows(output_offset + noise, noise_error.mT @ grouped)
        return target_error * target_vectors + (noise_error @ noise_vectors).reshape(
            predicted.shape
        )

    def _add_rows(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Scatter-add `values` into gradient `rows`, which may repeat. Flat indexing is much faster than row-wise."""
        flat_indices = self._cells_of_row.take(rows, axis=0).ravel()
        np.add.at(self._cells, flat_indices, values.ravel().view(self._cells.dtype))
        self._moved[rows] = True

    def _descend(self) -> None:
        """Apply a sparse AdaGrad update to the rows that have a gradient, since a batch touches few symbols."""
        rows = np.flatnonzero(self._moved)
        gradient = self._gradient.weights.take(rows, axis=0)
        self._squares[rows] += np.einsum("ij,ij->i", gradient, gradient)
        gradient *= (LEARNING_RATE / np.sqrt(self._squares[rows]))[:, None]
        self.model.weights[rows] = self.model.weights.take(rows, axis=0) - gradient
        self._gradient.weights[rows], self._moved[rows] = 0, False


def _true_sample_probability(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(NOISE_SAMPLES))))
