"""A second-order factorization machine (Rendle, 2010) over sparse rows, with logistic loss."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import Ragged, find_run_starts

MINI_BATCH_SIZE = 32
LEARNING_RATE = 0.1
L2_PENALTY = 1e-4

# Keeps the first AdaGrad updates of a rare feature proportional to its gradient.
_INITIAL_ACCUMULATOR = 0.1
_INITIAL_STDDEV = 0.01


class SparseRows(NamedTuple):
    """Feature indices and values for each row. Every row must have at least one feature."""

    features: Ragged
    values: Ragged

    def take(self, indices: np.ndarray) -> "SparseRows":
        return SparseRows(self.features.take(indices), self.values.take(indices))


def initialize_model(num_features: int, rank: int) -> np.ndarray:
    """Create a parameter matrix with one row per feature: linear weight, then latent factors."""
    model = np.random.default_rng(0).normal(
        0, _INITIAL_STDDEV, (num_features, 1 + rank)
    )
    model[:, 0] = 0
    return model.astype(np.float32)


def _forward(
    model: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-feature terms, their per-row sums and the predicted probabilities.

    Pairwise interactions are computed as (square of sum - sum of squares) / 2.
    """
    starts = rows.features.bounds[:-1]
    terms = model.take(rows.features.values, axis=0) * rows.values.values[:, None]
    sums = np.add.reduceat(terms, starts)
    sum_of_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
    )
    logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    return terms, sums, (1 + np.tanh(logits.astype(np.float64) / 2)) / 2


def predict_probabilities(model: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return each row's probability of label 1, in time linear in its number of features."""
    return _forward(model, rows)[-1]


def train_epoch(
    model: np.ndarray, rows: SparseRows, labels: np.ndarray, seed: int
) -> np.ndarray:
    """Run one epoch of AdaGrad over the shuffled rows and return an updated copy of the model."""
    model, accumulator = model.copy(), np.full_like(model, _INITIAL_ACCUMULATOR)
    order = np.random.default_rng(seed).permutation(len(labels))
    for start in range(0, len(order), MINI_BATCH_SIZE):
        batch_indices = order[start : start + MINI_BATCH_SIZE]
        batch = rows.take(batch_indices)
        terms, sums, probabilities = _forward(model, batch)
        partials = np.repeat(sums, batch.features.lengths, axis=0) - terms
        partials[:, 0] = 1
        errors = np.repeat(
            probabilities - labels[batch_indices], batch.features.lengths
        )
        partials *= (errors * batch.values.values).astype(np.float32)[:, None]

        feature_order = np.argsort(batch.features.values)
        run_starts = find_run_starts(batch.features.values[feature_order])
        active = batch.features.values[feature_order[run_starts]]
        gradient = (
            np.add.reduceat(partials[feature_order], run_starts)
            + L2_PENALTY * model[active]
        )
        accumulator[active] += gradient**2
        model[active] -= LEARNING_RATE * gradient / np.sqrt(accumulator[active])
    return model
