"""A factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector. The log odds are the sum of a bias, a linear
term, and pairwise feature interactions weighted by the dot product of their latent vectors.
"""

from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import concat_ranges
from epitally.llm.optimiser import Adam, sigmoid

BATCH_SIZE = 256
LEARNING_RATE = 0.05
INIT_SCALE = 0.02
# L1 regularization on the weights and group lasso on the latent vectors suppress most features.
# Without them, noise would accumulate across the many features of a long text.
WEIGHT_PENALTY = 0.03
VECTOR_PENALTY = 0.5


@dataclass(frozen=True)
class CsrMatrix:
    """Sparse matrix whose row i is slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def dense(self, rows: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        row_nnz = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], row_nnz)
        matrix = np.zeros((len(rows), n_columns), np.float32)
        matrix[np.repeat(np.arange(len(rows)), row_nnz), self.columns[entries]] = (
            self.values[entries]
        )
        return matrix

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row, given one value per stored entry."""
        row_indices = np.repeat(np.arange(len(self)), np.diff(self.bounds))
        return np.bincount(row_indices, entry_values, minlength=len(self))


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier with a global bias, plus a linear weight and latent vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls, x: CsrMatrix, labels: np.ndarray, n_features: int, rank: int, n_steps: int
    ) -> "FactorizationMachine":
        """Minimize the regularized log loss on random mini-batches, seeded for reproducibility."""
        rng = np.random.default_rng(0)
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        vectors = rng.normal(0, INIT_SCALE, (n_features, rank)).astype(np.float32)
        model = cls(
            np.log([prior_odds], dtype="f4"), np.zeros(n_features, np.float32), vectors
        )
        optimiser = Adam(
            [model.bias, model.weights, model.vectors], LEARNING_RATE, n_steps
        )
        for _ in range(n_steps if n_features else 0):
            batch_indices = rng.integers(len(x), size=BATCH_SIZE)
            x_batch = x.dense(batch_indices, n_features)
            optimiser.descend(model._gradients(x_batch, labels[batch_indices], len(x)))
        return model

    def probabilities(self, x: CsrMatrix) -> np.ndarray:
        """Return each row's positive-class probability, in time linear in its stored entries."""
        log_odds = self.bias + x.row_sums(self.weights[x.columns] * x.values)
        for factor in self.vectors.T:
            terms = factor[x.columns] * x.values
            log_odds = log_odds + (x.row_sums(terms) ** 2 - x.row_sums(terms**2)) / 2
        return sigmoid(log_odds)

    def _gradients(
        self, x: np.ndarray, labels: np.ndarray, n_examples: int
    ) -> list[np.ndarray]:
        factor_sums = x @ self.vectors
        x_squared = x * x
        squared_norms = (self.vectors**2).sum(axis=1)
        interactions = ((factor_sums**2).sum(axis=1) - x_squared @ squared_norms) / 2
        errors = (sigmoid(self.bias + x @ self.weights + interactions) - labels).astype(
            "f4"
        ) / len(x)
        vector_grads = (
            x.T @ (errors[:, None] * factor_sums)
            - (errors @ x_squared)[:, None] * self.vectors
        )
        unit_vectors = self.vectors / np.sqrt(squared_norms + 1e-8)[:, None]
        return [
            errors.sum(keepdims=True),
            errors @ x + WEIGHT_PENALTY / n_examples * np.sign(self.weights),
            vector_grads + VECTOR_PENALTY / n_examples * unit_vectors,
        ]
