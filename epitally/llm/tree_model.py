"""Tree-structured conditional random field (CRF) with binary node states.

Node features define a unary potential for state 1, and edges have a pairwise potential for each
combination of parent and child states. Sum-product belief propagation, with one upward and one
downward pass, gives exact marginals. Computation is vectorized over all nodes at the same depth
across a batch of trees.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from epitally.llm.optimiser import Adam, sigmoid

LEARNING_RATE = 0.3
RIDGE_PENALTY = 0.5


@dataclass(frozen=True)
class TreeBatch:
    """Parent index (-1 for roots), depth and feature indices of each node in a batch of trees."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)


@dataclass(frozen=True)
class TreeModel:
    """CRF feature weights and pairwise log potentials ``edge[parent_state, child_state]``."""

    weights: np.ndarray
    edge: np.ndarray

    @classmethod
    def fit(
        cls, trees: TreeBatch, labels: np.ndarray, n_features: int, n_steps: int
    ) -> "TreeModel":
        """Fit the model by maximizing the L2-regularized log-likelihood of the node labels.

        The log-likelihood gradient is the difference between the observed counts and the expected
        counts under the marginals.
        """
        model = cls(np.zeros(n_features), np.zeros((2, 2)))
        optimiser = Adam([model.weights, model.edge], LEARNING_RATE, n_steps)
        children = np.flatnonzero(trees.parents >= 0)
        label_pairs = 2 * labels[trees.parents[children]] + labels[children]
        observed_counts = np.bincount(label_pairs, minlength=4).reshape(2, 2)
        for _ in range(n_steps):
            marginals, expected_counts = model.marginals(trees)
            errors = np.repeat(marginals - labels, trees.features.shape[1])
            weight_grad = np.bincount(
                trees.features.ravel(), errors, minlength=n_features
            )
            optimiser.descend(
                [
                    weight_grad + RIDGE_PENALTY * model.weights,
                    expected_counts - observed_counts + RIDGE_PENALTY * model.edge,
                ]
            )
        return model

    def marginals(self, trees: TreeBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1 and the expected edge count per state pair."""
        # Upward pass: compute each node's log odds given only its subtree. A child's message
        # marginalizes over its own states for each parent state.
        subtree_logits = self.weights[trees.features].sum(axis=1)
        for nodes in reversed(trees.levels[1:]):
            msg_0, msg_1 = np.logaddexp(
                self.edge[:, :1], self.edge[:, 1:] + subtree_logits[nodes]
            )
            np.add.at(subtree_logits, trees.parents[nodes], msg_1 - msg_0)
        # Downward pass: conditioned on its parent's state, a child depends only on its subtree.
        marginals = sigmoid(subtree_logits)
        expected_counts = np.zeros((2, 2))
        for nodes in trees.levels[1:]:
            parent_marginals = marginals[trees.parents[nodes]]
            parent_probs = np.stack([1 - parent_marginals, parent_marginals])
            joint = parent_probs * sigmoid(
                self.edge[:, 1:] - self.edge[:, :1] + subtree_logits[nodes]
            )
            marginals[nodes] = joint.sum(axis=0)
            expected_counts += np.stack(
                [(parent_probs - joint).sum(axis=1), joint.sum(axis=1)], axis=1
            )
        return marginals, expected_counts
