"""A conditional random field on trees, with exact marginals by sum-product message passing."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import find_runs

# Clip log potentials to this magnitude so that messages do not underflow to zero.
_LOG_LIMIT = 100.0


@dataclass(frozen=True)
class Trees:
    """A forest stored as node arrays. A root is its own parent; ``kinds`` holds edge types.

    An edge's type selects its potentials.
    """

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray | None = None

    def with_features(self, features: np.ndarray) -> "Trees":
        """Return a copy with the given feature matrix, which has one row per node."""
        return replace(self, features=features)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, find_runs(self.depths[order])[0])[2:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums


@dataclass(frozen=True)
class TreeModel:
    """Log potentials, indexed by (feature, state) and by (edge type, parent state, child state)."""

    node_weights: np.ndarray
    link_weights: np.ndarray

    def infer(self, trees: Trees) -> tuple[np.ndarray, np.ndarray, float]:
        """Return node marginals, expected transition counts and the log partition function."""
        edge_potentials = np.exp(self.link_weights.clip(-_LOG_LIMIT, _LOG_LIMIT))
        log_beliefs = (
            trees.features @ self.node_weights.astype(trees.features.dtype)
        ).astype(float)
        conditionals = []
        for level in reversed(trees.levels):
            log_max = log_beliefs[level].max(axis=1, keepdims=True)
            joint = (
                edge_potentials[trees.kinds[level]]
                * np.exp(log_beliefs[level] - log_max)[:, None, :]
            )
            message = np.einsum("npc->np", joint)
            for state, log_messages in enumerate((np.log(message) + log_max).T):
                np.add.at(log_beliefs[:, state], trees.parents[level], log_messages)
            conditionals.append(joint / message[:, :, None])

        is_root = trees.depths == 0
        log_z = np.logaddexp.reduce(log_beliefs[is_root], axis=1, keepdims=True)
        marginals = np.empty_like(log_beliefs)
        edge_counts = np.zeros_like(edge_potentials)
        marginals[is_root] = np.exp(log_beliefs[is_root] - log_z)
        for level, conditional in zip(trees.levels, reversed(conditionals)):
            joint = marginals[trees.parents[level], :, None] * conditional
            marginals[level] = np.einsum("npc->nc", joint)
            edge_counts += np.tensordot(
                np.eye(len(edge_potentials))[trees.kinds[level]].T, joint, 1
            )
        return marginals, edge_counts, float(log_z.sum())

    @classmethod
    def fit(
        cls,
        trees: Trees,
        labels: np.ndarray,
        num_states: int,
        num_edge_types: int,
        l2_penalty: float,
        max_iter: int,
    ) -> "TreeModel":
        """Fit the model by maximizing the L2-regularized log likelihood of ``labels``."""
        is_child = trees.depths > 0
        observed_edges = np.zeros((num_edge_types, num_states, num_states))
        edge_indices = (
            trees.kinds[is_child],
            labels[trees.parents[is_child]],
            labels[is_child],
        )
        np.add.at(observed_edges, edge_indices, 1)

        def compute_stats(marginals: np.ndarray, edge_counts: np.ndarray) -> np.ndarray:
            return np.append(
                edge_counts, trees.features.T @ marginals.astype(trees.features.dtype)
            )

        def build_model(weights: np.ndarray) -> TreeModel:
            edge_weights, node_weights = np.split(weights, [observed_edges.size])
            return cls(
                node_weights.reshape(-1, num_states),
                edge_weights.reshape(observed_edges.shape),
            )

        observed_stats = compute_stats(np.eye(num_states)[labels], observed_edges)

        def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, edge_counts, log_z = build_model(weights).infer(trees)
            loss = log_z - weights @ observed_stats + l2_penalty * weights @ weights / 2
            return (
                loss,
                compute_stats(marginals, edge_counts)
                - observed_stats
                + l2_penalty * weights,
            )

        return build_model(
            _minimize(compute_loss_and_grad, np.zeros(len(observed_stats)), max_iter)
        )


def _minimize(loss_fn: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Run BFGS with backtracking line search on a convex ``loss_fn`` returning (loss, gradient)."""
    loss, grad = loss_fn(x)
    inv_hessian = np.eye(len(x)) / max(np.linalg.norm(grad), 1) ** 0.5
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * grad @ step:
            step /= 4
            if np.abs(step).max() < 1e-7:
                return x
        grad_delta = trial[1] - grad
        x, (loss, grad) = x + step, trial
        if (curvature := step @ grad_delta) <= 1e-10:
            break
        projection = np.eye(len(x)) - np.outer(step, grad_delta) / curvature
        inv_hessian = (
            projection @ inv_hessian @ projection.T + np.outer(step, step) / curvature
        )
    return x
