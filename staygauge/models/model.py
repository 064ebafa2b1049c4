"""Common representation of fitted classifiers: a bias, and either weights or a node table.

Models are scored, explained and saved in this form, regardless of how they were trained.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

# A row goes left (``low``) if its feature at ``slot`` is below ``threshold``, else right (``high``).
# ``cover`` is the number of training rows that reached the node; ``gain`` is its split gain.
NODE = np.dtype(
    [
        ("tree_no", "i4"),
        ("node_no", "i4"),
        ("slot", "i4"),
        ("threshold", "f8"),
        ("low", "i4"),
        ("high", "i4"),
        ("leaf_value", "f8"),
        ("cover", "i8"),
        ("gain", "f8"),
    ]
)
LEAF = -1

# Rows times trees traversed per batch; small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_000


class NodeIndices(NamedTuple):
    """Node table indices of the roots and of each node's children. Leaves point to themselves."""

    roots: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth."""
        levels = [self.roots]
        while len(internal_nodes := levels[-1][self.low[levels[-1]] != levels[-1]]):
            levels.append(
                np.concatenate([self.low[internal_nodes], self.high[internal_nodes]])
            )
        return levels


def log_odds(n_churners: int, n_non_churners: int) -> float:
    """Return the log odds of churn, smoothed to stay finite when a class is absent."""
    return math.log((n_churners or 0.5) / (n_non_churners or 0.5))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted classifier over the features produced by a preprocessor.

    Forests and single trees average probabilities; logistic and boosted models sum log odds.
    """

    family: str
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, NODE))

    @classmethod
    def constant(
        cls, family: str, n_features: int, n_churners: int, n_non_churners: int
    ) -> "Model":
        """Build a model that predicts the class prior, as a fallback for degenerate training data."""
        bias = log_odds(n_churners, n_non_churners)
        if family == "logistic":
            return cls(family, bias, weights=np.zeros(n_features))
        n_rows = max(n_churners + n_non_churners, 1)
        value = bias if family == "boosted" else n_churners / n_rows
        return cls(
            family,
            nodes=np.array([(0, 0, LEAF, 0, LEAF, LEAF, value, n_rows, 0)], NODE),
        )

    @property
    def is_averaged(self) -> bool:
        """Whether the output is a mean of probabilities rather than a sum of log odds."""
        return self.family in ("forest", "tree")

    @property
    def n_averaged(self) -> int:
        """The divisor for the summed tree outputs: the tree count if averaged, otherwise 1."""
        return np.count_nonzero(self.nodes["node_no"] == 0) if self.is_averaged else 1

    def links(self) -> NodeIndices:
        """Return the root and child indices, which are cached and serialized with the model."""
        return self._links

    @cached_property
    def _links(self) -> NodeIndices:
        nodes = self.nodes
        tree_keys = nodes["tree_no"].astype(np.int64) << 32
        keys = tree_keys + nodes["node_no"]
        order = np.argsort(keys, kind="stable")

        def find_children(side: str) -> np.ndarray:
            child_keys = np.where(nodes["slot"] == LEAF, keys, tree_keys + nodes[side])
            return order[np.searchsorted(keys[order], child_keys)]

        return NodeIndices(
            order[nodes["node_no"][order] == 0],
            find_children("low"),
            find_children("high"),
        )

    def _paths(self, inputs: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield decision paths per chunk of rows, as one (rows, trees) node index array per depth."""
        links = self.links()
        depth = len(links.levels()) - 1
        split_features = np.maximum(self.nodes["slot"], 0).astype(np.intp)
        thresholds = self.nodes["threshold"].copy()
        children = np.column_stack([links.low, links.high]).ravel()
        n_chunks = math.ceil(len(inputs) * len(links.roots) / _TRAVERSAL_BATCH_SIZE)
        for chunk in np.array_split(inputs, max(n_chunks, 1)):
            offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
            path = [np.tile(links.roots, (len(chunk), 1))]
            for _ in range(depth):
                node_idx = path[-1]
                goes_right = chunk.take(
                    offsets + split_features.take(node_idx)
                ) >= thresholds.take(node_idx)
                path.append(children.take(2 * node_idx + goes_right))
            yield path

    def walk(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trees and yield a (rows, trees) array of leaf indices per chunk of rows."""
        return (path[-1] for path in self._paths(inputs))

    @cached_property
    def _node_means(self) -> np.ndarray:
        links = self.links()
        cover = self.nodes["cover"]
        means = self.nodes["leaf_value"].copy()
        for level in reversed(links.levels()):
            children = np.stack([links.low[level], links.high[level]])
            means[level] = np.average(means[children], axis=0, weights=cover[children])
        return means

    def path_contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return the change in expected output along each row's decision paths, by row and feature.

        Like Shapley values, these sum to the output minus ``expected_output``. They are biased
        towards splits near the leaves, but their cost scales with tree depth instead of leaf count.
        """
        split_features = np.maximum(self.nodes["slot"], 0)
        n_features = inputs.shape[1]
        results = []
        for path in map(np.stack, self._paths(inputs)):
            n_rows = path.shape[1]
            deltas = np.diff(self._node_means.take(path), axis=0)
            flat_idx = np.arange(n_rows)[:, None] * n_features + split_features.take(
                path[:-1]
            )
            results.append(
                np.bincount(flat_idx.ravel(), deltas.ravel(), n_rows * n_features)
            )
        return np.concatenate(results).reshape(inputs.shape) / self.n_averaged

    def _from_tree_sums(self, sums: np.ndarray) -> np.ndarray:
        return sums / self.n_averaged if self.is_averaged else self.bias + sums

    def output(self, inputs: np.ndarray) -> np.ndarray:
        """Return the raw output for each row of a feature matrix."""
        if self.family == "logistic":
            return self.bias + (inputs * self.weights).sum(axis=1)
        leaf_values = self.nodes["leaf_value"].copy()
        sums = [leaf_values.take(leaves).sum(axis=1) for leaves in self.walk(inputs)]
        return self._from_tree_sums(np.concatenate(sums))

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Return the churn probability for each row of a feature matrix."""
        return self.output(inputs) if self.is_averaged else sigmoid(self.output(inputs))

    def expected_output(self) -> float:
        """Return a tree model's mean output over its training rows."""
        roots = self.nodes[self.links().roots]
        leaves = self.nodes[self.nodes["slot"] == LEAF]
        totals = roots["cover"][np.searchsorted(roots["tree_no"], leaves["tree_no"])]
        return float(
            self._from_tree_sums(
                (leaves["leaf_value"] * leaves["cover"] / totals).sum()
            )
        )

    def importances(self, feature_names: Sequence[str]) -> list[tuple[str, float]]:
        """Return each feature's name and weight, or its share of the gain in freshly fitted trees."""
        if self.family == "logistic":
            return list(zip(feature_names, self.weights.tolist()))
        splits = self.nodes[self.nodes["slot"] != LEAF]
        gains = np.bincount(splits["slot"], splits["gain"], len(feature_names))
        return list(zip(feature_names, (gains / (gains.sum() or 1.0)).tolist()))

    def cut_down(self, n_trees: int, max_depth: int) -> "Model":
        """Return the first ``n_trees`` trees, truncated to ``max_depth``.

        Internal nodes must have their own ``leaf_value`` set.
        """
        levels = self.links().levels()
        nodes = self.nodes.copy()
        if max_depth < len(levels):
            for field_name in ("slot", "low", "high"):
                nodes[field_name][levels[max_depth]] = LEAF
        truncated_nodes = nodes[np.sort(np.concatenate(levels[: max_depth + 1]))]
        return replace(
            self, nodes=truncated_nodes[truncated_nodes["tree_no"] < n_trees]
        )
