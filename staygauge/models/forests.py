"""Training of depth-limited forests on large sets, with one Spark aggregation per level.

Spark ML caches a bootstrap count and a node ID for every row and tree, which is many times the size
of the data. Here only the binned rows are cached, and bootstrap counts are derived from row keys.
Each pass builds class histograms by tree, node and bin in each partition, reduces them by tree, and
splits each tree on its reducer. Histogram size does not depend on the number of rows.
"""

import math
from collections import ChainMap
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from staygauge.models.boosted_trees import Binning
from staygauge.models.boosting import Block, build_binned_blocks, binning_of
from staygauge.models.candidates import SEED, Forest, Tree
from staygauge.models.model import LEAF, NODE, Model
from staygauge.models.training_sets import FittedModels, TrainingSets
from staygauge.session import run_concurrently

# Histograms double in size with every level, so deeper forests are not grown from them alone.
MAX_HISTOGRAM_DEPTH = 10

_MAX_CONCURRENT_SETS = 2
# Small enough to fit in the CPU cache.
_ROWS_PER_BATCH = 24_000
# Maps 16 random bits to a bootstrap count from the Poisson distribution with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def bootstrap_counts(keys: np.ndarray, tree_no: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, derived from its 32-bit key."""
    multiplier_a, multiplier_b = (
        np.random.SeedSequence([SEED, tree_no]).generate_state(2) | 1
    )
    hashes = keys * multiplier_a
    return _POISSON_LOOKUP.take((hashes ^ hashes >> 15) * multiplier_b >> 16)


def row_weights(family: str, keys: np.ndarray, tree_no: int) -> np.ndarray:
    """Return a tree's sample weights: bootstrap counts for a forest, otherwise all ones."""
    return (
        bootstrap_counts(keys, tree_no)
        if family == Forest.family
        else np.ones(len(keys), np.uint8)
    )


def feature_subset_size(family: str, n_features: int) -> int:
    """Return the number of features considered per split: the square root for a forest, else all."""
    return math.ceil(math.sqrt(n_features)) if family == Forest.family else n_features


def _make_leaves(
    tree_no: int, first_node_no: int, class_counts: np.ndarray
) -> np.ndarray:
    """Create a leaf for each pair of (non-churner, churner) counts."""
    nodes = np.zeros(len(class_counts), NODE)
    nodes["tree_no"], nodes["node_no"] = tree_no, first_node_no + np.arange(
        len(class_counts)
    )
    nodes["slot"] = nodes["low"] = nodes["high"] = LEAF
    nodes["cover"] = class_counts.sum(axis=1)
    nodes["leaf_value"] = class_counts[:, 1] / nodes["cover"]
    return nodes


@dataclass(frozen=True)
class _GrowingTree:
    """A partially grown tree in level order. The frontier to split next starts at ``first_open``.

    A node with at most ``leaf_rows`` rows remains a leaf.
    """

    family: str
    leaf_rows: int
    tree_no: int
    nodes: np.ndarray
    last_low_bins: np.ndarray
    first_open: int = 0
    level: int = 0

    @property
    def is_growing(self) -> bool:
        """Whether any frontier node has enough rows to be split."""
        return bool((self.nodes["cover"][self.first_open :] > self.leaf_rows).any())

    def _drawn_slots(self, n_features: int) -> np.ndarray:
        """Sample feature indices for each frontier node, with shape (subset size, nodes)."""
        rng = np.random.default_rng([SEED, self.tree_no, self.level + 1])
        permutations = rng.random(
            (len(self.nodes) - self.first_open, n_features)
        ).argsort()
        return permutations[:, : feature_subset_size(self.family, n_features)].T

    def class_counts(self, binning: Binning, batches: Iterable[tuple]) -> np.ndarray:
        """Return weighted row counts by sampled feature, frontier node, class and bin."""
        is_leaf = self.nodes["slot"] == LEAF
        n_bins = np.diff(binning.starts).max()
        split_features = np.maximum(self.nodes["slot"], 0).astype(np.intp)
        left_children = np.where(
            is_leaf, self.nodes["node_no"], self.nodes["low"]
        ).astype(np.intp)
        # Rows that reached a shallower leaf are counted in a dummy node, placed before the frontier.
        sampled_features = np.pad(
            self._drawn_slots(len(binning.cuts)), [(0, 0), (1, 0)]
        )
        counts = np.zeros((*sampled_features.shape, 2, n_bins), np.int64)
        for bins, labels, keys in batches:
            batch_weights = row_weights(self.family, keys, self.tree_no)
            rows = np.flatnonzero(batch_weights > 0)
            offsets = rows * bins.shape[1]
            node_idx = np.zeros(1, np.intp)
            for _ in range(self.level):
                goes_right = bins.take(
                    offsets + split_features.take(node_idx)
                ) > self.last_low_bins.take(node_idx)
                node_idx = left_children.take(node_idx) + goes_right
            frontier_idx = np.maximum(node_idx - (self.first_open - 1), 0)
            hist_offsets = (2 * frontier_idx + labels.take(rows)) * n_bins
            weights = batch_weights[rows].astype(np.int64)
            for hist, features in zip(
                counts.reshape(len(counts), -1), sampled_features
            ):
                np.add.at(
                    hist,
                    hist_offsets + bins.take(offsets + features.take(frontier_idx)),
                    weights,
                )
        return counts[:, 1:]

    def grown(self, binning: Binning, counts: np.ndarray) -> tuple:
        """Return the tree's fields after applying each frontier node's best split by Gini impurity."""
        left = (
            counts.transpose(1, 0, 3, 2).cumsum(axis=2).reshape(counts.shape[1], -1, 2)
        )
        right = left[:, -1:] - left
        nodes = self.nodes.copy()
        if not self.level and left.any():
            nodes = _make_leaves(self.tree_no, 0, left[:, -1])
        n_left = left.sum(axis=2, dtype=float)
        n_right = right.sum(axis=2, dtype=float)
        scaled_rate_diff = left[:, :, 1] * n_right - right[:, :, 1] * n_left
        gains = scaled_rate_diff**2 / np.maximum(
            n_left * n_right * (n_left + n_right), 1
        )

        has_enough_rows = nodes["cover"][self.first_open :] > self.leaf_rows
        frontier_idx = np.flatnonzero((gains.max(axis=1) > 0) & has_enough_rows)
        best = (frontier_idx, gains[frontier_idx].argmax(axis=1))
        split_idx = self.first_open + frontier_idx
        subset_idx, bins = np.divmod(best[1], counts.shape[3])
        split_features = self._drawn_slots(len(binning.cuts))[subset_idx, frontier_idx]
        nodes["slot"][split_idx], nodes["gain"][split_idx] = split_features, gains[best]
        nodes["threshold"][split_idx] = binning.upper_edges[
            binning.starts[split_features] + bins
        ]
        nodes["low"][split_idx] = len(nodes) + 2 * np.arange(len(split_idx))
        nodes["high"][split_idx] = nodes["low"][split_idx] + 1
        child_counts = np.hstack([left[best], right[best]]).reshape(-1, 2)
        split_bins = np.pad(
            self.last_low_bins, (0, len(child_counts)), constant_values=255
        )
        split_bins[split_idx] = bins
        all_nodes = np.concatenate(
            [nodes, _make_leaves(self.tree_no, len(nodes), child_counts)]
        )
        unchanged_fields = self.family, self.leaf_rows, self.tree_no
        return *unchanged_fields, all_nodes, split_bins, len(nodes), self.level + 1


def _iter_row_batches(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Yield batches of (bins, labels, keys), with bins of shape (rows, features)."""
    for block in map(Block._make, blocks):
        for start in range(0, len(block.keys), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            yield block.bins[:, rows].T.copy(), block.labels[rows], block.keys[rows]


def _grow_level(
    blocks: RDD, binning: Binning, trees: Sequence[_GrowingTree]
) -> list[_GrowingTree]:
    def build_histograms(
        partition: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        batches = list(_iter_row_batches(partition))
        return enumerate(tree.class_counts(binning, batches) for tree in trees)

    histograms = blocks.mapPartitions(build_histograms)
    totals = histograms.reduceByKey(
        np.add, min(len(trees), blocks.getNumPartitions()), int
    )
    tree_fields = totals.map(lambda kv: trees[kv[0]].grown(binning, kv[1])).collect()
    totals.cleanShuffleDependencies()
    return [_GrowingTree(*fields) for fields in tree_fields]


@contextmanager
def cached_blocks(
    sets: TrainingSets, set_no: int, binning: Binning, n_trees: int
) -> Iterator[RDD]:
    """Yield an RDD of a set's binned blocks as plain tuples, cached until the context exits."""
    blocks = build_binned_blocks(sets, [set_no], binning, n_trees).map(tuple)
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def grow_histogram_trees(
    blocks: RDD,
    binning: Binning,
    params: Forest | Tree,
    class_counts: tuple[int, int],
    leaf_rows: int = 0,
) -> Model:
    """Grow trees by splitting nodes with more than ``leaf_rows`` rows.

    ``class_counts`` holds the number of churners and non-churners, in that order.
    """
    root_counts = np.array([class_counts[::-1]])
    no_split = np.full(1, 255, np.uint8)
    trees = [
        _GrowingTree(
            params.family,
            leaf_rows,
            tree_no,
            _make_leaves(tree_no, 0, root_counts),
            no_split,
        )
        for tree_no in range(params.n_estimators)
    ]
    for _ in range(params.max_depth):
        if active_trees := [tree for tree in trees if tree.is_growing]:
            for tree in _grow_level(blocks, binning, active_trees):
                trees[tree.tree_no] = tree
    return Model(params.family, nodes=np.concatenate([tree.nodes for tree in trees]))


def _fit_set(
    sets: TrainingSets, set_no: int, candidates: Sequence[Forest]
) -> FittedModels:
    n_trees = max(candidate.n_estimators for candidate in candidates)
    params = Forest(n_trees, max(candidate.max_depth for candidate in candidates))
    binning = binning_of(sets, [set_no])
    with cached_blocks(sets, set_no, binning, n_trees) as blocks:
        full_forest = grow_histogram_trees(
            blocks, binning, params, sets.classes(set_no)
        )
    return {
        (c, set_no): full_forest.cut_down(c.n_estimators, c.max_depth)
        for c in candidates
    }


def fit_forests(
    sets: TrainingSets, set_nos: Sequence[int], candidates: Sequence[Forest]
) -> FittedModels:
    """Fit every candidate on each given set. Smaller forests are truncated from the largest."""
    jobs = [partial(_fit_set, sets, set_no, candidates) for set_no in set_nos]
    return dict(
        ChainMap(*run_concurrently(sets.rows.sparkSession, jobs, _MAX_CONCURRENT_SETS))
    )
