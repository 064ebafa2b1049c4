"""NumPy routines for branches: subtrees rooted at a node with a bounded row count."""

import io
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from staygauge.models.boosted_trees import Binning
from staygauge.models.model import LEAF, NODE

# Sentinel split bin for leaf nodes; no row can exceed it.
NO_SPLIT = 255

# Two counts are packed into one integer: rows in the low 32 bits, churners in the high 32 bits.
_HALF_BITS = 32
_LOW_32_MASK = 2**_HALF_BITS - 1
# Number of levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_PASS = 4


def _gini_gains(cover, churners, left_cover, left_churners) -> np.ndarray:
    cover = cover.astype(float)
    left_cover = left_cover.astype(float)
    diff = left_churners * cover - churners * left_cover
    return diff * diff / np.maximum(left_cover * (cover - left_cover) * cover, 1)


def _find_best_splits(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return nodes with positive gain, with their best sampled feature, split bin and left counts.

    ``counts`` has shape (n_nodes, n_draws, n_bins). Deep nodes are sparse, so empty bins are skipped.
    """
    _, n_draws, n_bins = counts.shape
    nonzero = np.flatnonzero(counts.ravel() != 0)
    histogram_ids = nonzero // n_bins
    sizes = totals.repeat(n_draws)
    left = counts.take(nonzero).cumsum() - (sizes.cumsum() - sizes).take(histogram_ids)
    parent = sizes.take(histogram_ids)
    nodes = histogram_ids // n_draws
    gains = _gini_gains(
        parent & _LOW_32_MASK,
        parent >> _HALF_BITS,
        left & _LOW_32_MASK,
        left >> _HALF_BITS,
    )
    max_gains = np.full(len(totals), np.finfo(float).tiny)
    np.maximum.at(max_gains, nodes, gains)
    best = np.flatnonzero(gains == max_gains.take(nodes))
    best = best[np.diff(nodes[best], prepend=-1) > 0]
    return (
        nodes[best],
        histogram_ids[best] % n_draws,
        nonzero[best] % n_bins,
        left[best],
    )


class Branch(NamedTuple):
    """A subtree in breadth-first order. The children of the k-th split are nodes 2k - 1 and 2k."""

    slots: np.ndarray
    last_low_bins: np.ndarray
    cover: np.ndarray
    churners: np.ndarray

    @classmethod
    def leaf(cls, cover: int, churners: int) -> "Branch":
        """Create a branch consisting of a single leaf."""
        return cls(*np.array([[0], [NO_SPLIT], [cover], [churners]]))

    @classmethod
    def grow(
        cls,
        bins: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        n_levels: int,
        n_draws: int,
        random: np.random.Generator,
    ) -> "Branch":
        """Grow a branch using Gini impurity, sampling ``n_draws`` candidate features per node.

        ``bins`` has shape (n_rows, n_features); ``sample_weights`` holds each row's multiplicity.
        """
        n_features = bins.shape[1]
        n_bins = int(bins.max()) + 1
        flat_bins = bins.ravel()
        weights = sample_weights * (1 + (labels.astype(np.int64) << _HALF_BITS))
        offsets = np.arange(len(bins)) * n_features
        nodes = np.zeros(len(bins), np.intp)
        totals, levels = weights.sum(keepdims=True), []
        while len(totals):
            slots = np.zeros(len(totals), np.intp)
            split_bins = np.full(len(totals), NO_SPLIT, np.uint8)
            cover = totals & _LOW_32_MASK
            churners = totals >> _HALF_BITS
            levels.append((slots, split_bins, cover, churners))
            is_impure = (churners > 0) & (churners < cover)
            impure = np.flatnonzero(is_impure)
            if len(levels) > n_levels or not len(impure):
                break
            # Assign rows in leaves to a dummy node until there are enough to justify filtering.
            node_map = np.full(len(totals) + 1, len(impure))
            node_map[impure] = np.arange(len(impure))
            nodes = node_map.take(nodes)
            if np.count_nonzero(is_active := nodes < len(impure)) < 0.85 * len(nodes):
                rows = np.flatnonzero(is_active)
                nodes = nodes.take(rows)
                offsets = offsets.take(rows)
                weights = weights.take(rows)

            sampled = (
                random.random((len(impure) + 1, n_features))
                .argsort()[:, :n_draws]
                .T.copy()
            )
            counts = np.zeros((len(impure) + 1, n_draws, n_bins), np.int64)
            histogram_offsets = nodes * (n_draws * n_bins)
            for draw, slot_by_node in enumerate(sampled):
                row_bins = flat_bins.take(offsets + slot_by_node.take(nodes))
                np.add.at(
                    counts.ravel()[draw * n_bins :],
                    histogram_offsets + row_bins,
                    weights,
                )
            split, draws, cuts, left_counts = _find_best_splits(
                counts[:-1], totals[impure]
            )
            slots[impure[split]], split_bins[impure[split]] = (
                sampled[draws, split],
                cuts,
            )

            left_children = np.full(len(impure) + 1, 2 * len(split))
            left_children[split] = 2 * np.arange(len(split))
            row_bins = flat_bins.take(offsets + np.append(slots[impure], 0).take(nodes))
            goes_right = row_bins > np.append(
                split_bins[impure], np.uint8(NO_SPLIT)
            ).take(nodes)
            nodes = left_children.take(nodes) + goes_right
            totals = np.column_stack(
                [left_counts, totals[impure[split]] - left_counts]
            ).ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def packed(self) -> bytes:
        """Serialise the branch as a compressed NumPy array."""
        fields, buffer = np.stack(self), io.BytesIO()
        np.save(buffer, fields.astype(np.min_scalar_type(fields.max())))
        return zlib.compress(buffer.getvalue(), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> "Branch":
        """Deserialise a branch from the output of ``packed()``."""
        slots, split_bins, *counts = np.load(io.BytesIO(zlib.decompress(packed)))
        return cls(slots.astype(np.intp), split_bins.astype(np.uint8), *counts)

    def _lows(self) -> np.ndarray:
        """Return the index of each node's left child. Leaves point to themselves."""
        is_split = self.last_low_bins != NO_SPLIT
        return np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split)))

    def gains(self) -> np.ndarray:
        """Return the Gini gain of each node's split."""
        left = self._lows()
        return _gini_gains(
            self.cover, self.churners, self.cover[left], self.churners[left]
        )

    def _steps(self, bins: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Traverse a few levels at a time, yielding the active rows' offsets and node paths."""
        left_children, flat = self._lows(), bins.ravel()
        offsets = np.arange(len(bins)) * bins.shape[1]
        nodes = np.zeros(len(bins), np.intp)
        while len(nodes):
            path = [nodes]
            for _ in range(_LEVELS_PER_PASS):
                goes_right = flat.take(
                    offsets + self.slots.take(nodes)
                ) > self.last_low_bins.take(nodes)
                path.append(nodes := left_children.take(nodes) + goes_right)
            yield offsets, path
            rows = np.flatnonzero(self.last_low_bins.take(nodes) != NO_SPLIT)
            offsets = offsets.take(rows)
            nodes = nodes.take(rows)

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return the churn rate of the leaf that each row reaches."""
        leaves = np.zeros(len(bins), np.intp)
        for offsets, path in self._steps(bins):
            leaves[offsets // bins.shape[1]] = path[-1]
        return self.churners.take(leaves) / self.cover.take(leaves)

    def path_contributions(self, bins: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to the churn rate along each row's decision path."""
        churn_rates = self.churners / self.cover
        contributions = np.zeros(bins.size)
        for offsets, path in self._steps(bins):
            for parent, child in zip(path, path[1:]):
                deltas = churn_rates.take(child) - churn_rates.take(parent)
                np.add.at(contributions, offsets + self.slots.take(parent), deltas)
        return contributions.reshape(bins.shape)

    def level_ends(self) -> list[int]:
        """Return the cumulative node count at the end of each level."""
        n_splits = np.cumsum(self.last_low_bins != NO_SPLIT)
        ends = [1]
        while ends[-1] < len(n_splits):
            ends.append(1 + 2 * int(n_splits[ends[-1] - 1]))
        return ends

    def node_table(self, binning: Binning, n_levels: int) -> np.ndarray:
        """Return the nodes down to depth ``n_levels`` as a ``NODE`` array, numbered from 0."""
        n_nodes = self.level_ends()[: n_levels + 1][-1]
        split = np.flatnonzero(self.last_low_bins != NO_SPLIT)[: n_nodes // 2]
        nodes = np.zeros(n_nodes, NODE)
        nodes["node_no"], nodes["cover"] = np.arange(n_nodes), self.cover[:n_nodes]
        nodes["leaf_value"] = self.churners[:n_nodes] / nodes["cover"]
        nodes["slot"] = nodes["low"] = nodes["high"] = LEAF
        nodes["slot"][split], nodes["gain"][split] = (
            self.slots[split],
            self.gains()[split],
        )
        bin_nos = binning.starts[self.slots[split]] + self.last_low_bins[split]
        nodes["threshold"][split] = binning.upper_edges[bin_nos]
        nodes["low"][split] = 2 * np.arange(len(split)) + 1
        nodes["high"][split] = nodes["low"][split] + 1
        return nodes
