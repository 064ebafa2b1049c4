"""NumPy routines for boosted trees: feature binning, gradient histograms and split finding.

Uses the regularised second-order objective of Chen and Guestrin (KDD 2016). Trees are stored as
complete binary trees. The node at ``position`` within a level has index ``2**level + position``,
and its left (low) and right (high) children have the positions ``position`` and
``position + 2**level``. An unsplit node routes all of its rows to the left child.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from staygauge.models.candidates import Boosted
from staygauge.models.model import LEAF, NODE, Model, sigmoid

# Sentinel for unsplit nodes. It indexes the last bin, which no row can exceed.
_NO_SPLIT = -1
# Gradients are quantised to multiples of 1 / _FIXED_POINT_SCALE. This makes their sums exact, so
# the model does not depend on partitioning or on the order in which partial sums are merged.
_FIXED_POINT_SCALE = 2.0**16
# Features are aggregated as a group as long as their joint bin code fits in a byte.
_JOINT_BINS = 256


class Binning:
    """Discretises each feature into bins, concatenated into a single histogram row."""

    def __init__(self, cuts_by_slot: Sequence[np.ndarray]):
        self.cuts = cuts_by_slot
        sizes = [len(cuts) + 1 for cuts in self.cuts]
        self.starts = np.cumsum([0, *sizes])
        self.slot_of_bin = np.repeat(np.arange(len(sizes)), sizes)
        self.upper_edges = np.concatenate([[*cuts, np.inf] for cuts in self.cuts])

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices of a feature matrix, with shape (n_features, n_rows)."""
        bins = [
            cuts.searchsorted(values, "right")
            for cuts, values in zip(self.cuts, features.T)
        ]
        return np.array(bins, np.uint8)


class _JointInputs(NamedTuple):
    """A feature group with per-row joint bin codes and a code-to-bin indicator matrix."""

    slots: list[int]
    codes: np.ndarray
    bin_nos: np.ndarray
    parts: np.ndarray


class BinnedRows:
    """A block of binned rows, optimised for evaluating many trees.

    For every bin used by a split, it caches a bitmap of the rows above that bin. Evaluating a
    split is then a lookup, and tree traversal processes eight rows per byte.
    """

    def __init__(self, bins: np.ndarray, bin_starts: np.ndarray):
        self.bins = bins
        self.bin_starts = bin_starts
        self._sizes = np.diff(bin_starts).tolist()
        self._above = np.zeros((bin_starts[-1], (bins.shape[1] + 7) // 8), np.uint8)
        # Maps global bin index to (slot, local bin) for bitmaps that are not computed yet.
        self._unused = dict(
            enumerate(
                (slot, i) for slot, size in enumerate(self._sizes) for i in range(size)
            )
        )

    def _join(self, slots: list[int]) -> _JointInputs:
        sizes = [self._sizes[slot] for slot in slots]
        codes = self.bins[slots[0]]
        for slot, size in zip(slots[1:], sizes[1:]):
            codes = codes * np.uint8(size) + self.bins[slot]
        local_bins = np.concatenate([np.arange(size) for size in sizes])
        strides = np.repeat(math.prod(sizes) // np.cumprod(sizes), sizes)
        decoded_bins = (
            np.arange(math.prod(sizes))[:, None] // strides % np.repeat(sizes, sizes)
        )
        bin_nos = np.repeat(self.bin_starts[slots], sizes) + local_bins
        return _JointInputs(
            slots, codes, bin_nos, (decoded_bins == local_bins).astype(float)
        )

    @cached_property
    def _joint_inputs(self) -> list[_JointInputs]:
        groups, n_joint_bins = [[]], 1
        for size, slot in sorted(zip(self._sizes, range(len(self._sizes)))):
            if n_joint_bins * size > _JOINT_BINS:
                groups, n_joint_bins = [*groups, []], 1
            groups[-1].append(slot)
            n_joint_bins *= size
        return [self._join(slots) for slots in groups if len(slots) > 1]

    def sums_by_bin(
        self,
        rows: np.ndarray,
        values: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        slots: set[int],
    ) -> np.ndarray:
        """Sum the complex ``values`` of ``rows`` by node and bin for each feature in ``slots``.

        Low-cardinality features, such as indicators, share a single scan of the rows.
        """
        sums = np.zeros((n_nodes, self.bin_starts[-1]), complex)
        remaining_slots = set(slots)
        for group in self._joint_inputs:
            if len(remaining_slots.intersection(group.slots)) > 1:
                remaining_slots.difference_update(group.slots)
                code_sums = np.zeros(n_nodes * len(group.parts), complex)
                np.add.at(
                    code_sums, nodes * len(group.parts) + group.codes.take(rows), values
                )
                pairs = group.parts.T @ code_sums.view(float).reshape(n_nodes, -1, 2)
                sums[:, group.bin_nos] = pairs.view(complex)[:, :, 0]
                for slot in set(group.slots) - slots:
                    sums[:, self.bin_starts[slot] : self.bin_starts[slot + 1]] = 0
        flat = sums.reshape(-1)
        offsets = nodes * sums.shape[1]
        for slot in remaining_slots:
            np.add.at(
                flat[self.bin_starts[slot] :],
                offsets + self.bins[slot].take(rows),
                values,
            )
        return flat

    def positions(self, split_bins: np.ndarray, level: int) -> np.ndarray:
        """Return each row's node position at ``level``, with shape (n_trees, n_rows)."""
        for bin_no in self._unused.keys() & split_bins.ravel().tolist():
            slot, local_bin = self._unused.pop(bin_no)
            self._above[bin_no] = np.packbits(self.bins[slot] > local_bin)
        n_trees = len(split_bins)
        n_rows = self.bins.shape[1]
        node_masks = np.full((n_trees, 1, self._above.shape[1]), 255, np.uint8)
        positions = np.zeros((n_trees, n_rows), np.min_scalar_type(2**level))
        for width in 2 ** np.arange(level, dtype=positions.dtype):
            right = node_masks & self._above[split_bins[:, width : 2 * width]]
            node_masks = np.concatenate([node_masks ^ right, right], axis=1)
            positions += (
                np.unpackbits(np.bitwise_or.reduce(right, 1), axis=1, count=n_rows)
                * width
            )
        return positions


class BoostingStep(NamedTuple):
    """The ensemble state a task needs to build gradient histograms for the current tree level.

    ``last_low_bins`` holds the splits of the finished trees not yet included in the cached margins,
    followed by those of the current tree. ``leaf_values`` covers only those finished trees.
    """

    depth: int
    last_low_bins: np.ndarray
    leaf_values: np.ndarray
    level: int = 0
    summed_positions: Sequence[int] = ()
    drawn_slots: Sequence[int] = ()
    row_draw: int = 1
    subsample: float = 1.0

    def current_margins(self, rows: BinnedRows, margins: np.ndarray) -> np.ndarray:
        """Return the cached margins (log odds) plus the output of trees finished since."""
        leaves = rows.positions(self.last_low_bins, self.depth)
        return sum(map(np.take, self.leaf_values, leaves), margins)

    def gradient_sums(
        self,
        rows: BinnedRows,
        labels: np.ndarray,
        keys: np.ndarray,
        margins: np.ndarray,
    ) -> np.ndarray:
        """Return interleaved gradient and hessian sums for each selected node and bin."""
        (row_positions,) = rows.positions(self.last_low_bins[-1:], self.level)
        is_selected = np.zeros(len(row_positions), bool)
        for position in self.summed_positions:
            is_selected |= row_positions == position
        if self.subsample < 1:
            is_selected &= keys * np.uint32(self.row_draw) < int(self.subsample * 2**32)
        selected = np.flatnonzero(is_selected)

        leaves = rows.positions(self.last_low_bins[:-1], self.depth).take(
            selected, axis=1
        )
        p = sigmoid(sum(map(np.take, self.leaf_values, leaves), margins.take(selected)))
        # Pack gradient and hessian into one complex number to sum both in a single scan.
        pairs = np.empty(len(p), complex)
        pairs.real = np.rint((p - labels.take(selected)) * _FIXED_POINT_SCALE)
        pairs.imag = np.floor(p * (1 - p) * _FIXED_POINT_SCALE) + 1
        n_nodes = len(self.summed_positions)
        node_nos = np.zeros(2**self.level, int)
        node_nos[self.summed_positions] = np.arange(n_nodes)
        nodes = node_nos.take(row_positions.take(selected))
        return rows.sums_by_bin(
            selected, pairs, nodes, n_nodes, set(self.drawn_slots)
        ).view(float)


class Ensemble:
    """Training state of a boosted model. Trees are grown sequentially, one level per pass.

    Every split uses gradients that account for all earlier trees. Only the sibling with the smaller
    hessian sum is aggregated; the other is derived from the parent by histogram subtraction.
    """

    def __init__(self, params: Boosted, bias: float, binning: Binning, seed: int):
        self.settings = params
        self.bias = bias
        self.binning = binning
        n_trees = params.n_estimators
        n_leaves = 2**params.max_depth
        n_features = len(binning.cuts)
        n_sampled = max(int(n_features * params.colsample_bytree), 1)
        fields = [
            ("row_draw", "u4"),
            ("drawn_slots", "i4", (n_sampled,)),
            ("last_low_bin", "i4", (n_leaves,)),
            ("gain", "f4", (n_leaves,)),
            ("leaf_value", "f4", (n_leaves,)),
        ]
        rng = np.random.default_rng(seed)
        self.trees = np.zeros(n_trees, fields)
        self.trees["row_draw"] = 2 * rng.integers(2**31, size=n_trees) + 1
        self.trees["drawn_slots"] = rng.random((n_trees, n_features)).argsort()[
            :, :n_sampled
        ]
        self.trees["last_low_bin"] = _NO_SPLIT
        self._n_handed_over = 0
        self._start_tree(0)

    def _start_tree(self, tree_no: int) -> None:
        self._tree_no, self._level = tree_no, 0
        self._summed, self._parent_sums = np.zeros(1, int), None

    @property
    def is_finished(self) -> bool:
        """Whether all trees are grown."""
        return self._tree_no == len(self.trees)

    def _newer_trees(self) -> BoostingStep:
        pending = self.trees[self._n_handed_over : self._tree_no + 1]
        finished = pending[: self._tree_no - self._n_handed_over]
        return BoostingStep(
            self.settings.max_depth, pending["last_low_bin"], finished["leaf_value"]
        )

    def hand_over_trees(self) -> BoostingStep:
        """Return a step that adds finished trees to the cached margins. Later steps omit them."""
        step, self._n_handed_over = self._newer_trees(), self._tree_no
        return step

    def step(self) -> BoostingStep:
        """Return the step to run in the next pass."""
        tree = self.trees[self._tree_no]
        return self._newer_trees()._replace(
            level=self._level,
            summed_positions=self._summed.tolist(),
            drawn_slots=tree["drawn_slots"].tolist(),
            row_draw=int(tree["row_draw"]),
            subsample=self.settings.subsample,
        )

    def _newton_step(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value and its structure score from gradient and hessian sums."""
        gradient, hessian = sums
        numerator = (
            np.clip(gradient, -self.settings.reg_alpha, self.settings.reg_alpha)
            - gradient
        )
        value = numerator / np.maximum(
            hessian + self.settings.reg_lambda, 1 / _FIXED_POINT_SCALE
        )
        return value, numerator * value

    def _with_siblings(
        self, gradient_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return active node positions and their (2, n_nodes, n_bins) gradient and hessian sums."""
        histograms = gradient_sums.reshape(-1, self.binning.starts[-1], 2)
        sums = np.ascontiguousarray(np.moveaxis(histograms, 2, 0)) / _FIXED_POINT_SCALE
        if not self._level:
            return self._summed, sums
        positions = np.concatenate(
            [self._summed, self._summed ^ 2 ** (self._level - 1)]
        )
        return positions, np.concatenate([sums, self._parent_sums - sums], axis=1)

    def grow(self, gradient_sums: np.ndarray) -> None:
        """Split the nodes of the current level using the aggregated gradient histograms."""
        params = self.settings
        binning = self.binning
        tree = self.trees[self._tree_no]
        (positions, sums), width = self._with_siblings(gradient_sums), 2**self._level
        cumulative = sums.cumsum(axis=2)
        left = (
            cumulative - (cumulative - sums)[:, :, binning.starts[binning.slot_of_bin]]
        )
        totals = cumulative[:, :, -1:] / len(tree["drawn_slots"])
        right = totals - left

        (
            (left_value, left_score),
            (right_value, right_score),
            (parent_value, parent_score),
        ) = map(self._newton_step, (left, right, totals))
        is_valid = np.minimum(left[1], right[1]) >= max(
            params.min_child_weight, 1 / _FIXED_POINT_SCALE
        )
        gains = np.where(is_valid, left_score + right_score - parent_score, 0)
        nodes = np.flatnonzero(gains.max(axis=1) > params.gamma)
        best = (nodes, gains[nodes].argmax(axis=1))
        split = positions[nodes]

        tree["last_low_bin"][width + split], tree["gain"][width + split] = (
            best[1],
            gains[best],
        )
        tree["leaf_value"][positions] = params.learning_rate * parent_value[:, 0]
        tree["leaf_value"][split] = params.learning_rate * left_value[best]
        tree["leaf_value"][width + split] = params.learning_rate * right_value[best]
        if self._level + 1 == params.max_depth or not len(nodes):
            self._start_tree(self._tree_no + 1)
        else:
            self._level += 1
            self._summed = split + width * (right[1][best] < left[1][best])
            self._parent_sums = sums[:, nodes]

    def to_model(self, leaf_covers: np.ndarray) -> Model:
        """Build the final model, given the row count of each leaf in each tree."""
        trees, depth = self.trees, self.settings.max_depth
        nodes = np.zeros((len(trees), 2 ** (depth + 1)), NODE)
        nodes["tree_no"] = np.arange(len(trees))[:, None]
        internal, leaves = np.split(nodes, 2, axis=1)
        internal["slot"] = self.binning.slot_of_bin[trees["last_low_bin"]]
        internal["threshold"] = self.binning.upper_edges[trees["last_low_bin"]]
        internal["gain"] = trees["gain"]
        leaves["slot"] = leaves["low"] = leaves["high"] = LEAF
        leaves["leaf_value"] = trees["leaf_value"]
        leaves["cover"] = leaf_covers

        node_nos = np.arange(nodes.shape[1]) - 1
        for width in 2 ** np.arange(depth)[::-1]:
            parents, left, right = np.split(nodes[:, width : 4 * width], 3, axis=1)
            parents["low"], parents["high"] = np.split(
                node_nos[2 * width : 4 * width], 2
            )
            parents["cover"] = left["cover"] + right["cover"]
            # Replace each unsplit node with its left child.
            unsplit = right["cover"] == 0
            parents[unsplit] = left[unsplit]
            left["cover"][unsplit] = 0
        nodes["node_no"] = node_nos
        return Model(self.settings.family, self.bias, nodes=nodes[nodes["cover"] > 0])
