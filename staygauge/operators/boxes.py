"""Spatial index for finding the bounding boxes near each point without a brute-force search."""

from collections.abc import Iterator

import numpy as np

# Stops square root rounding error from pruning a box on the boundary of the search radius.
_TOLERANCE_FACTOR = 1 + 1e-12


class BoxTree:
    """Binary tree of bounding boxes, recursively split along the axis that best separates them."""

    def __init__(self, lower: np.ndarray, upper: np.ndarray):
        self._lower, self._upper = lower, upper
        self._groups = [np.arange(len(lower))]
        self._forks = {}
        for node, boxes in enumerate(self._groups):
            if len(boxes) == 1:
                continue
            order = boxes[lower[boxes].argsort(axis=0)]
            starts = np.take_along_axis(lower, order[1:], 0)
            ends = np.maximum.accumulate(np.take_along_axis(upper, order[:-1], 0))
            n_left = np.arange(1, len(boxes))[:, None]
            scores = np.minimum(n_left, len(boxes) - n_left) + len(boxes) * (
                ends < starts
            )
            split, dim = divmod(scores.argmax(), scores.shape[1])
            self._forks[node] = (
                dim,
                ends[split, dim],
                starts[split, dim],
                len(self._groups),
            )
            self._groups += [
                order[: split + 1, dim].copy(),
                order[split + 1 :, dim].copy(),
            ]

    def within_reach(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each box with the indices of the points whose search radius intersects it."""
        coords = points.T.copy()
        radii = np.sqrt(sq_radii) * _TOLERANCE_FACTOR
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if not len(rows):
                continue
            if node in self._forks:
                dim, left_end, right_start, left_child = self._forks[node]
                values = coords[dim].take(rows)
                node_radii = radii.take(rows)
                stack.append(
                    (left_child, rows.compress(values - left_end <= node_radii))
                )
                stack.append(
                    (left_child + 1, rows.compress(right_start - values <= node_radii))
                )
                continue
            (box,), queries, limit = (
                self._groups[node],
                points.take(rows, 0),
                sq_radii.take(rows),
            )
            offsets = (
                np.minimum(np.maximum(queries, self._lower[box]), self._upper[box])
                - queries
            )
            in_range = np.einsum("ij,ij->i", offsets, offsets) <= limit
            # Squaring a tiny offset underflows to 0, but a zero-radius point must match one box.
            in_range[limit == 0] = ~offsets[limit == 0].any(axis=1)
            if in_range.any():
                yield box, rows.compress(in_range)
