"""Partition the feature space into axis-aligned cells that each hold a bounded number of points.

Cells are hierarchical. Each point set starts as one cell, and an oversized cell is split into at
most ``FAN_OUT`` children, numbered ``cell * FAN_OUT + 0, 1, ...``. The splits are stored in
DataFrames, so the number of cells can scale with the data.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.frames import to_ddl
from staygauge.core.joins import salted_cogroup
from staygauge.core.storage import materialize
from staygauge.functions.hashing import uniform
from staygauge.functions.matrices import to_arrays, to_matrix
from staygauge.operators.boxes import BoxTree

FAN_OUT = 256

# Approximate sample size per cell for choosing splits. Splits only affect load balancing.
_SAMPLE_POINTS = 64 * FAN_OUT
# Approximate size of a bounding box row per feature, measured in narrow lookup rows.
_BOX_SIZE_PER_INPUT = 0.25
# Splitting stops once no cell's estimated size exceeds this multiple of the target size.
_OVERFILL_FACTOR = 3
_MIN_POINTS = 8
_QUANTILES = 16
# Arrow batches routed together, so each box gets enough points to amortise NumPy call overhead.
_BATCHES_PER_CHUNK = 5

_BOX_SCHEMA = "parent bigint, cell bigint, lower array<double>, upper array<double>"


def best_cut(points: np.ndarray) -> tuple[int, float] | None:
    """Return the feature index and threshold that best bisect the points, or None if all are equal.

    Uses the highest-variance feature unless it would split off only a few points, which would
    have too few neighbours in their own cell to prune any other cell from the search.
    """
    sorted_values = np.sort(points, axis=0)
    n_left = np.arange(1, len(points))[:, None]
    smaller_side = np.minimum(n_left, len(points) - n_left) * (
        sorted_values[1:] > sorted_values[:-1]
    )
    if not smaller_side.any():
        return None
    capped_sizes = np.minimum(smaller_side.max(axis=0), _MIN_POINTS)
    with np.errstate(over="ignore", invalid="ignore"):
        dim = np.lexsort((points.var(axis=0), capped_sizes))[-1]
    return dim, sorted_values[1 + smaller_side[:, dim].argmax(), dim]


def clearest_cut(points: np.ndarray) -> tuple[int, float] | None:
    """Choose a split at a wide gap in a sample of dense points, falling back to ``best_cut``.

    A wide margin means few points need to search across the boundary. Gaps are measured between
    quantiles for robustness to outliers and to sparse points between two common values.
    """
    half_quantiles = (
        np.sort(points, axis=0)[np.arange(1, _QUANTILES) * len(points) // _QUANTILES]
        / 2
    )
    n_left = np.arange(1, len(half_quantiles))[:, None]
    scores = np.diff(half_quantiles, axis=0) * (
        np.minimum(n_left, len(half_quantiles) - n_left) / len(half_quantiles)
    )
    split, dim = divmod(scores.argmax(), scores.shape[1])
    value = half_quantiles[split, dim] + half_quantiles[split + 1, dim]
    is_left = points[:, dim] < value
    return (
        (dim, value)
        if scores.any() and 0 < is_left.sum() < len(points)
        else best_cut(points)
    )


class _Part(NamedTuple):
    """A region of a cell: its sampled points and inclusive bounds."""

    points: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def halves(self, slot: int, value: float) -> list["_Part"]:
        """Split on feature ``slot`` into left (< ``value``) and right (>= ``value``) regions."""
        is_left = self.points[:, slot] < value
        left = _Part(self.points[is_left], self.lower, self.upper.copy())
        right = _Part(self.points[~is_left], self.lower.copy(), self.upper)
        left.upper[slot], right.lower[slot] = np.nextafter(value, -np.inf), value
        return [left, right]


def _split_cell(sample: pa.Table, target_size: int) -> pa.Table:
    """Bisect a sampled cell's largest part until all fit ``target_size`` or ``FAN_OUT`` is hit."""
    cell = sample["cell"][0].as_py()
    rate = sample["rate"][0].as_py()
    points = to_matrix(sample.sort_by("id")["inputs"])
    unbounded = np.full(points.shape[1], np.inf)
    parts = [_Part(points, -unbounded, unbounded)]
    while len(parts) < FAN_OUT and len(parts[-1].points) > target_size * rate:
        split = (clearest_cut if rate < 1 else best_cut)(parts[-1].points)
        if split is None:
            break
        parts = sorted(
            parts[:-1] + parts[-1].halves(*split), key=lambda part: len(part.points)
        )

    sizes = np.array([len(part.points) for part in parts])
    return pa.table(
        {
            "parent": np.full(len(parts), cell),
            "cell": cell * FAN_OUT + np.arange(len(parts)),
            "lower": to_arrays(np.array([part.lower for part in parts])),
            "upper": to_arrays(np.array([part.upper for part in parts])),
            "n_points": sizes / rate,
            # The sampling rate never decreases, so these points are sampled again at the next
            # level and no child cell gets an empty sample.
            "rate": np.minimum(rate * np.maximum(_SAMPLE_POINTS / sizes, 1), 1),
        }
    )


class _CellRouter:
    """Routes points from their current cell to each child cell within their search radius.

    A routed point inherits the child's id and, during index construction, its sampling rate.
    With ``away_only``, a point is never routed to its own ``home`` cell.
    """

    def __init__(self, boxes: pa.Table, effort: float, away_only: bool):
        boxes = boxes.sort_by("parent")
        self._effort, self._away_only = effort, away_only
        self._parents = np.asarray(boxes["parent"])
        self._lower, self._upper = (
            to_matrix(boxes[bound]) for bound in ("lower", "upper")
        )
        inherited_cols = {"cell", "rate"} & set(boxes.column_names)
        self._handed_down = {name: np.asarray(boxes[name]) for name in inherited_cols}

    def __call__(self, points: pa.Table) -> pa.Table:
        points = points.sort_by("cell")
        features = to_matrix(points["inputs"])
        sq_radii = np.asarray(points["reach"])
        sq_radii = np.multiply(
            sq_radii, self._effort, out=sq_radii.copy(), where=np.isfinite(sq_radii)
        )
        cells, starts = np.unique(points["cell"], return_index=True)
        rows, boxes = [np.zeros(0, int)], [np.zeros(0, int)]
        for cell, start, end in zip(cells, starts, [*starts[1:], len(points)]):
            children = slice(*self._parents.searchsorted([cell, cell + 1]))
            tree = BoxTree(self._lower[children], self._upper[children])
            for box, matches in tree.within_reach(
                features[start:end], sq_radii[start:end]
            ):
                boxes.append(np.full(len(matches), children.start + box))
                rows.append(start + matches)
        rows, boxes = np.concatenate(rows), np.concatenate(boxes)
        if self._away_only:
            is_other_cell = (
                self._handed_down["cell"][boxes] != np.asarray(points["home"])[rows]
            )
            rows, boxes = rows[is_other_cell], boxes[is_other_cell]
        routed = points.take(rows)
        columns = dict(zip(routed.column_names, routed.columns))
        return pa.table(
            columns | {name: col[boxes] for name, col in self._handed_down.items()}
        )


def compute_bounding_box(points: pa.Table) -> dict[str, pa.Array]:
    """Return the points' ``lower`` and ``upper`` bounds as columns, null except in the first row."""
    features = to_matrix(points["inputs"])
    first_row_only = pa.array([0] + [None] * (len(points) - 1))
    corners = {"lower": features.min(axis=0), "upper": features.max(axis=0)}
    return {
        name: to_arrays(corner[None]).take(first_row_only)
        for name, corner in corners.items()
    }


@dataclass
class CellIndex:
    """Hierarchical spatial index over point sets. At most ``cell_rows`` points may be identical."""

    set_sizes: Mapping[int, int]
    width: int
    cell_rows: int
    n_tasks: int
    level_sizes: list[int] = field(default_factory=list, init=False)

    @property
    def n_points(self) -> int:
        """The total number of points across all sets."""
        return sum(self.set_sizes.values())

    @property
    def largest_set(self) -> int:
        """The size of the largest set, an upper bound on the points routed to any one cell."""
        return max(self.set_sizes.values())

    def _descend(
        self,
        points: DataFrame,
        boxes: DataFrame,
        n_boxes: int,
        effort: float = 1.0,
        away_only: bool = False,
    ) -> DataFrame:
        """Route points down one level: map-side if the boxes can be broadcast, else by cogroup."""
        spark = points.sparkSession
        columns = points.columns
        schema = to_ddl(dict(points.dtypes))
        if n_boxes * self.width * _BOX_SIZE_PER_INPUT > settings.max_broadcast_rows(
            spark
        ):
            return salted_cogroup(
                points.withColumn("parent", F.col("cell")),
                boxes,
                "parent",
                lambda group, children: _CellRouter(children, effort, away_only)(
                    group.select(columns)
                ),
                schema,
                most_per_key=self.largest_set,
                n_tasks=self.n_tasks,
            )
        router = _CellRouter(boxes.toArrow(), effort, away_only)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
                yield from router(pa.Table.from_batches(chunk)).to_batches()

        return points.mapInArrow(route_batches, schema)

    def assign(self, points: DataFrame) -> DataFrame:
        """Build the index level by level and add each point's ``cell``."""
        rates = [min(_SAMPLE_POINTS / size, 1.0) for size in self.set_sizes.values()]
        rate = F.map_from_arrays(F.lit(list(self.set_sizes)), F.lit(rates))[
            F.col("set_no")
        ]
        assigned_df = points.withColumn("rate", rate).selectExpr(
            "*", "bigint(set_no) cell", "0d reach"
        )
        target_size = self.cell_rows
        largest_cell_size = self.largest_set

        def split_cell(sample: pa.Table) -> pa.Table:
            return _split_cell(sample, target_size)

        while largest_cell_size > _OVERFILL_FACTOR * target_size:
            if self.level_sizes:
                assigned_df = materialize(assigned_df.sortWithinPartitions("cell"))
            samples = assigned_df.filter(
                uniform(["id"], "cells") < F.col("rate")
            ).groupBy("cell")
            boxes = samples.applyInArrow(
                split_cell, f"{_BOX_SCHEMA}, n_points double, rate double"
            )
            boxes = materialize(boxes)
            n_boxes, largest_cell_size = boxes.agg(
                F.count("*"), F.max("n_points")
            ).first()
            self.level_sizes.append(n_boxes)
            assigned_df = self._descend(assigned_df, boxes, n_boxes)
        return assigned_df.drop("rate", "reach")

    def visits(
        self, points: DataFrame, bounds_df: DataFrame, effort: float = 1.0
    ) -> DataFrame:
        """Pair each point with every other cell within a squared distance of ``effort * reach``.

        ``bounds_df`` holds the tight bounds from ``compute_bounding_box``, which prune more cells
        than the split boundaries would. The output ``cell`` column is the cell to search.
        """
        parent_expr = f"(cell - pmod(cell, {FAN_OUT})) div {FAN_OUT} as parent"
        levels = [
            bounds_df.filter(F.isnotnull("lower")).selectExpr(
                parent_expr, "cell", "lower", "upper"
            )
        ]
        for _ in self.level_sizes[1:]:
            levels[0] = materialize(levels[0])
            levels.insert(
                0, _compute_parent_boxes(levels[0]).selectExpr(parent_expr, "*")
            )
        probes = points.selectExpr(
            "id", "inputs", "reach", "cell home", "bigint(set_no) cell"
        )
        for level, n_boxes in zip(levels, self.level_sizes):
            probes = self._descend(
                probes, level, n_boxes, effort, away_only=level is levels[-1]
            )
        return probes.drop("home")


def _compute_parent_boxes(boxes: DataFrame) -> DataFrame:
    """Compute each parent's bounding box from its children, of which it has at most ``FAN_OUT``."""
    bound_exprs = [
        F.expr(
            f"reduce(collect_list({bound}), first({bound}), "
            f"(outer, next) -> zip_with(outer, next, (a, b) -> {sql_func}(a, b))) as {bound}"
        )
        for bound, sql_func in (("lower", "least"), ("upper", "greatest"))
    ]
    return boxes.groupBy(F.col("parent").alias("cell")).agg(*bound_exprs)
