"""Exact k-nearest-neighbour search without an all-pairs comparison.

Points are partitioned into cells (see ``cells``), and each point searches its own cell first. The
farthest local neighbour bounds the search radius, so only points near a boundary query other cells.
Each task prunes its cell in the same way by splitting it into leaves. Duplicate points are capped
beforehand, so they cannot produce an oversized cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.frames import to_ddl
from staygauge.core.joins import salted_cogroup, hash_salt, join_lookup, top_k_per_group
from staygauge.core.storage import materialize
from staygauge.functions.hashing import uniform
from staygauge.functions.matrices import to_matrix
from staygauge.operators.boxes import BoxTree
from staygauge.operators.cells import (
    CellIndex,
    best_cut,
    compute_bounding_box,
    clearest_cut,
)

_PAIR_BATCH_SIZE = 2**18
# Number of round-robin buckets used to compute a cheap upper bound on the k-th distance.
_N_BUCKETS = 32
# Maximum points per leaf, and the approximate sample size used to choose a split.
_LEAF_POINTS = 384
_POINTS_PER_SPLIT = 96
# Use smaller cells than configured if parallelism would be too low or points are high-dimensional.
_MIN_CELLS = 64
_VALUES_PER_CELL = 2**20
_MIN_CELL_SIZE = 2048
# A task can sort this many points by cell without spilling.
_POINTS_PER_TASK = 400_000
# Conservative bound on the relative error of a squared distance computed by matrix product.
_FLOAT_ERROR = 1e-12
# Target size of the sample that is searched exactly to calibrate an approximate search.
_CALIBRATION_POINTS = 4_000

_MATCH_TYPES = {"neighbour": "bigint", "closeness": "double", "distance": "double"}
_MATCH_SCHEMA = to_ddl(_MATCH_TYPES)


def _split_into_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Partition the points into small leaves of nearby points and return their row indices."""
    leaves, stack = [], [np.arange(len(points))]
    while stack:
        rows, split = stack.pop(), None
        if len(rows) > _LEAF_POINTS:
            sample = rows[:: len(rows) // _POINTS_PER_SPLIT]
            split = clearest_cut(points[sample]) or best_cut(points[rows])
        if split is None:
            leaves.append(rows)
        else:
            is_left = points[rows, split[0]] < split[1]
            stack += [rows.compress(is_left), rows.compress(~is_left)]
    return leaves


@dataclass(frozen=True)
class _CellSearch:
    """k-NN search within one cell, ranked by ``closeness`` (optionally rounded squared distance)."""

    k: int
    decimals: int | None

    @property
    def tie_width(self) -> float:
        """Maximum difference between two squared distances that can still tie."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def _rough_distances(
        self, queries: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return approximate squared distances (points x queries) and each query's tolerance."""
        centre = points.mean(axis=0)
        points, queries = points - centre, queries - centre
        norms, query_norms = (
            np.einsum("ij,ij->i", rows, rows) for rows in (points, queries)
        )
        left = np.column_stack([-2 * points, norms, np.ones(len(points))])
        right = np.vstack([queries.T, np.ones(len(queries)), query_norms])
        return left @ right, self.tie_width + _FLOAT_ERROR * (query_norms + norms.max())

    def _bound(self, approx: np.ndarray) -> np.ndarray:
        """Return an approximate squared radius containing at least ``k + 1`` points per query."""
        if len(approx) <= self.k:
            return np.full(approx.shape[1], np.inf)
        n_buckets = min(max(_N_BUCKETS, self.k + 1), len(approx))
        buckets = approx[: len(approx) // n_buckets * n_buckets].reshape(
            -1, n_buckets, approx.shape[1]
        )
        return np.partition(buckets.min(axis=0), self.k, axis=0)[self.k]

    def _reach_in_leaves(
        self, points: np.ndarray, leaves: list[np.ndarray]
    ) -> np.ndarray:
        """Bound each point's squared search radius using only the points in its own leaf."""
        sq_radius = np.full(len(points), np.inf)
        for leaf in leaves:
            approx, tol = self._rough_distances(points[leaf], points[leaf])
            sq_radius[leaf] = np.fmin(self._bound(approx) + tol, np.inf)
        return np.maximum(sq_radius, np.finfo(float).tiny)

    def _shortlist(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        leaves: list[np.ndarray],
        sq_radius: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield batches of candidate (query, point) index pairs.

        Candidates include each query's ``k + 1`` nearest points within its radius, plus ties.
        Approximate distances to the leaves in range select the few pairs that need exact distances.
        """
        leaf_points = [points.take(leaf, 0) for leaf in leaves]
        bounds = (
            np.array([agg(x, axis=0) for x in leaf_points]) for agg in (np.min, np.max)
        )
        for leaf_no, query_rows in BoxTree(*bounds).within_reach(queries, sq_radius):
            batch_size = max(_PAIR_BATCH_SIZE // len(leaves[leaf_no]), 1)
            for start in range(0, len(query_rows), batch_size):
                batch = query_rows[start : start + batch_size]
                approx, tol = self._rough_distances(
                    queries.take(batch, 0), leaf_points[leaf_no]
                )
                is_candidate = ~(approx > sq_radius[batch] + tol)
                if np.count_nonzero(is_candidate) > 2 * (self.k + 1) * len(batch):
                    is_candidate &= ~(approx > self._bound(approx) + tol)
                columns, rows = np.divmod(np.flatnonzero(is_candidate), len(batch))
                yield batch[rows], leaves[leaf_no][columns]

    def _first_k(self, batches: list[tuple]) -> tuple[np.ndarray, ...]:
        """Keep each query's ``k`` nearest matches, ordered by distance and then neighbour id."""
        rows, ids, sort_key, sq_dist = map(np.concatenate, zip(*batches))
        order = np.lexsort((ids, sort_key, rows))
        order = order[
            np.arange(len(order)) - rows[order].searchsorted(rows[order]) < self.k
        ]
        return rows[order], ids[order], sort_key[order], sq_dist[order]

    def _matches(
        self, query_table: pa.Table, cell: pa.Table, sq_radius: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return query row indices and their nearest matches in the cell, nearest first.

        ``sq_radius`` can be omitted when the queries are the cell's own points.
        """
        queries = to_matrix(query_table["inputs"])
        points = to_matrix(cell["inputs"])
        query_ids = np.asarray(query_table["id"])
        point_ids = np.asarray(cell["id"])
        batches = [(np.zeros(0, int), point_ids[:0], np.zeros(0), np.zeros(0))]
        n_buffered = 0
        with np.errstate(over="ignore", invalid="ignore"):
            leaves = _split_into_leaves(points)
            sq_radius = (
                self._reach_in_leaves(points, leaves)
                if sq_radius is None
                else sq_radius
            )
            for rows, columns in self._shortlist(queries, points, leaves, sq_radius):
                ids, sq_dist = point_ids[columns], np.square(
                    queries[rows] - points[columns]
                ).sum(1)
                sort_key = (
                    sq_dist if self.decimals is None else sq_dist.round(self.decimals)
                )
                valid = np.flatnonzero(
                    (ids != query_ids[rows]) & (sq_dist <= sq_radius[rows])
                )
                batches.append(
                    (rows[valid], ids[valid], sort_key[valid], sq_dist[valid])
                )
                n_buffered += len(valid)
                if n_buffered > _PAIR_BATCH_SIZE + 2 * self.k * len(queries):
                    batches, n_buffered = [self._first_k(batches)], 0
        rows, ids, sort_key, sq_dist = self._first_k(batches)
        fields = [ids, sort_key, np.sqrt(sq_dist)]
        return rows, pa.StructArray.from_arrays(fields, list(_MATCH_TYPES))

    def at_home(self, cell: pa.Table) -> pa.Table:
        """Return the cell's points with their local matches and the cell's bounding box."""
        rows, matches = self._matches(cell, cell)
        offsets = rows.searchsorted(np.arange(len(cell) + 1)).astype(np.int32)
        new_cols = {
            "matches": pa.ListArray.from_arrays(offsets, matches),
            **compute_bounding_box(cell),
        }
        return pa.table(dict(zip(cell.column_names, cell.columns)) | new_cols)

    def on_visit(self, query_table: pa.Table, cell: pa.Table) -> pa.Table:
        """Return one row per match within the search radius of each query from another cell.

        ``effort`` is the query's squared distance to the cell's bounding box, as a fraction of its
        squared search radius (``reach``).
        """
        sq_radius = np.asarray(query_table["reach"])
        rows, matches = self._matches(query_table, cell, sq_radius)
        queries = to_matrix(query_table["inputs"])[rows]
        points = to_matrix(cell["inputs"])
        with np.errstate(over="ignore", invalid="ignore"):
            box_sq_dist = np.square(
                queries - queries.clip(points.min(axis=0), points.max(axis=0))
            ).sum(1)
            radius_fraction = np.nan_to_num(box_sq_dist / sq_radius[rows])
        keys = {
            "set_no": pa.repeat(cell["set_no"][0], len(rows)),
            "id": query_table["id"].take(rows),
        }
        return pa.table(
            {
                **keys,
                **dict(zip(_MATCH_TYPES, matches.flatten())),
                "effort": radius_fraction,
            }
        )


def _find_local_matches(
    points: DataFrame, cells: CellIndex, search: _CellSearch
) -> DataFrame:
    """Add each point's ``cell``, local ``matches`` and resulting squared radius (``reach``)."""

    def search_cell(cell: pa.Table) -> pa.Table:
        return search.at_home(cell)

    assigned = cells.assign(points).repartition(cells.n_tasks, "cell")
    extra_ddl = f"matches array<struct<{_MATCH_SCHEMA}>>, lower array<double>, upper array<double>"
    local = assigned.groupBy("cell").applyInArrow(
        search_cell, f"{to_ddl(dict(assigned.dtypes))}, {extra_ddl}"
    )
    kth_sq_dist = F.coalesce(F.get("matches", search.k - 1)["closeness"], F.lit(np.inf))
    return local.withColumn(
        "reach", (kth_sq_dist + search.tie_width) * (1 + _FLOAT_ERROR)
    )


def _find_cross_cell_matches(
    queries: DataFrame, local: DataFrame, cells: CellIndex, search: _CellSearch
) -> DataFrame:
    return salted_cogroup(
        queries,
        local.select("cell", "set_no", "id", "inputs"),
        "cell",
        search.on_visit,
        f"set_no int, id bigint, {_MATCH_SCHEMA}, effort double",
        most_per_key=cells.largest_set,
        n_tasks=cells.n_tasks,
    )


def _select_top_k_matches(
    local: DataFrame, cross_cell: DataFrame | None, k: int
) -> DataFrame:
    matches = local.selectExpr("set_no", "id", "inline(matches)", "0d as effort")
    if cross_cell is not None:
        matches = matches.unionByName(cross_cell)
    return top_k_per_group(
        matches, ["id", "set_no"], ["closeness", "neighbour"], k, "neighbour_no"
    )


def _calibrate_radius_fraction(
    local: DataFrame, cells: CellIndex, search: _CellSearch, miss_share: float
) -> float:
    """Estimate from a sample the squared-radius fraction needed for ``1 - miss_share`` recall."""
    in_sample = uniform(["id"], "trial") < _CALIBRATION_POINTS / cells.n_points
    sample = materialize(local.filter(in_sample))
    queries = materialize(cells.visits(sample, local))
    candidates = join_lookup(
        local, queries.select("cell").distinct(), ["cell"], piece=F.lit(0)
    )
    exact = _select_top_k_matches(
        sample, _find_cross_cell_matches(queries, candidates, cells, search), search.k
    )
    return exact.agg(F.percentile("effort", 1 - miss_share)).first()[0] * (
        1 + _FLOAT_ERROR
    )


def _search_neighbours(
    points: DataFrame, cells: CellIndex, search: _CellSearch, miss_share: float
) -> DataFrame:
    local = _find_local_matches(points, cells, search)
    if not cells.level_sizes:
        return _select_top_k_matches(local, None, search.k)
    local = materialize(local)
    radius_fraction = (
        _calibrate_radius_fraction(local, cells, search, miss_share)
        if miss_share
        else 1.0
    )
    cross_cell = _find_cross_cell_matches(
        cells.visits(local, local, radius_fraction), local, cells, search
    )
    return _select_top_k_matches(local, cross_cell, search.k)


def _assign_duplicate_neighbours(
    points: DataFrame, capped: DataFrame, k: int
) -> DataFrame:
    """Use a point's first ``k`` copies as neighbours for its duplicates excluded from the search."""
    point_key = ["set_no", "inputs"]
    overflow_keys = capped.filter(F.col("copy_no") > k + 1).select(*point_key)
    duplicate_groups = (
        join_lookup(capped, overflow_keys, point_key, piece=F.lit(0))
        .groupBy(*point_key)
        .agg(F.sort_array(F.collect_list("id")).alias("first_ids"))
    )
    return (
        join_lookup(points, duplicate_groups, point_key, hash_salt("id"))
        .filter(F.col("id") > F.get("first_ids", k))
        .select("set_no", "id", F.posexplode(F.slice("first_ids", 1, k)))
        .selectExpr(
            "set_no",
            "id",
            "pos + 1 as neighbour_no",
            "col as neighbour",
            "0d as distance",
        )
    )


def _split_by_duplicate_count(
    points: DataFrame, max_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Split points into those known to have at most ``max_copies`` copies, and the rest.

    Both outputs include a ``hash`` column, and only hashes are shuffled. If there are too many
    frequent hashes to broadcast, all points are treated as frequent.
    """
    hashed = points.withColumn("hash", F.xxhash64("set_no", "inputs"))
    counts = hashed.groupBy("hash").count()
    hot_keys = materialize(counts.filter(F.col("count") > max_copies).select("hash"))
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        return hashed, hashed.limit(0)
    if n_hot_keys > settings.max_broadcast_rows(points.sparkSession):
        return hashed.limit(0), hashed
    rare, frequent = (
        hashed.join(F.broadcast(hot_keys), "hash", how) for how in ("anti", "semi")
    )
    return rare, materialize(frequent)


def nearest_neighbours(
    points: DataFrame,
    width: int,
    k: int,
    decimals: int | None = None,
    miss_share: float = 0.0,
) -> DataFrame:
    """Find each point's ``k`` nearest other points in the same set by Euclidean distance.

    ``points`` has a low-cardinality ``set_no``, an ``id`` that is unique within a set, and
    ``inputs`` of length ``width``. The result has ``set_no``, ``id``, ``neighbour_no``,
    ``neighbour`` and ``distance``. Ties go to the smaller id; if ``decimals`` is set, squared
    distances are rounded before comparison.

    A nonzero ``miss_share`` enables approximate search: the most distant cells are skipped, and
    about that fraction of the true neighbours may be replaced by slightly farther ones. The
    reduced search radius is calibrated on a sample, in the same way for any input size.
    """
    points = points.select("set_no", "id", F.col("inputs").cast("array<double>"))
    # A search needs at most the first k + 1 copies of a point. One extra is kept to indicate that
    # the limit was exceeded. The hash is only there to avoid comparing whole arrays in the sort.
    rare, frequent = _split_by_duplicate_count(points, k + 1)
    dedup_keys = ["hash", "set_no", "inputs"]
    capped = materialize(
        top_k_per_group(frequent, dedup_keys, ["id"], k + 2, "copy_no").drop("hash")
    )
    retained = capped.unionByName(rare.drop("hash").withColumn("copy_no", F.lit(1)))
    is_searched = F.col("copy_no") <= k + 1
    set_stats = (
        retained.groupBy("set_no")
        .agg(F.count_if(is_searched), F.bool_and(is_searched))
        .collect()
    )
    if not set_stats:
        return capped.selectExpr(
            "set_no", "id", "1 neighbour_no", "id neighbour", "0d distance"
        )

    spark = points.sparkSession
    set_sizes = {set_no: size for set_no, size, _ in set_stats}
    n_points = sum(set_sizes.values())
    n_tasks = max(settings.task_count(spark, n_points), n_points // _POINTS_PER_TASK)
    target_cell_rows = min(n_points // _MIN_CELLS, _VALUES_PER_CELL // max(width, 1))
    cell_rows = min(settings.cell_rows(spark), max(target_cell_rows, _MIN_CELL_SIZE))
    cells = CellIndex(set_sizes, width, max(cell_rows, 4 * k), n_tasks)
    search_points = retained.filter(is_searched).drop("copy_no")
    top_matches = _search_neighbours(
        search_points, cells, _CellSearch(k, decimals), miss_share
    )
    neighbours = top_matches.select(
        "set_no", "id", "neighbour_no", "neighbour", "distance"
    )
    if all(all_searched for _, _, all_searched in set_stats):
        return neighbours
    return neighbours.unionByName(
        _assign_duplicate_neighbours(frequent.drop("hash"), capped, k)
    )
