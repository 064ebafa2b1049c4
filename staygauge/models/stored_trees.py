"""Tree models too large for a single process, stored as a DataFrame of subtrees (branches).

Only the top nodes (trunks), which cover many training rows, are kept in memory. Scoring takes the
Cartesian product of row blocks and branch partitions, then sums the results per block.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staygauge.core.storage import materialize
from staygauge.functions.matrices import to_arrays, to_matrix
from staygauge.models.boosted_trees import Binning
from staygauge.models.branches import Branch
from staygauge.models.model import LEAF, Model

# Identifies a trunk leaf as (tree_no, node_no).
LeafPathKey = tuple[int, int]

_INPUTS_PER_BLOCK = 6_000_000
_BRANCH_BATCH_SIZE = 128
_VALUES_PER_CHUNK = 50_000
# Terms are rounded to integer multiples of this, so their sums are independent of branch order.
_FIXED_POINT_UNIT = 2.0**-42


class LeafPath(NamedTuple):
    """Decision path to the trunk leaf at index ``position`` of the trunks' node table.

    Each entry in ``turns`` is (feature index, last left bin, goes right, change in output).
    """

    position: int
    turns: tuple[tuple[int, int, bool, float], ...] = ()

    def rows_of(self, bins: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return indices of rows in ``mask`` that follow this path. ``bins`` is feature-major."""
        for feature, split_bin, is_right, _ in self.turns:
            mask = mask & (
                bins[feature] > split_bin if is_right else bins[feature] <= split_bin
            )
        return np.flatnonzero(mask)


def build_leaf_paths(trunks: Model, binning: Binning) -> dict[LeafPathKey, LeafPath]:
    """Return the decision path to every trunk leaf, ordered by tree and node number."""
    links = trunks.links()
    nodes = trunks.nodes
    leaf_paths = {}
    queue = [LeafPath(root) for root in links.roots.tolist()]
    for position, decisions in queue:
        node = nodes[position]
        if node["slot"] == LEAF:
            leaf_paths[int(node["tree_no"]), int(node["node_no"])] = LeafPath(
                position, decisions
            )
            continue
        split = int(node["slot"]), int(
            binning.cuts[node["slot"]].searchsorted(node["threshold"])
        )
        for is_right, child in (
            (False, int(links.low[position])),
            (True, int(links.high[position])),
        ):
            delta = float(nodes["leaf_value"][child] - node["leaf_value"])
            queue.append(LeafPath(child, (*decisions, (*split, is_right, delta))))
    return dict(sorted(leaf_paths.items()))


def _bin_batches(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ids = np.asarray(batch["scored_id"])
        bins = binning.apply(to_matrix(batch["inputs"]))
        yield pa.record_batch(
            {"first": ids[:1], "ids": [ids.tobytes()], "bins": [bins.tobytes()]}
        )


def _assemble_block(block_no: int, packets: Iterable[Row]) -> Iterator[tuple]:
    if packets := sorted(packets):
        ids = [np.frombuffer(row.ids, np.int64) for row in packets]
        bins = [
            np.frombuffer(row.bins, "u1").reshape(-1, len(row.ids) // 8)
            for row in packets
        ]
        yield block_no, np.concatenate(ids), np.hstack(bins)


def _batch_branches(branches: Iterable[Row]) -> Iterator[list[tuple]]:
    branches = map(tuple, branches)
    while batch := list(islice(branches, _BRANCH_BATCH_SIZE)):
        yield batch


def _sum_branch_outputs(
    stems: Mapping[LeafPathKey, LeafPath], explained: bool, pairs: Iterable
) -> Iterable[tuple]:
    """Return each block's row ids and partial sums of branch outputs and feature contributions."""
    by_block = {}
    for (block_no, ids, bins), branches in pairs:
        if block_no not in by_block:
            by_block[block_no] = ids, np.zeros(
                (len(ids), 1 + explained * len(bins)), np.int64
            )
        sums = by_block[block_no][1]
        bins_by_row = bins.T.copy()
        all_rows = np.ones(len(ids), bool)
        for tree_no, node_no, packed in branches:
            leaf_path = stems[tree_no, node_no]
            rows = leaf_path.rows_of(bins, all_rows)
            if not len(rows):
                continue
            branch = Branch.unpack(packed)
            branch_bins = bins_by_row.take(rows, axis=0)
            terms = branch.values(branch_bins)[:, None]
            if explained:
                terms = np.hstack([terms, branch.path_contributions(branch_bins)])
                for feature, *_, delta in leaf_path.turns:
                    terms[:, 1 + feature] += delta
            sums[rows] = sums.take(rows, axis=0) + np.rint(
                terms / _FIXED_POINT_UNIT
            ).astype(np.int64)
    return by_block.items()


def _pack_means(n_trees: int, block: tuple) -> Iterator[tuple[bytes, bytes]]:
    ids, sums = block
    chunk_size = math.ceil(_VALUES_PER_CHUNK / sums.shape[1])
    for rows in (
        slice(start, start + chunk_size) for start in range(0, len(ids), chunk_size)
    ):
        yield ids[rows].tobytes(), (sums[rows] * _FIXED_POINT_UNIT / n_trees).tobytes()


def _unpack_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_ids, packed_means in zip(*batch.columns):
            ids = np.frombuffer(packed_ids.as_py(), np.int64)
            means = np.frombuffer(packed_means.as_py()).reshape(len(ids), -1)
            yield pa.record_batch({"scored_id": ids, "tree_means": to_arrays(means)})


@dataclass(frozen=True, eq=False)
class StoredTrees:
    """A forest or decision tree stored as in-memory trunks plus one subtree per trunk leaf.

    ``branches`` holds each leaf's ``tree_no`` and ``node_no``, and its serialised ``nodes``.
    ``gains`` holds the split gain per feature, and is only populated for newly fitted trees.
    """

    trunks: Model
    binning: Binning
    branches: DataFrame
    gains: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def family(self) -> str:
        """The model family: 'forest' or 'tree'."""
        return self.trunks.family

    def expected_output(self) -> float:
        """Return the mean output over the training rows."""
        return self.trunks.expected_output()

    def importances(self, features: Sequence[str]) -> list[tuple[str, float]]:
        """Return each feature's name and its fraction of the total split gain."""
        gains = np.pad(self.gains, (0, len(features) - len(self.gains)))
        return list(zip(features, (gains / (gains.sum() or 1.0)).tolist()))

    def score(
        self, df: DataFrame, probability_col: str, contributions_col: str | None = None
    ) -> DataFrame:
        """Add the churn probability, plus path contributions if ``contributions_col`` is set."""
        spark = df.sparkSession
        n_trees = self.trunks.n_averaged
        keyed_df = materialize(
            df.withColumn("scored_id", F.monotonically_increasing_id())
        )
        n_blocks = keyed_df.count() * len(self.binning.cuts) // _INPUTS_PER_BLOCK + 1
        blocks = (
            keyed_df.select("scored_id", "inputs")
            .mapInArrow(
                partial(_bin_batches, self.binning),
                "first bigint, ids binary, bins binary",
            )
            .repartition(n_blocks, "first")
            .rdd.mapPartitionsWithIndex(_assemble_block)
        )
        n_partitions = max(spark.sparkContext.defaultParallelism // n_blocks, 2)
        branches = self.branches.coalesce(n_partitions).rdd.mapPartitions(
            _batch_branches
        )
        packed_means = (
            blocks.cartesian(branches)
            .mapPartitions(
                partial(
                    _sum_branch_outputs,
                    build_leaf_paths(self.trunks, self.binning),
                    bool(contributions_col),
                )
            )
            .reduceByKey(
                lambda left, right: (left[0], left[1] + right[1]), n_blocks, int
            )
            .values()
            .flatMap(partial(_pack_means, n_trees))
        )
        means_df = spark.createDataFrame(
            packed_means, "ids binary, means binary"
        ).mapInArrow(_unpack_means, "scored_id bigint, tree_means array<double>")
        output_cols = {probability_col: F.get("tree_means", 0)}
        if contributions_col:
            output_cols[contributions_col] = F.slice(
                "tree_means", 2, len(self.binning.cuts)
            )
        return (
            keyed_df.join(means_df, "scored_id")
            .withColumns(output_cols)
            .drop("scored_id", "tree_means")
        )

    def cut_down(self, n_trees: int, max_depth: int) -> Model:
        """Return an in-memory model of the first ``n_trees`` trees, truncated to ``max_depth``."""
        leaf_paths = build_leaf_paths(self.trunks, self.binning)
        binning = self.binning

        def truncate_branch(row: Row) -> Iterator[tuple]:
            n_levels = max_depth - len(leaf_paths[row.tree_no, row.node_no].turns)
            if row.tree_no < n_trees and n_levels > 0:
                yield row[:2], Branch.unpack(row.nodes).node_table(binning, n_levels)

        trunk_nodes = self.trunks.nodes.copy()
        branch_nodes = []
        tree_sizes = np.bincount(trunk_nodes["tree_no"])
        for (tree_no, node_no), subtree in sorted(
            self.branches.rdd.flatMap(truncate_branch).collect()
        ):
            subtree, is_split = subtree.copy(), subtree["slot"] != LEAF
            for name, needs_offset in (
                ("node_no", True),
                ("low", is_split),
                ("high", is_split),
            ):
                subtree[name] += needs_offset * (tree_sizes[tree_no] - 1)
            subtree["tree_no"], subtree["node_no"][0] = tree_no, node_no
            trunk_nodes[leaf_paths[tree_no, node_no].position] = subtree[0]
            branch_nodes.append(subtree[1:])
            tree_sizes[tree_no] += len(subtree) - 1
        nodes = np.concatenate([trunk_nodes, *branch_nodes])
        merged_model = Model(
            self.family, nodes=nodes[nodes["tree_no"].argsort(kind="stable")]
        )
        return merged_model.cut_down(n_trees, max_depth)

    def in_memory(self) -> Model:
        """Collect all nodes into one in-memory model, for callers that cannot use a join."""
        depths = self.branches.rdd.map(
            lambda row: len(Branch.unpack(row.nodes).level_ends())
        )
        n_levels = len(self.trunks.links().levels()) + depths.max()
        return self.cut_down(self.trunks.n_averaged, n_levels)


# A fitted classifier, either in memory or distributed.
AnyModel = Model | StoredTrees
