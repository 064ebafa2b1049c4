"""Training of deep forests and trees on large sets, where there are about as many nodes as rows.

The top levels (trunks) are grown from aggregated class counts, as in ``forests``, until each leaf
has a bounded number of rows. The sampled rows are then shuffled by leaf, and tasks grow the subtree
(branch) under each leaf and store it in a table (Panda et al., "PLANET", VLDB 2009).
"""

from collections import ChainMap, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from staygauge.core.storage import materialize
from staygauge.models.boosted_trees import Binning
from staygauge.models.boosting import Block, binning_of
from staygauge.models.branches import Branch
from staygauge.models.candidates import SEED, Candidate, Forest, Tree
from staygauge.models.forests import (
    MAX_HISTOGRAM_DEPTH,
    cached_blocks,
    feature_subset_size,
    grow_histogram_trees,
    row_weights,
)
from staygauge.models.model import LEAF, Model
from staygauge.models.stored_trees import (
    LeafPath,
    LeafPathKey,
    StoredTrees,
    build_leaf_paths,
)
from staygauge.models.training_sets import FittedModels, TrainingSets
from staygauge.session import run_concurrently

_MAX_CONCURRENT_SETS = 2
# Limits on the training data for one branch: row count, and rows times features.
_ROWS_PER_BRANCH = 250_000
_INPUTS_PER_BRANCH = 4_000_000
# Each tree shuffles its own sample of the rows, so branches are batched to bound shuffle disk usage.
_SHUFFLED_INPUTS_PER_CORE = 40_000_000
_TASKS_PER_CORE = 2

_GROWN_SCHEMA = "tree_no int, node_no int, nodes binary, cover bigint, churners bigint, gains array<double>"


@dataclass(frozen=True)
class _BranchBatch:
    """A batch of branches grown from a single shuffle."""

    size: Forest | Tree
    width: int
    most_rows: int
    trunk_nodes: np.ndarray
    stems: Mapping[LeafPathKey, LeafPath]
    task_nos: Mapping[LeafPathKey, int]

    def _needs_rows(self, key: LeafPathKey) -> bool:
        """Return whether a trunk leaf can be split. One over the row limit had no useful split."""
        node_idx, decisions = self.stems[key]
        is_small = self.trunk_nodes["cover"][node_idx] <= self.most_rows
        return is_small and len(decisions) < self.size.max_depth

    def deal(self, block: tuple) -> Iterator[tuple[LeafPathKey, tuple]]:
        """Yield the bins, labels and weights of a block's sampled rows, keyed by branch."""
        _, bins, labels, row_keys, _ = Block(*block)
        bins_by_row = bins.T.copy()
        for tree_no, leaf_keys in groupby(
            filter(self._needs_rows, self.stems), lambda key: key[0]
        ):
            weights = row_weights(self.size.family, row_keys, tree_no)
            for key in leaf_keys:
                if len(rows := self.stems[key].rows_of(bins, weights > 0)):
                    yield key, (
                        bins_by_row.take(rows, axis=0),
                        labels.take(rows),
                        weights.take(rows),
                    )

    def _branch(self, key: LeafPathKey, chunks: Sequence[tuple]) -> Branch:
        node_idx, decisions = self.stems[key]
        if not chunks:
            leaf = self.trunk_nodes[node_idx]
            return Branch.leaf(leaf["cover"], round(leaf["cover"] * leaf["leaf_value"]))
        return Branch.grow(
            *map(np.concatenate, zip(*chunks)),
            n_levels=self.size.max_depth - len(decisions),
            n_draws=feature_subset_size(self.size.family, self.width),
            random=np.random.default_rng(np.random.SeedSequence(SEED, spawn_key=key)),
        )

    def grow(
        self, task_no: int, partition: Iterable[tuple[LeafPathKey, tuple]]
    ) -> Iterator[tuple]:
        """Grow the branches assigned to a task and yield one row per branch."""
        chunks_by_key = defaultdict(list)
        for key, chunk in partition:
            chunks_by_key[key].append(chunk)
        for key in (
            key
            for key, assigned_task in self.task_nos.items()
            if assigned_task == task_no
        ):
            branch = self._branch(key, chunks_by_key.pop(key, []))
            gains = np.bincount(branch.slots, branch.gains(), self.width).tolist()
            yield *key, branch.packed(), int(branch.cover[0]), int(
                branch.churners[0]
            ), gains


def _assign_branches_to_tasks(
    row_counts: Mapping[LeafPathKey, int], n_tasks: int
) -> dict[LeafPathKey, int]:
    """Greedily assign branches, largest first, to the task with the fewest rows so far."""
    loads, task_nos = np.zeros(n_tasks), {}
    for key in sorted(row_counts, key=row_counts.get, reverse=True):
        task_nos[key] = int(loads.argmin())
        loads[task_nos[key]] += row_counts[key]
    return task_nos


def _grow_branch_batches(
    sets: TrainingSets,
    blocks: RDD,
    binning: Binning,
    size: Forest | Tree,
    trunks: Model,
) -> Iterator[DataFrame]:
    paths = build_leaf_paths(trunks, binning)
    max_rows = _max_branch_rows(sets.width)
    row_counts = np.minimum(
        trunks.nodes["cover"][[path.position for path in paths.values()]], max_rows
    )
    n_cores = blocks.context.defaultParallelism
    n_batches = (
        row_counts.sum() * sets.width // (_SHUFFLED_INPUTS_PER_CORE * n_cores) + 1
    )
    batch_nos = (row_counts.cumsum() - 1) * n_batches // row_counts.sum()
    for _, batch_branches in groupby(
        zip(batch_nos, paths, row_counts), lambda branch: branch[0]
    ):
        batch_row_counts = {key: n_rows for _, key, n_rows in batch_branches}
        n_tasks = min(len(batch_row_counts), _TASKS_PER_CORE * n_cores)
        batch_paths = {key: paths[key] for key in batch_row_counts}
        task_nos = _assign_branches_to_tasks(batch_row_counts, n_tasks)
        batch = _BranchBatch(
            size, sets.width, max_rows, trunks.nodes, batch_paths, task_nos
        )
        partitioned_rdd = blocks.flatMap(batch.deal).partitionBy(n_tasks, task_nos.get)
        branches_rdd = partitioned_rdd.mapPartitionsWithIndex(batch.grow)
        yield materialize(
            sets.rows.sparkSession.createDataFrame(branches_rdd, _GROWN_SCHEMA)
        )
        partitioned_rdd.cleanShuffleDependencies()


def _max_branch_rows(width: int) -> int:
    return min(_ROWS_PER_BRANCH, _INPUTS_PER_BRANCH // width)


def _grow_deep_trees(
    sets: TrainingSets, set_no: int, size: Forest | Tree
) -> StoredTrees:
    binning = binning_of(sets, [set_no])
    with cached_blocks(sets, set_no, binning, size.n_estimators) as blocks:
        # Trigger the checkpoint before the upstream shuffle files are cleaned up.
        blocks.count()
        trunks = grow_histogram_trees(
            blocks, binning, size, sets.classes(set_no), _max_branch_rows(sets.width)
        )
        branches_df = reduce(
            DataFrame.union, _grow_branch_batches(sets, blocks, binning, size, trunks)
        )

    nodes = trunks.nodes.copy()
    paths = build_leaf_paths(trunks, binning)
    splits = nodes[nodes["slot"] != LEAF]
    gains = np.bincount(splits["slot"], splits["gain"], sets.width).astype(float)
    for root in sorted(branches_df.drop("nodes").collect()):
        idx = paths[root.tree_no, root.node_no].position
        nodes["cover"][idx], nodes["leaf_value"][idx] = (
            root.cover,
            root.churners / root.cover,
        )
        gains += root.gains
    branch_nodes_df = branches_df.select("tree_no", "node_no", "nodes")
    return StoredTrees(replace(trunks, nodes=nodes), binning, branch_nodes_df, gains)


def find_source_candidate(
    candidate: Candidate, candidates: Sequence[Candidate]
) -> Forest | Tree | None:
    """Return the candidate if it is deep, else a deep candidate that can be truncated to it, if any."""
    for source in (candidate, *candidates):
        is_same_family = (
            isinstance(source, Forest | Tree) and source.family == candidate.family
        )
        if is_same_family and source.max_depth > MAX_HISTOGRAM_DEPTH:
            if source.n_estimators >= candidate.n_estimators:
                return source
    return None


def _fit_set(
    sets: TrainingSets, set_no: int, candidates: Sequence[Forest | Tree]
) -> FittedModels:
    sources = {
        candidate: find_source_candidate(candidate, candidates)
        for candidate in candidates
    }
    models = {
        source: _grow_deep_trees(sets, set_no, source)
        for source in dict.fromkeys(sources.values())
    }
    return {
        (c, set_no): models.get(c)
        or models[source].cut_down(c.n_estimators, c.max_depth)
        for c, source in sources.items()
    }


def fit_deep_trees(
    sets: TrainingSets, set_nos: Sequence[int], candidates: Sequence[Forest | Tree]
) -> FittedModels:
    """Fit every candidate on each given set. Shallow models are truncated from a deep one."""
    jobs = [partial(_fit_set, sets, set_no, candidates) for set_no in set_nos]
    return dict(
        ChainMap(*run_concurrently(sets.rows.sparkSession, jobs, _MAX_CONCURRENT_SETS))
    )
