"""Fit multiple boosted models together as a sequence of Spark aggregations.

Spark ML's boosted trees have no hessians, leaf regularisation or per-tree column sampling, so
several tuned hyperparameters are unavailable there, and their bin edges come from a sample. They
also scan the data once per tree level and model, whereas here all models share each scan.

Rows are binned once and cached as blocks of arrays. Each pass sums gradients by model, node and bin
per partition and reduces the histograms, whose size is independent of the row count. The blocks
are an RDD, as in Spark ML, because planning a query for each pass would cost more than running it.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.ordering import running_totals
from staygauge.core.workers import broadcast_function, freeze_imports
from staygauge.functions.hashing import uniform
from staygauge.functions.matrices import to_matrix
from staygauge.models.boosted_trees import BinnedRows, Binning, Ensemble, BoostingStep
from staygauge.models.candidates import SEED, Boosted
from staygauge.models.model import log_odds
from staygauge.models.training_sets import FittedModels, TrainingSets
from staygauge.schema import LABEL

# Models are keyed by (training set number, candidate index) during training.
ModelKey = tuple[int, int]
SumsByModel = dict[ModelKey, np.ndarray]
Item = TypeVar("Item")

N_BINS = 32
# Approximate cost of launching a task, measured in rows times models.
_TASK_OVERHEAD = 30_000
# Passes between updates of the cached margins; in between, tasks add new trees on the fly.
_PASSES_PER_UPDATE = 30
# Limits lineage: recovering a lost block replays at most this many updates from a checkpoint.
_UPDATES_PER_CHECKPOINT = 10
# Maximum number of partial sums merged by a single reducer.
_MERGE_FAN_IN = 16
# Large enough to amortise NumPy call overhead.
_ROWS_PER_BLOCK = 60_000

_PACKET_SCHEMA = "task_no int, set_no bigint, bins binary, labels binary, keys binary"


class Block(NamedTuple):
    """A batch of binned rows from one training set, with margins (log odds) per candidate."""

    set_no: int
    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    margins: dict[int, np.ndarray]


def bin_cuts(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Compute each feature's bin edges from exact quantiles over all rows.

    Values frequent enough to fill a bin get their own, as do all values of low-cardinality features.
    """
    values = rows.select(F.posexplode("inputs").alias("slot", "value"))
    counts = values.groupBy("slot", "value").agg(
        F.count("*").alias("n"), F.lit(1).alias("kinds")
    )
    quantile_rows = (
        running_totals(counts, ["slot"], "value", ["n", "kinds"])
        .withColumn("alone", F.expr(f"n * {N_BINS} >= n_all"))
        .filter(
            f"kinds_all <= {N_BINS} or "
            f"n_upto * {N_BINS} div n_all > (n_upto - n) * {N_BINS} div n_all"
        )
        .collect()
    )

    def compute_cuts(slot_rows: list[Row]) -> np.ndarray:
        ends = np.array([row.value for row in slot_rows])
        if slot_rows[0].kinds_all <= N_BINS:
            return np.maximum(
                ends[:-1] / 2 + ends[1:] / 2, np.nextafter(ends[:-1], np.inf)
            )
        starts = [row.value for row in slot_rows if row.alone and row.kinds_upto > 1]
        return np.union1d(starts, np.nextafter(ends[:-1], np.inf))

    rows_by_slot = [[] for _ in range(width)]
    for row in sorted(quantile_rows, key=lambda row: row.value):
        rows_by_slot[row.slot].append(row)
    return list(map(compute_cuts, rows_by_slot))


def binning_of(sets: TrainingSets, set_nos: Sequence[int]) -> Binning:
    """Return the binning for the given training sets, shared by all tree-based models."""
    rows = sets.rows.filter(F.col("set_no").isin(*set_nos))
    return sets.once(
        ("bins", frozenset(set_nos)), lambda: Binning(bin_cuts(rows, sets.width))
    )


def _pack_batches(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and serialise its rows into one record per task and training set."""
    for batch in filter(len, batches):
        bins = binning.apply(to_matrix(batch["inputs"]))
        labels, keys = np.asarray(batch[LABEL]).astype("u1"), np.asarray(
            batch["row_key"]
        )
        task_nos = np.asarray(batch["task_no"])
        set_nos = np.asarray(batch["set_no"])
        order = np.lexsort((set_nos, task_nos))
        boundaries = np.diff(task_nos[order]) | np.diff(set_nos[order])
        groups = np.split(order, np.flatnonzero(boundaries) + 1)
        first_rows = [rows[0] for rows in groups]
        yield pa.record_batch(
            {
                "task_no": task_nos[first_rows],
                "set_no": set_nos[first_rows].astype("i8"),
                "bins": [bins[:, rows].tobytes() for rows in groups],
                "labels": [labels[rows].tobytes() for rows in groups],
                "keys": [keys[rows].astype("u4").tobytes() for rows in groups],
            }
        )


def _merge_packets(packets: Sequence[Row]) -> Block:
    bins = [
        np.frombuffer(row["bins"], "u1").reshape(-1, len(row["labels"]))
        for row in packets
    ]
    labels = np.frombuffer(b"".join(row["labels"] for row in packets), "u1")
    keys = np.frombuffer(b"".join(row["keys"] for row in packets), "u4")
    return Block(packets[0].set_no, np.hstack(bins), labels, keys, {})


def _packets_to_blocks(packets: Iterable[Row]) -> Iterator[Block]:
    for _, set_packets in groupby(packets, lambda row: row.set_no):
        buffer, n_rows = [], 0
        for packet in set_packets:
            if n_rows >= _ROWS_PER_BLOCK:
                yield _merge_packets(buffer)
                buffer, n_rows = [], 0
            buffer.append(packet)
            n_rows += len(packet["labels"])
        yield _merge_packets(buffer)


def build_binned_blocks(
    sets: TrainingSets, set_nos: Sequence[int], binning: Binning, trees_per_pass: int
) -> RDD:
    """Build blocks without margins, in balanced partitions spanning as few sets as possible.

    Rows are binned before repartitioning, so the shuffle moves one byte per feature value.
    """
    rows = sets.rows.filter(F.col("set_no").isin(*set_nos))
    spark = rows.sparkSession
    n_rows = sum(sum(sets.classes(set_no)) for set_no in set_nos)
    rows_per_task = max(math.isqrt(n_rows * _TASK_OVERHEAD // trees_per_pass), 1)
    n_tasks = settings.task_count(spark, n_rows, rows_per_task)
    offset = F.array_position(F.lit(list(set_nos)), F.col("set_no")) - uniform(
        ["row_key"], "task"
    )
    assigned_df = rows.withColumn(
        "task_no", F.floor(offset * n_tasks / len(set_nos)).cast("int")
    )
    packets = assigned_df.mapInArrow(partial(_pack_batches, binning), _PACKET_SCHEMA)
    partitioned_df = packets.repartitionById(n_tasks, "task_no").sortWithinPartitions(
        "set_no"
    )
    return partitioned_df.rdd.mapPartitions(_packets_to_blocks)


def _with_initial_margins(
    biases: dict[int, float], n_candidates: int, block: Block
) -> Block:
    margins = np.full(len(block.labels), biases[block.set_no], "f4")
    return block._replace(margins=dict.fromkeys(range(n_candidates), margins))


def _items_for_block(
    by_model: dict[ModelKey, Item], block: Block
) -> list[tuple[int, Item]]:
    return [
        (index, item)
        for (set_no, index), item in by_model.items()
        if set_no == block.set_no
    ]


def _gradient_sums(
    starts: np.ndarray, steps: dict[ModelKey, tuple], block: Block
) -> SumsByModel:
    rows = BinnedRows(block.bins, starts)
    labels = block.labels
    keys = block.keys
    return {
        (block.set_no, index): BoostingStep(*step).gradient_sums(
            rows, labels, keys, block.margins[index]
        )
        for index, step in _items_for_block(steps, block)
    }


def _with_updated_margins(
    starts: np.ndarray, steps: dict[ModelKey, BoostingStep], block: Block
) -> Block:
    """Update the margins of models still in training and drop those of finished models."""
    rows = BinnedRows(block.bins, starts)
    margins = {
        index: step.current_margins(rows, block.margins[index])
        for index, step in _items_for_block(steps, block)
    }
    return block._replace(margins=margins)


def _leaf_covers(
    starts: np.ndarray, grown: dict[ModelKey, Ensemble], block: Block
) -> SumsByModel:
    rows, covers = BinnedRows(block.bins, starts), {}
    for index, ensemble in _items_for_block(grown, block):
        depth = ensemble.settings.max_depth
        leaf_positions = rows.positions(ensemble.trees["last_low_bin"], depth)
        leaf_counts = [
            np.bincount(leaves, minlength=2**depth) for leaves in leaf_positions
        ]
        covers[block.set_no, index] = np.stack(leaf_counts)
    return covers


def _add(left: SumsByModel, right: SumsByModel) -> SumsByModel:
    return left | {
        key: left[key] + sums if key in left else sums for key, sums in right.items()
    }


def _sum_partition(
    sums_of: Callable[..., SumsByModel], models: dict, blocks: Iterable[tuple]
) -> SumsByModel:
    freeze_imports()
    return reduce(_add, (sums_of(models, Block(*block)) for block in blocks), {})


def _sum_blocks(
    blocks: RDD, sums_of: Callable[[Iterable[tuple]], SumsByModel]
) -> SumsByModel:
    """Aggregate per-partition sums, using ``treeReduce`` when there are many partitions."""
    partial_sums = blocks.mapPartitions(lambda partition: [sums_of(partition)])
    depth = math.ceil(math.log(blocks.getNumPartitions(), _MERGE_FAN_IN))
    if depth > 1:
        return partial_sums.treeReduce(_add, depth)
    return reduce(_add, partial_sums.collect())


def _run_gradient_pass(
    blocks: RDD, sum_gradients: Broadcast, steps: dict[ModelKey, BoostingStep]
) -> SumsByModel:
    """Aggregate gradients, sending steps as plain tuples to avoid serialising code each pass."""
    step_tuples = {key: tuple(step) for key, step in steps.items()}
    return _sum_blocks(
        blocks, lambda partition: sum_gradients.value(step_tuples, partition)
    )


def _cache_blocks(source: RDD, make_block: Callable, checkpoint: bool) -> RDD:
    """Cache blocks as plain tuples to avoid pickling the class definition with each one."""
    blocks = source.map(lambda item: tuple(make_block(item))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    if checkpoint:
        blocks.checkpoint()
    return blocks


def _update_blocks(
    blocks: RDD, update_fn: Callable[[Block], Block], checkpoint: bool
) -> RDD:
    return _cache_blocks(blocks, lambda block: update_fn(Block(*block)), checkpoint)


def _grow_ensembles(
    blocks: RDD, starts: np.ndarray, ensembles: dict[ModelKey, Ensemble]
) -> SumsByModel:
    """Grow the ensembles one level per pass, unpersist the blocks and return leaf row counts."""
    partition_fn = partial(_sum_partition, partial(_gradient_sums, starts))
    sum_gradients = broadcast_function(blocks.context, partition_fn)
    n_passes, previous_blocks = 0, blocks
    try:
        while steps := {
            key: ens.step() for key, ens in ensembles.items() if not ens.is_finished
        }:
            for key, sums in _run_gradient_pass(blocks, sum_gradients, steps).items():
                ensembles[key].grow(sums)
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            n_passes, previous_blocks = n_passes + 1, blocks
            n_updates, passes_since_update = divmod(n_passes, _PASSES_PER_UPDATE)
            if not passes_since_update:
                steps = {key: ensembles[key].hand_over_trees() for key in steps}
                update_fn = partial(_with_updated_margins, starts, steps)
                blocks = _update_blocks(
                    blocks, update_fn, n_updates % _UPDATES_PER_CHECKPOINT == 0
                )
        count_rows = partial(_sum_partition, partial(_leaf_covers, starts), ensembles)
        return _sum_blocks(blocks, count_rows)
    finally:
        sum_gradients.unpersist()
        previous_blocks.unpersist()
        blocks.unpersist()


def fit_boosted(
    sets: TrainingSets, set_nos: Sequence[int], candidates: Sequence[Boosted]
) -> FittedModels:
    """Fit every candidate on each of the given training sets, sharing passes over the data."""
    binning = binning_of(sets, set_nos)
    biases = {set_no: log_odds(*sets.classes(set_no)) for set_no in set_nos}
    ensembles = {
        (set_no, index): Ensemble(candidate, bias, binning, SEED)
        for set_no, bias in biases.items()
        for index, candidate in enumerate(candidates)
    }

    binned = build_binned_blocks(sets, set_nos, binning, len(candidates))
    blocks = _cache_blocks(
        binned, partial(_with_initial_margins, biases, len(candidates)), checkpoint=True
    )
    covers = _grow_ensembles(blocks, binning.starts, ensembles)
    return {
        (candidates[index], set_no): ensemble.to_model(covers[set_no, index])
        for (set_no, index), ensemble in ensembles.items()
    }
