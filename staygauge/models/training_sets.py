"""Training sets for model fitting: the full set, and one per held-out cross-validation fold."""

import threading
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.frames import ensure_min_partitions
from staygauge.core.storage import materialize, scratch_folder, temporary_results
from staygauge.functions.values import is_labelled
from staygauge.models.candidates import Candidate
from staygauge.models.stored_trees import AnyModel
from staygauge.operators.balancing import balance
from staygauge.operators.preprocessing import Preprocessor
from staygauge.operators.splits import N_FOLDS, stratified_folds
from staygauge.schema import LABEL
from staygauge.session import Result
from staygauge.sources.tables import write_table

# Each set is numbered by its held-out fold; this sentinel means no fold is held out.
FULL_SET_NO = -1
FOLDS = tuple(range(N_FOLDS))

# Balancing needs several times the input size in scratch disk, so large sets run in batches.
_ROWS_BALANCED_AT_ONCE = 4_000_000

# Fitted models keyed by (candidate, training set number).
FittedModels = dict[tuple[Candidate, int], AnyModel]


def labelled_examples(customers: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Encode the labelled customers and return ``rownumber``, ``inputs`` and the label."""
    return preprocessor.encode(customers.filter(is_labelled())).select(
        "rownumber", "inputs", LABEL
    )


def with_folds(examples: DataFrame) -> DataFrame:
    """Add a stratified ``fold`` column and materialize the result, as it is read many times."""
    folds_df = materialize(
        stratified_folds(examples.select("rownumber", "inputs", LABEL))
    )
    return ensure_min_partitions(folds_df, "rownumber")


def _store_sets(
    examples: DataFrame, width: int, set_nos: Sequence[int], balanced: bool, folder: str
) -> DataFrame:
    df = examples.withColumn("set_no", F.explode(F.lit(list(set_nos))))
    if set(set_nos) != {FULL_SET_NO}:
        df = df.filter("set_no != fold")
    with temporary_results(examples.sparkSession):
        if balanced:
            balanced_df = balance(df, width).filter("not removed")
            df = balanced_df.withColumn("row_key", F.xxhash64("origin", "item_no"))
        else:
            df = df.withColumn("row_key", F.xxhash64("rownumber"))
        df = df.select("row_key", "inputs", LABEL, "set_no")
        return write_table(df, folder, partition_by=["set_no"]).read()


@dataclass(frozen=True)
class TrainingSets:
    """Multiple training sets stored in one table, so a single Spark job can process them all.

    ``rows`` holds ``set_no``, a ``row_key`` for deterministic sampling, ``inputs`` and the label.
    """

    rows: DataFrame
    set_nos: tuple[int, ...]
    width: int
    class_sizes: Counter
    _summaries: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    @contextmanager
    def build(
        cls,
        examples: DataFrame,
        width: int,
        set_nos: Sequence[int] = (FULL_SET_NO,),
        balanced: bool = False,
    ) -> Iterator["TrainingSets"]:
        """Build the given sets. All but ``FULL_SET_NO`` require a ``fold`` column in ``examples``.

        Each set is balanced independently, so held-out rows cannot leak into synthetic rows.
        The sets are stored in the shared scratch folder until the context exits.
        """
        batch_size = len(set_nos)
        if balanced and batch_size > 1:
            batch_size = max(_ROWS_BALANCED_AT_ONCE // max(examples.count(), 1), 1)
        with scratch_folder(examples.sparkSession, "training-sets") as folder:
            batch_dfs = [
                _store_sets(
                    examples,
                    width,
                    set_nos[i : i + batch_size],
                    balanced,
                    f"{folder}/{i}",
                )
                for i in range(0, len(set_nos), batch_size)
            ]
            sets_df = reduce(DataFrame.unionByName, batch_dfs)
            counts = sets_df.groupBy("set_no", LABEL).count().collect()
            class_sizes = Counter(
                {(set_no, label): count for set_no, label, count in counts}
            )
            yield cls(sets_df, tuple(set_nos), width, class_sizes)

    def once(self, key: Hashable, compute_summary: Callable[[], Result]) -> Result:
        """Compute a summary shared by several fits once and cache it under ``key``. Thread-safe."""
        lock, cached_fn = self._summaries.setdefault(
            key, (threading.Lock(), cache(compute_summary))
        )
        with lock:
            return cached_fn()

    def classes(self, set_no: int) -> tuple[int, int]:
        """Return the (churner, non-churner) row counts of a set."""
        return self.class_sizes[set_no, 1], self.class_sizes[set_no, 0]

    def can_learn(self, set_no: int) -> bool:
        """Return whether a set has at least one feature and contains both classes."""
        return self.width > 0 and all(self.classes(set_no))
