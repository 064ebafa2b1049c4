"""Train random forest, decision tree and logistic regression models with Spark ML."""

import math
from collections import ChainMap
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.storage import scratch_folder
from staygauge.models.candidates import SEED, Candidate, Forest, Logistic, Tree
from staygauge.models.model import NODE, Model
from staygauge.models.training_sets import FittedModels, TrainingSets
from staygauge.schema import LABEL
from staygauge.session import MAX_CONCURRENT_ACTIONS, run_concurrently

# Each partition shuffles statistics for every tree node, so small partitions are a net overhead.
_FEWEST_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 2_000_000
# Spark ML processes a fit's nodes on one thread, so forests are split into concurrent fits.
_TREES_PER_FIT = 25
# Spark ML keeps all nodes of a forest in the driver JVM during training.
_MAX_CONCURRENT_FORESTS = 2
# Each running fit caches its own copy of the data, so concurrency is reduced for large sets.
_CACHED_INPUTS_PER_CORE = 40_000_000
_MAX_ITERATIONS = 1_000
# With a looser tolerance, one extreme outlier can flatten the objective and stop the fit early. The
# optimiser may log a failed line search, which only means it hit the limit of double precision.
_TOLERANCE = 1e-12


def _partition_count(n_rows: int) -> int:
    """Derive the partition count from the row count alone; both count and size grow with it."""
    return math.ceil(
        max(math.sqrt(n_rows / _FEWEST_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )


def _load_ordered_vectors(sets: TrainingSets, set_no: int) -> DataFrame:
    """Load a training set as ``features`` and ``label``. Spark ML caches it during fitting.

    Spark ML's sampling depends on partition and row position, so the layout is determined only by
    row key and row count. This makes fits reproducible on any cluster.
    """
    return (
        sets.rows.filter(F.col("set_no") == set_no)
        .repartition(_partition_count(sum(sets.classes(set_no))), "row_key")
        .sortWithinPartitions("row_key")
        .select(
            array_to_vector("inputs").alias("features"), F.col(LABEL).alias("label")
        )
    )


def _load_unordered_vectors(sets: TrainingSets, set_no: int) -> DataFrame:
    """Like ``_load_ordered_vectors``, but without a shuffle, for fits that do no sampling."""
    n_partitions = _partition_count(sum(sets.classes(set_no)))
    rows = sets.rows.filter(F.col("set_no") == set_no).coalesce(n_partitions)
    if n_partitions == 1:
        # A single task sums in a fixed order, so sorting makes the fit exactly reproducible.
        rows = rows.sortWithinPartitions("row_key")
    return rows.select(
        array_to_vector("inputs").alias("features"), F.col(LABEL).alias("label")
    )


def _fit_logistic(rows: DataFrame, n_rows: int, candidate: Logistic) -> Model:
    """Fit to convergence. Spark regularises the mean loss, so divide the penalty by ``n_rows``."""
    fitted = LogisticRegression(
        regParam=1 / (candidate.C * n_rows),
        standardization=False,
        family="binomial",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(rows)
    return Model(candidate.family, fitted.intercept, fitted.coefficients.toArray())


def _read_node_table(
    spark: SparkSession, fitted: RandomForestRegressionModel
) -> np.ndarray:
    """Save the model and read its nodes back, as Spark ML exposes node row counts nowhere else."""
    with scratch_folder(spark, "trees") as folder:
        fitted.save(f"{folder}/model")
        nodes_df = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        table = nodes_df.selectExpr(
            "treeID as tree_no",
            "id as node_no",
            "split.featureIndex as slot",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) as threshold",
            "leftChild as low",
            "rightChild as high",
            "prediction as leaf_value",
            "bigint(impurityStats[0]) as cover",
            "greatest(gain, 0) * impurityStats[0] as gain",
        ).toArrow()
    nodes = np.zeros(len(table), NODE)
    for name in NODE.names:
        nodes[name] = table[name]
    # Spark ML goes left on value <= threshold, whereas the node table uses value < threshold.
    nodes["threshold"] = np.nextafter(nodes["threshold"], np.inf)
    return nodes[np.lexsort((nodes["node_no"], nodes["tree_no"]))]


def _fit_trees(
    rows: DataFrame, candidates: Sequence[Forest] | Sequence[Tree]
) -> list[Model]:
    """Fit the largest forest or decision tree once, then truncate it for each candidate.

    A tree's upper levels do not depend on its maximum depth, and a forest's trees are independent,
    so smaller models are subsets of the largest. Regression trees on the 0/1 label are equivalent
    to using Gini impurity. They are used because Spark ML's classifier merges sibling leaves that
    predict the same class, which loses their distinct probabilities.
    """
    spark = rows.sparkSession
    family = candidates[0].family
    n_trees = max(candidate.n_estimators for candidate in candidates)

    def fit_tree_batch(tree_offset: int) -> np.ndarray:
        fitted = RandomForestRegressor(
            numTrees=min(_TREES_PER_FIT, n_trees - tree_offset),
            maxDepth=max(candidate.max_depth for candidate in candidates),
            bootstrap=family == "forest",
            featureSubsetStrategy="sqrt" if family == "forest" else "all",
            cacheNodeIds=True,
            seed=SEED + (tree_offset << 32),
        ).fit(rows)
        nodes = _read_node_table(spark, fitted)
        nodes["tree_no"] += tree_offset
        return nodes

    jobs = [
        partial(fit_tree_batch, offset) for offset in range(0, n_trees, _TREES_PER_FIT)
    ]
    full_model = Model(family, nodes=np.concatenate(run_concurrently(spark, jobs)))
    return [full_model.cut_down(c.n_estimators, c.max_depth) for c in candidates]


def fit_with_spark_ml(
    sets: TrainingSets, set_nos: Sequence[int], candidates: Sequence[Candidate]
) -> FittedModels:
    """Fit every candidate on each training set in ``set_nos``."""
    spark = sets.rows.sparkSession
    forests, trees, logistic = (
        [candidate for candidate in candidates if isinstance(candidate, candidate_type)]
        for candidate_type in (Forest, Tree, Logistic)
    )

    def fit_trees(group: list, set_no: int) -> FittedModels:
        models = _fit_trees(_load_ordered_vectors(sets, set_no), group)
        return {(candidate, set_no): model for candidate, model in zip(group, models)}

    def fit_logistic(candidate: Logistic, set_no: int) -> FittedModels:
        rows = _load_unordered_vectors(sets, set_no)
        n_rows = sum(sets.classes(set_no))
        return {(candidate, set_no): _fit_logistic(rows, n_rows, candidate)}

    jobs = [
        partial(fit_trees, group, no)
        for group in (forests, trees)
        if group
        for no in set_nos
    ]
    jobs += [
        partial(fit_logistic, candidate, no) for candidate in logistic for no in set_nos
    ]
    n_values = sets.width * max(sum(sets.classes(set_no)) for set_no in set_nos)
    max_cached = max(
        _CACHED_INPUTS_PER_CORE * spark.sparkContext.defaultParallelism // n_values, 1
    )
    concurrency = min(
        _MAX_CONCURRENT_FORESTS if forests else MAX_CONCURRENT_ACTIONS, max_cached
    )
    return dict(ChainMap(*run_concurrently(spark, jobs, concurrency)))
