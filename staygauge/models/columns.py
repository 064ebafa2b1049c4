"""Model inference as Spark column expressions over the array column ``inputs``.

A logistic model is a native expression. Tree ensembles are broadcast and evaluated in Arrow
batches: as a single expression, their thousands of nodes generate a method too large for the JVM
to compile, which runs about nine times slower.
"""

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.functions.matrices import to_arrays, to_matrix
from staygauge.functions.values import constant_array
from staygauge.models.model import Model
from staygauge.models.shapley import Explainer
from staygauge.models.stored_trees import AnyModel, StoredTrees

# A large model's Shapley tables are rebuilt on every call, so combine batches to amortize the cost.
_INPUTS_PER_EXPLAIN_BATCH = 1_300_000


class _PickledByValue:
    """Wrapper that unpickles to its value, even on executors without this package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _broadcast_value(value: object) -> Broadcast:
    return SparkSession.active().sparkContext.broadcast(_PickledByValue(value))


def _broadcast_models(models: Sequence[Model]) -> Broadcast:
    for model in models:
        model.links()
    return _broadcast_value(list(models))


def _logistic_probability(model: Model) -> Column:
    terms = F.zip_with(
        "inputs", constant_array(model.weights.tolist()), lambda x, w: x * w
    )
    log_odds = F.aggregate(
        terms, F.lit(float(model.bias)), lambda total, term: total + term
    )
    return 1 / (1 + F.exp(-log_odds))


def probability(model: Model) -> Column:
    """Return a column with the model's churn probability."""
    if model.family == "logistic":
        return _logistic_probability(model)
    models_bc = _broadcast_models([model])

    @F.arrow_udf("double")
    def churn_probability(inputs: pa.Array) -> pa.Array:
        return pa.array(models_bc.value[0].probability(to_matrix(inputs)))

    return churn_probability("inputs")


def probabilities(models: Sequence[Model]) -> Column:
    """Return an array column of each model's churn probability. Tree models share one UDF call."""
    if all(model.family == "logistic" for model in models):
        return F.array(*map(_logistic_probability, models))
    models_bc = _broadcast_models(models)

    @F.arrow_udf("array<double>")
    def churn_probabilities(inputs: pa.Array) -> pa.Array:
        matrix = to_matrix(inputs)
        return to_arrays(
            np.column_stack([model.probability(matrix) for model in models_bc.value])
        )

    return churn_probabilities("inputs")


def with_probabilities(
    df: DataFrame, models: Sequence[AnyModel], output_col: str
) -> DataFrame:
    """Add the ``probabilities`` array. Stored trees have no column expression and use a join."""
    in_memory = [model for model in models if not isinstance(model, StoredTrees)]
    if len(in_memory) == len(models):
        return df.withColumn(output_col, probabilities(models))
    stored_cols = {
        model: f"{output_col}_{i}"
        for i, model in enumerate(models)
        if model not in in_memory
    }
    for model, column in stored_cols.items():
        df = model.score(df, column)
    if in_memory:
        df = df.withColumn(output_col, probabilities(in_memory))
    score_cols = [
        stored_cols.get(model) or F.get(output_col, in_memory.index(model))
        for model in models
    ]
    return df.withColumn(output_col, F.array(*score_cols)).drop(*stored_cols.values())


def predict_leaf(model: Model) -> Column:
    """Return the ``node_no`` of the leaf that each row reaches in the model's first tree."""
    models_bc = _broadcast_models([model])

    @F.arrow_udf("bigint")
    def leaf(inputs: pa.Array) -> pa.Array:
        (tree_model,) = models_bc.value
        leaf_indices = np.concatenate(list(tree_model.walk(to_matrix(inputs))))[:, 0]
        return pa.array(tree_model.nodes["node_no"][leaf_indices], pa.int64())

    return leaf("inputs")


def _rebatch_matrices(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(to_matrix(batch))
        if sum(matrix.size for matrix in buffer) >= _INPUTS_PER_EXPLAIN_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def contributions(model: Model) -> Column:
    """Return an array column of each feature's Shapley contribution to a tree model's output."""
    explainer_bc = _broadcast_value(Explainer(model))

    @F.arrow_udf("array<double>")
    def shapley_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for inputs in _rebatch_matrices(batches):
            yield to_arrays(explainer_bc.value.contributions(inputs))

    return shapley_contributions("inputs")


def path_contributions(model: Model) -> Column:
    """Return an array column of each feature's contribution along the row's decision paths."""
    models_bc = _broadcast_models([model])

    @F.arrow_udf("array<double>")
    def contributions_on_paths(inputs: pa.Array) -> pa.Array:
        return to_arrays(models_bc.value[0].path_contributions(to_matrix(inputs)))

    return contributions_on_paths("inputs")
