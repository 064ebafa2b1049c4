"""Test fitted models against exact solutions and held-out accuracy."""

import json

import numpy as np
import pandas as pd
import pytest

from staygauge.core import storage
from staygauge.models import spark_ml
from staygauge.models.bundle import Bundle
from staygauge.models.candidates import Boosted, Forest, Logistic, Tree
from staygauge.models.columns import probability
from staygauge.models.model import LEAF, sigmoid
from staygauge.models.selection import fit_models
from staygauge.models.training_sets import FOLDS, TrainingSets, with_folds
from staygauge.queries.inputs import load_encoded_examples
from staygauge.sources.catalog import load
from tests.support import (
    TINY_LIMITS,
    assert_tables_equal,
    compute_auc,
    configured,
    get_physical_plan,
)

FAST_MODELS = [Forest(30, 4), Tree(3), Logistic(), Boosted(3, 2)]


def fit_logistic_newton(pdf: pd.DataFrame, c: float = 1) -> np.ndarray:
    """Return the exact L2-regularised logistic regression weights, followed by the intercept."""
    design = np.column_stack([np.stack(pdf.inputs), np.ones(len(pdf))])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(20):
        p = sigmoid(design @ coefs)
        gradient = penalty @ coefs + c * design.T @ (p - pdf.exited)
        coefs -= np.linalg.solve(
            penalty + c * (design.T * p * (1 - p)) @ design, gradient
        )
    return coefs


def predict_logistic_proba(pdf: pd.DataFrame, coefs: np.ndarray) -> np.ndarray:
    return sigmoid(np.stack(pdf.inputs) @ coefs[:-1] + coefs[-1])


def f1(actual, predicted) -> float:
    return 2 * (predicted & (actual == 1)).sum() / (predicted.sum() + actual.sum())


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return with_folds(load_encoded_examples(spark, small_dir)[0])


@pytest.fixture(scope="module")
def held_out(spark, medium_dir, bundle) -> pd.DataFrame:
    encoded_df = bundle.preprocessor.encode(load(spark, medium_dir, "test_customers"))
    return encoded_df.where("exited in (0, 1)").orderBy("rownumber").toPandas()


@pytest.fixture(scope="module")
def saved_auc(bundle, held_out) -> dict[str, float]:
    features = np.stack(held_out.inputs)
    labels = held_out.exited
    return {
        name: compute_auc(labels, model.probability(features))
        for name, model in bundle.models.items()
    }


def test_logistic_fit_converges_despite_extreme_outlier(spark, examples):
    inliers_df = examples.drop("fold")
    expected = fit_logistic_newton(inliers_df.toPandas())
    # A churner with such an extreme age has zero loss, so it does not change the optimum.
    outlier_df = spark.createDataFrame(
        [(-1, (np.eye(13)[6] * 1e7).tolist(), 1)], inliers_df.schema
    )
    (model,) = fit_models(inliers_df.union(outlier_df), 13, [Logistic()])
    np.testing.assert_allclose([*model.weights, model.bias], expected, atol=1e-3)


def test_balanced_set_has_no_leakage_from_held_out_fold(examples):
    with (
        TrainingSets.build(examples, 13, FOLDS, balanced=True) as cv_sets,
        TrainingSets.build(
            examples.where("fold != 2"), 13, balanced=True
        ) as standalone,
    ):
        assert_tables_equal(
            cv_sets.rows.where("set_no = 2").drop("set_no"),
            standalone.rows.drop("set_no"),
        )
        stored_file = standalone.rows.inputFiles()[0]
    assert not storage.exists(examples.sparkSession, stored_file)


def test_truncated_tree_matches_tree_trained_to_same_depth(examples):
    features = np.stack(examples.toPandas().inputs)
    truncated, _ = fit_models(examples, 13, [Tree(3), Tree(8)])
    (standalone,) = fit_models(examples, 13, [Tree(3)])
    np.testing.assert_array_equal(
        truncated.probability(features), standalone.probability(features)
    )


def test_models_are_independent_of_row_order_and_survive_save_and_load(
    spark, examples, bundle, folder
):
    models = {model.family: model for model in fit_models(examples, 13, FAST_MODELS)}
    Bundle(bundle.preprocessor, models, served="tree").save(spark, folder)
    loaded = Bundle.load(spark, folder)
    features = np.stack(examples.toPandas().inputs)
    assert (loaded.preprocessor, loaded.served) == (bundle.preprocessor, "tree")
    for refitted in fit_models(
        examples.repartition(3).sortWithinPartitions("inputs"), 13, FAST_MODELS
    ):
        saved = loaded.model(refitted.family)
        np.testing.assert_allclose(
            refitted.probability(features), saved.probability(features), atol=1e-9
        )


def test_forest_is_independent_of_parallelism_and_size_limits(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(spark_ml, "_FEWEST_ROWS_PER_TASK", 100)
    (baseline,) = fit_models(examples, 13, [Forest(5, 4)])
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with configured(spark, TINY_LIMITS):
        (constrained,) = fit_models(examples, 13, [Forest(5, 4)])
    np.testing.assert_array_equal(constrained.nodes, baseline.nodes)


def test_default_tree_grows_until_leaves_are_pure(spark, medium_dir):
    (model,) = fit_models(load_encoded_examples(spark, medium_dir)[0], 13, [Tree()])
    leaves = model.nodes[model.nodes["slot"] == LEAF]
    assert (
        len(model.links().levels()) > 13
        and np.isin(leaves["leaf_value"], [0, 1]).mean() > 0.95
    )


def test_logistic_scoring_uses_no_python_udf(examples, bundle):
    scored_df = examples.withColumn("p", probability(bundle.model("logistic")))
    assert "Python" not in get_physical_plan(scored_df)
    scored_pdf = scored_df.toPandas()
    expected = bundle.model("logistic").probability(np.stack(scored_pdf.inputs))
    np.testing.assert_allclose(scored_pdf.p, expected, rtol=0, atol=1e-12)


def test_single_class_produces_constant_models(examples):
    for model in fit_models(examples.where("exited = 0"), 13, FAST_MODELS):
        assert model.probability(np.eye(13)).max() < 0.01
