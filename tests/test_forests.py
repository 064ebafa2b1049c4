"""Test random forests against a row-level reconstruction of their bootstrap samples."""

import numpy as np
import pytest

from staygauge.core.frames import create_local_df
from staygauge.models import forests, selection
from staygauge.models.candidates import Forest
from staygauge.models.model import LEAF
from staygauge.models.selection import fit_models
from staygauge.queries.inputs import load_encoded_examples
from staygauge.sources.catalog import load
from tests.support import TINY_LIMITS, compute_auc, configured

SCHEMA = "rownumber bigint, inputs array<double>, exited int"


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(selection, "_MOST_SPARK_ML_FOREST_ROWS", 0)


def compute_gini_impurity(labels: np.ndarray, weights: np.ndarray) -> float:
    return (weights @ labels) * (weights @ (1 - labels)) / max(weights.sum(), 1)


def test_nodes_match_bootstrap_counts_and_select_best_split(spark):
    rng = np.random.default_rng(3)
    features = rng.integers(9, size=(800, 2)).astype(float)
    labels = (rng.random(800) < features.prod(axis=1) / 50).astype(int)
    examples = create_local_df(
        spark, zip(range(800), features.tolist(), labels.tolist()), SCHEMA
    )
    keys = examples.orderBy("rownumber").selectExpr("xxhash64(rownumber)").toArrow()[0]
    (model,) = fit_models(examples, 2, [Forest(4, 5)])
    links = model.links()
    splits = [column < threshold for column in features.T for threshold in range(1, 9)]
    assert len(links.roots) == 4
    for tree_no, root in enumerate(links.roots):
        queue = [
            (root, forests.bootstrap_counts(np.asarray(keys).astype("u4"), tree_no), 0)
        ]
        for node_idx, weights, depth in queue:
            node = model.nodes[node_idx]
            impurity = compute_gini_impurity(labels, weights)
            assert node["cover"] == weights.sum()
            assert node["leaf_value"] == pytest.approx(
                np.average(labels, weights=weights)
            )
            split_impurities = [
                compute_gini_impurity(labels, weights * x)
                + compute_gini_impurity(labels, weights * ~x)
                for x in splits
            ]
            assert node["gain"] == pytest.approx(
                impurity - min(split_impurities) if depth < 5 else 0, abs=1e-9
            )
            if node["slot"] != LEAF:
                left_mask = features[:, node["slot"]] < node["threshold"]
                queue.append((links.low[node_idx], weights * left_mask, depth + 1))
                queue.append((links.high[node_idx], weights * ~left_mask, depth + 1))


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    keys = np.random.default_rng(1).integers(2**32, size=200_000, dtype="u4")
    counts = np.array(
        [forests.bootstrap_counts(keys, tree_no) for tree_no in range(20)]
    )
    np.testing.assert_allclose((counts == 0).mean(axis=1), 1 / np.e, atol=0.01)
    np.testing.assert_allclose(np.cov(counts), np.eye(20), atol=0.02)


def test_empty_bootstrap_sample_produces_valid_probabilities(spark):
    examples = create_local_df(spark, [(1, [0.0], 0), (2, [1.0], 1)], SCHEMA)
    (model,) = fit_models(examples, 1, [Forest(60, 3)])
    negative_score, positive_score = model.probability(np.array([[0.0], [1.0]]))
    assert (
        0 < negative_score < 0.5 < positive_score < 1 and model.nodes["cover"].min() > 0
    )


def test_histogram_forest_has_comparable_auc_and_is_calibrated(
    spark, medium_dir, bundle
):
    examples, preprocessor = load_encoded_examples(spark, medium_dir)
    (model,) = fit_models(examples, 13, [Forest(100, 10)])
    encoded_df = preprocessor.encode(load(spark, medium_dir, "test_customers"))
    test_pdf = encoded_df.where("exited in (0, 1)").toPandas()
    scores, saved_scores = (
        forest.probability(np.stack(test_pdf.inputs))
        for forest in (model, bundle.model("forest"))
    )
    assert (
        compute_auc(test_pdf.exited, scores)
        > compute_auc(test_pdf.exited, saved_scores) - 0.04
    )
    assert scores.mean() == pytest.approx(test_pdf.exited.mean(), abs=0.05)


def test_histogram_forest_is_independent_of_partitioning_and_other_candidates(
    spark, small_dir
):
    examples = load_encoded_examples(spark, small_dir)[0]
    (standalone,) = fit_models(examples, 13, [Forest(5, 3)])
    with configured(spark, TINY_LIMITS):
        truncated, _ = fit_models(
            examples.repartition(3), 13, [Forest(5, 3), Forest(7, 4)]
        )
    features = np.stack(examples.toPandas().inputs)
    np.testing.assert_array_equal(
        truncated.probability(features), standalone.probability(features)
    )
