"""Test deep trees that are trained and stored as a table of subtrees."""

import numpy as np
import pytest

from staygauge.core.frames import create_local_df
from staygauge.models import deep_trees, forests, selection
from staygauge.models.bundle import Bundle
from staygauge.models.candidates import Forest, Tree
from staygauge.models.columns import with_probabilities
from staygauge.models.model import LEAF
from staygauge.models.selection import fit_models
from staygauge.queries.inputs import load_encoded_examples
from staygauge.sources.catalog import load
from tests.test_forests import SCHEMA, compute_gini_impurity


@pytest.fixture(scope="module", autouse=True)
def as_if_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(selection, "_MOST_SPARK_ML_DEEP_ROWS", 0)
        patch.setattr(deep_trees, "_ROWS_PER_BRANCH", 300)
        patch.setattr("staygauge.models.stored_trees._INPUTS_PER_BLOCK", 8_000)
        yield


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return load_encoded_examples(spark, small_dir)[0]


@pytest.fixture(scope="module")
def forest(examples):
    return fit_models(examples, 13, [Forest(4)])[0]


@pytest.mark.parametrize("size", [Forest(2, 11), Tree()])
def test_trunk_and_subtree_nodes_select_best_split(spark, size):
    rng = np.random.default_rng(3)
    features = rng.integers(20, size=(800, 2)).astype(float)
    labels = (
        rng.random(800) < features.prod(axis=1) / 300 * (features[:, 0] > 8)
    ).astype(int)
    examples = create_local_df(
        spark, zip(range(800), features.tolist(), labels.tolist()), SCHEMA
    )
    keys = np.asarray(
        examples.orderBy("rownumber").selectExpr("xxhash64(rownumber)").toArrow()[0]
    )
    (stored,) = fit_models(examples, 2, [size])
    model = stored.in_memory()
    links = model.links()
    splits = [column < threshold for column in features.T for threshold in range(1, 20)]
    assert (
        size.n_estimators
        == len(links.roots)
        < len(stored.trunks.nodes)
        < len(model.nodes) / 10
    )
    for tree_no, root in enumerate(links.roots):
        queue = [
            (root, forests.row_weights(size.family, keys.astype("u4"), tree_no), 0)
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
            gain = impurity - min(split_impurities) if depth < size.max_depth else 0
            assert node["gain"] == pytest.approx(gain, abs=1e-9)
            if node["slot"] != LEAF:
                left_mask = features[:, node["slot"]] < node["threshold"]
                queue.append((links.low[node_idx], weights * left_mask, depth + 1))
                queue.append((links.high[node_idx], weights * ~left_mask, depth + 1))


def test_stored_trees_are_independent_of_partitioning_and_batching(
    examples, forest, bundle, monkeypatch
):
    monkeypatch.setattr(deep_trees, "_SHUFFLED_INPUTS_PER_CORE", 3_000)
    (refitted,) = fit_models(examples.repartition(3), 13, [Forest(4)])
    scored_pdf = with_probabilities(
        examples, [forest, bundle.model(), refitted], "scores"
    ).toPandas()
    original_scores, served_scores, refitted_scores = np.stack(scored_pdf.scores).T
    np.testing.assert_array_equal(original_scores, refitted_scores)
    np.testing.assert_allclose(
        served_scores, bundle.model().probability(np.stack(scored_pdf.inputs))
    )


def test_stored_trees_score_identically_after_save_and_load(
    spark, small_dir, forest, bundle, folder
):
    Bundle(bundle.preprocessor, {"forest": forest}, served="forest").save(spark, folder)
    scored_df = (
        Bundle.load(spark, folder)
        .scorer()
        .score(load(spark, small_dir, "test_customers"))
    )
    scored_pdf = bundle.preprocessor.encode(scored_df).toPandas()
    expected = forest.in_memory().probability(np.stack(scored_pdf.inputs))
    np.testing.assert_allclose(scored_pdf.p, expected, atol=1e-12)


def test_shallow_candidates_are_truncated_from_deep_trees(
    examples, forest, monkeypatch
):
    monkeypatch.delattr(selection, "fit_with_spark_ml")
    monkeypatch.delattr(selection, "fit_forests")
    candidates = [Forest(2, 1), Forest(3, 5), Forest(4, 10)]
    features = np.stack(examples.toPandas().inputs)
    for candidate, truncated in zip(
        candidates, fit_models(examples, 13, [*candidates, Forest(4)])
    ):
        expected = forest.in_memory().cut_down(
            candidate.n_estimators, candidate.max_depth
        )
        assert len(truncated.links().levels()) == candidate.max_depth + 1
        np.testing.assert_array_equal(
            truncated.probability(features), expected.probability(features)
        )
