"""Test gradient-boosted trees against a row-level evaluation of the boosting equations."""

import numpy as np
import pytest

from staygauge.core.frames import create_local_df
from staygauge.models import boosting
from staygauge.models.boosted_trees import BinnedRows
from staygauge.models.candidates import Boosted
from staygauge.models.model import LEAF, sigmoid
from staygauge.models.selection import fit_models
from tests.support import configured

REGULARISED = Boosted(
    23, max_depth=3, gamma=1.5, min_child_weight=4, reg_alpha=0.7, reg_lambda=2
)
STUMPS = Boosted(6, max_depth=1, learning_rate=0.5)
COLUMN_SUBSAMPLED = Boosted(12, max_depth=3, colsample_bytree=0.5)
ROW_SUBSAMPLED = Boosted(6, max_depth=1, learning_rate=0.5, subsample=0.5)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(6)
    features = rng.integers(-6, 7, size=(1500, 4)).astype(float)
    churn_proba = sigmoid(features[:, 0] * features[:, 1] / 9 + features[:, 2] / 3 - 1)
    return features, (rng.random(len(features)) < churn_proba).astype(int)


@pytest.fixture(scope="module")
def examples(spark, data):
    rows = zip(range(len(data[0])), data[0].tolist(), data[1].tolist())
    return create_local_df(
        spark, rows, "rownumber bigint, inputs array<double>, exited int"
    )


@pytest.fixture(scope="module")
def models(examples):
    candidates = [REGULARISED, STUMPS, COLUMN_SUBSAMPLED, ROW_SUBSAMPLED]
    return dict(zip(candidates, fit_models(examples, 4, candidates)))


def replay_boosting_rounds(model, features, labels):
    """For each tree, yield every row's leaf, and its gradient and hessian given earlier trees."""
    margins = np.full(len(features), model.bias)
    for leaves in np.concatenate(list(model.walk(features))).T:
        p = sigmoid(margins)
        yield leaves, p - labels, p * (1 - p)
        margins = margins + model.nodes["leaf_value"][leaves]


def test_leaf_values_match_regularised_newton_step(models, data):
    model = models[REGULARISED]
    assert len(model.links().roots) == REGULARISED.n_estimators
    for leaves, gradients, hessians in replay_boosting_rounds(model, *data):
        for leaf in np.unique(leaves):
            gradient = gradients[leaves == leaf].sum()
            hessian = hessians[leaves == leaf].sum()
            soft_thresholded = np.sign(gradient) * max(
                abs(gradient) - REGULARISED.reg_alpha, 0
            )
            step = (
                -REGULARISED.learning_rate
                * soft_thresholded
                / (hessian + REGULARISED.reg_lambda)
            )
            assert model.nodes["leaf_value"][leaf] == pytest.approx(step, abs=1e-4)
            assert model.nodes["cover"][leaf] == (leaves == leaf).sum()


def test_trees_are_well_formed_and_split_gains_exceed_gamma(models):
    model = models[REGULARISED]
    links = model.links()
    is_split = model.nodes["slot"] != LEAF
    cover = model.nodes["cover"]
    assert sorted(np.concatenate(links.levels())) == list(range(len(model.nodes)))
    assert len(links.levels()) == REGULARISED.max_depth + 1
    assert (
        cover[is_split] == cover[links.low[is_split]] + cover[links.high[is_split]]
    ).all()
    assert model.nodes["gain"][is_split].min() > REGULARISED.gamma
    assert is_split.sum() < REGULARISED.n_estimators * (2**REGULARISED.max_depth - 1)


def test_each_stump_selects_best_split(models, data):
    all_splits = [
        column < threshold for column in data[0].T for threshold in range(-5, 7)
    ]
    for leaves, gradients, hessians in replay_boosting_rounds(models[STUMPS], *data):
        split_scores = [
            sum(
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
                for mask in (split, ~split)
            )
            for split in [leaves == leaves[0], *all_splits]
        ]
        assert split_scores[0] == pytest.approx(max(split_scores), rel=1e-3)


def test_deep_tree_splits_maximise_gain_in_each_round(models, data):
    model, features = models[REGULARISED], data[0]
    links, nodes = model.links(), model.nodes
    all_splits = [
        column < threshold for column in features.T for threshold in range(-5, 7)
    ]

    def compute_gain(node_mask, left_mask, gradients, hessians):
        child_masks = [node_mask & left_mask, node_mask & ~left_mask]
        if (
            min(hessians[mask].sum() for mask in child_masks)
            < REGULARISED.min_child_weight
        ):
            return 0
        node_scores = [
            max(abs(gradients[mask].sum()) - REGULARISED.reg_alpha, 0) ** 2
            / (hessians[mask].sum() + REGULARISED.reg_lambda)
            for mask in (*child_masks, node_mask)
        ]
        return node_scores[0] + node_scores[1] - node_scores[2]

    for root, (_, *derivatives) in zip(
        links.roots, replay_boosting_rounds(model, *data), strict=True
    ):
        queue = [(root, np.ones(len(features), bool), 0)]
        for node_idx, node_mask, depth in queue:
            best_gain = max(
                compute_gain(node_mask, left_mask, *derivatives)
                for left_mask in all_splits
            )
            if nodes["slot"][node_idx] == LEAF:
                assert (
                    depth == REGULARISED.max_depth
                    or best_gain <= REGULARISED.gamma + 1e-3
                )
                continue
            left_mask = (
                features[:, nodes["slot"][node_idx]] < nodes["threshold"][node_idx]
            )
            actual = [
                compute_gain(node_mask, left_mask, *derivatives),
                nodes["gain"][node_idx],
            ]
            assert actual == pytest.approx([best_gain, best_gain], rel=1e-3)
            queue.append((links.low[node_idx], node_mask & left_mask, depth + 1))
            queue.append((links.high[node_idx], node_mask & ~left_mask, depth + 1))


def test_rare_indicator_features_are_used_in_large_datasets(spark):
    indicators = ", ".join(
        f"double(id div 12 = {feature_idx})" for feature_idx in range(10)
    )
    examples = spark.range(400_000).selectExpr(
        "id as rownumber",
        f"array({indicators}) as inputs",
        "int(id < 120 or id % 5 = 0) as exited",
    )
    (model,) = fit_models(examples, 10, [Boosted(6, max_depth=4)])
    assert set(model.nodes["slot"]) == {LEAF, *range(10)}


def test_bins_use_exact_quantiles_and_isolate_frequent_values(spark, any_limits):
    inputs_expr = "array(double(id), if(id < 40, id - 20d, 0d), 7d) as inputs"
    uniform, mostly_zero, constant = boosting.bin_cuts(
        spark.range(3200).selectExpr(inputs_expr), 3
    )
    np.testing.assert_allclose(uniform, np.arange(99, 3199, 100))
    assert list(mostly_zero.searchsorted([-1, 0, 1], "right")) == [0, 1, 2]
    assert not len(constant)


def test_features_are_subsampled_per_tree(models):
    splits = models[COLUMN_SUBSAMPLED].nodes[
        models[COLUMN_SUBSAMPLED].nodes["slot"] != LEAF
    ]
    used_features = [
        frozenset(splits["slot"][splits["tree_no"] == tree_no]) for tree_no in range(12)
    ]
    assert max(map(len, used_features)) == 2 and len(set(used_features)) > 2


def test_subsampling_half_the_rows_roughly_halves_gain(models):
    gain_ratio = (
        models[ROW_SUBSAMPLED].nodes["gain"][0] / models[STUMPS].nodes["gain"][0]
    )
    assert 0.3 < gain_ratio < 0.7


def test_model_is_independent_of_partitioning_and_other_candidates(
    spark, examples, models, monkeypatch
):
    monkeypatch.setattr(boosting, "_MERGE_FAN_IN", 2)
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    with configured(spark, {"spark.staygauge.groupRows": "40"}):
        (standalone,) = fit_models(examples.repartition(3), 4, [ROW_SUBSAMPLED])
    np.testing.assert_array_equal(standalone.nodes, models[ROW_SUBSAMPLED].nodes)


def test_model_is_unaffected_by_cache_eviction(spark, examples, models, monkeypatch):
    def evict_and_sum_blocks(blocks, sum_fn, original=boosting._sum_blocks):
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            blocks.id(), True
        )
        return original(blocks, sum_fn)

    monkeypatch.setattr(boosting, "_sum_blocks", evict_and_sum_blocks)
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_UPDATES_PER_CHECKPOINT", 2)
    np.testing.assert_array_equal(
        fit_models(examples, 4, [STUMPS])[0].nodes, models[STUMPS].nodes
    )


def test_features_aggregated_in_one_pass_get_separate_histograms():
    rng = np.random.default_rng(2)
    n_bins = [2, 33, 1, 3, 2, 11, 40, 5]
    sampled_features = {0, 1, 2, 3, 5, 7}
    bins = rng.integers(n_bins, size=(900, 8), dtype="u1").T
    offsets = np.cumsum([0, *n_bins])
    rows = np.arange(0, 900, 2)
    nodes = rng.integers(3, size=450)
    values = rng.integers(-99, 99, size=450) + 1j * rng.integers(99, size=450)
    expected = np.zeros((3, offsets[-1]), complex)
    for feature_idx in sampled_features:
        np.add.at(
            expected, (nodes, offsets[feature_idx] + bins[feature_idx, rows]), values
        )
    actual = BinnedRows(bins, offsets).sums_by_bin(
        rows, values, nodes, 3, sampled_features
    )
    np.testing.assert_array_equal(actual, expected.ravel())
