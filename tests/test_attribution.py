"""Tests for Shapley attributions, with a brute-force reference over all feature subsets."""

import math

import numpy as np
import pandas as pd
import pytest

from staygauge.models.model import LEAF, Model
from staygauge.queries import explanations
from staygauge.sources.catalog import load


def brute_force_shapley_values(
    model: Model, row: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each feature's Shapley value for one row, and the base value (empty feature subset)."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in model.nodes}
    subsets = np.arange(2 ** len(row))

    def evaluate_subsets(node):
        if node["slot"] == LEAF:
            return np.full(len(subsets), node["leaf_value"])
        children = [nodes[node["tree_no"], node[side]] for side in ("low", "high")]
        low, high = map(evaluate_subsets, children)
        marginalized = (
            low * children[0]["cover"] + high * children[1]["cover"]
        ) / node["cover"]
        conditioned = low if row[node["slot"]] < node["threshold"] else high
        return np.where(subsets >> node["slot"] & 1, conditioned, marginalized)

    tree_values = [
        evaluate_subsets(node) for node in model.nodes if node["node_no"] == 0
    ]
    subset_values = (
        model.bias + sum(tree_values)
        if model.family == "boosted"
        else np.mean(tree_values, axis=0)
    )
    weights = np.array(
        [1 / (len(row) * math.comb(len(row) - 1, size)) for size in range(len(row))]
    )
    shapley_values = []
    for feature_bit in 2 ** np.arange(len(row)):
        without_feature = subsets[subsets & feature_bit == 0]
        marginal_contributions = (
            subset_values[without_feature | feature_bit]
            - subset_values[without_feature]
        )
        shapley_values.append(
            weights[np.bitwise_count(without_feature)] @ marginal_contributions
        )
    return np.array(shapley_values), subset_values[0]


@pytest.fixture(scope="module")
def customers(spark, odd_dir, bundle) -> pd.DataFrame:
    encoded_df = bundle.preprocessor.encode(load(spark, odd_dir, "test_customers"))
    return (
        bundle.preprocessor.with_raw_inputs(encoded_df).orderBy("rownumber").toPandas()
    )


@pytest.mark.parametrize(
    "query",
    [
        explanations.tree_attributions,
        explanations.attribution_waterfall,
        explanations.tree_attribution_importance,
        explanations.attribution_dependence,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
