"""Tests for the physical plan of logistic regression training data."""

import numpy as np

from staygauge.models import spark_ml
from staygauge.models.candidates import Logistic
from staygauge.models.selection import fit_models
from staygauge.queries.inputs import load_encoded_examples
from tests.support import get_physical_plan


def test_logistic_fit_does_not_shuffle_training_data(spark, small_dir, monkeypatch):
    examples_df = load_encoded_examples(spark, small_dir)[0].repartition(4)
    plans = []

    def capture_plan_and_fit(df, n_rows, candidate, fit=spark_ml._fit_logistic):
        plans.append(get_physical_plan(df))
        return fit(df, n_rows, candidate)

    monkeypatch.setattr(spark_ml, "_fit_logistic", capture_plan_and_fit)
    (single_task_model,) = fit_models(examples_df, 13, [Logistic()])
    monkeypatch.setattr(spark_ml, "_FEWEST_ROWS_PER_TASK", 50)
    (multi_task_model,) = fit_models(examples_df, 13, [Logistic()])
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    np.testing.assert_allclose(
        multi_task_model.weights, single_task_model.weights, atol=1e-5
    )
