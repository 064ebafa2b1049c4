"""Tests for fitting and applying the preprocessor."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.operators.preprocessing import Preprocessor
from staygauge.queries import features
from staygauge.schema import split_columns_by_type
from tests.odd_rows import CUSTOMER, make_request
from tests.support import read, create_input_df


def customers(spark, *overrides):
    rows = [
        {"rownumber": i} | CUSTOMER | override for i, override in enumerate(overrides)
    ]
    return create_input_df(spark, "train_customers", rows)


def test_single_row_is_encoded_without_label(spark):
    train_df = customers(spark, {})
    preprocessor = Preprocessor.fit(train_df)
    assert not any("exited" in name for name in preprocessor.features)
    assert [row.inputs for row in preprocessor.encode(train_df).collect()] == [
        [1.0, 1.0] + [0.0] * 8
    ]


def test_fit_uses_exact_median_population_stddev_and_smallest_mode(spark):
    rows = [
        ("b", 1, None),
        ("a", 2, None),
        ("B ", 3, None),
        ("a", 10, None),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "plan string, calls int, unused double")
    plan_a, plan_b, calls = Preprocessor.fit(df, *split_columns_by_type(df)).slots
    assert (plan_a.feature, plan_a.fill_value) == ("cat__plan_a", 1)
    assert (plan_b.feature, plan_b.fill_value) == ("cat__plan_b", 0)
    assert (calls.fill_value, calls.center) == pytest.approx((2.5, 3.7))
    assert calls.spread**2 == pytest.approx(
        (2.7**2 + 1.7**2 + 0.7**2 + 6.3**2 + 1.2**2) / 5
    )


@pytest.mark.parametrize("n_rows", [202, 999, 1000, 30_000])
def test_medians_are_exact_beyond_quantile_sketch_accuracy(spark, tiny_limits, n_rows):
    values = np.random.default_rng(n_rows).lognormal(size=n_rows)
    pdf = pd.DataFrame(
        {"smooth": values, "rising": np.sort(values), "tied": values.round()}
    )
    pdf["two_camps"] = values + 1e6 * (pdf.index % 2)
    slots = Preprocessor.fit(spark.createDataFrame(pdf), [], list(pdf)).slots
    assert [slot.fill_value for slot in slots] == list(pdf.median())
    assert [slot.spread for slot in slots] == pytest.approx(list(pdf.std(ddof=0)))


def test_category_codes_and_names_encode_identically(spark, bundle):
    def encode_first_row(df, **options):
        return bundle.preprocessor.encode(df, **options).first().inputs

    expected = encode_first_row(customers(spark, {"geography": " GERMANY"}))
    assert (
        encode_first_row(
            create_input_df(spark, "score_requests", [make_request(1, geography=1)])
        )
        == expected
    )
    assert (
        encode_first_row(customers(spark, {"geography": "1"}), text_codes=True)
        == expected
    )
    assert encode_first_row(customers(spark, {"geography": "1"}))[:3] == [0, 0, 0]


def test_high_cardinality_encoding_preserves_all_rows(spark, tables_of):
    categories = [f"place {i:05}" for i in range(10_050)]
    values = [*categories, "place 00007", None]
    train_rows = [
        CUSTOMER | {"rownumber": n, "geography": value}
        for n, value in enumerate(values)
    ]
    data_dir = tables_of(
        train_customers=train_rows, test_customers=[CUSTOMER | {"rownumber": 0}]
    )

    parameters = features.fit_preprocessor(spark, data_dir).orderBy("slot").toPandas()
    assert list(parameters.slot) == list(range(len(categories) + 9))
    assert list(parameters.category[: len(categories)]) == categories
    imputed_df = features.impute_missing_values(spark, data_dir).where("n_missing > 0")
    assert [row.geography for row in imputed_df.collect()] == ["place 00007"]
    encoded_df = features.transform_features(spark, data_dir).orderBy(
        F.desc("dataset"), "rownumber"
    )
    one_hot_indices = (
        encoded_df.select(F.array_position("features", 1.0) - 1).toPandas().iloc[:, 0]
    )
    assert list(one_hot_indices) == [*range(len(categories)), 7, 7, len(categories)]
