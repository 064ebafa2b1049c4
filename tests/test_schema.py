"""Tests for schema validation and column helpers."""

import pytest

from staygauge import schema
from staygauge.core.frames import create_local_df
from tests.odd_rows import CUSTOMER
from tests.support import create_input_df


def test_complete_record_has_required_columns(spark):
    schema.require_columns(create_input_df(spark, "train_customers", [CUSTOMER]))


def test_error_lists_missing_columns(spark):
    incomplete_df = create_local_df(spark, [(600, 25)], "CreditScore int, age int")
    with pytest.raises(ValueError, match="balance, estimatedsalary, exited, gender"):
        schema.require_columns(incomplete_df)


def test_drop_identifiers_is_case_insensitive(spark):
    df = create_local_df(spark, [], "RowNumber int, ` SURNAME ` string, ` Age` int")
    assert schema.drop_identifiers(df).columns == ["age"]


def test_duplicate_normalized_column_names_are_rejected(spark):
    with pytest.raises(ValueError, match="more than once: age"):
        schema.normalize_columns(create_local_df(spark, [], "age int, `AGE ` int"))


def test_columns_are_split_into_string_and_numeric(spark):
    df = create_local_df(spark, [], "a string, b int, c boolean, d double, e date")
    assert schema.split_columns_by_type(df) == (["a"], ["b", "d"])
