"""Queries that fit or apply feature preprocessing."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.operators import sketches
from staygauge.operators.preprocessing import Preprocessor, impute, parameter_table
from staygauge.plans.transformation import transform
from staygauge.schema import LABEL, NUMERIC_FEATURES
from staygauge.sources.catalog import (
    load,
    load_customers,
    load_requests,
    load_raw_datasets,
    stack_datasets,
)
from staygauge.sources.tables import write_table


def transform_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test feature tables and return the model inputs as ``features``."""
    train, test = load_raw_datasets(spark, data_dir)
    datasets = transform(train, test, output_dir or new_temp_path(spark, "features"))
    columns = ("rownumber", "inputs as features", LABEL)
    return stack_datasets(
        datasets.train.selectExpr(*columns), datasets.test.selectExpr(*columns)
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation values, categories, means and standard deviations and save them as a table."""
    parameters = parameter_table(load(spark, data_dir, "train_customers"))
    return write_table(
        parameters, output_dir or new_temp_path(spark, "preprocessor")
    ).read()


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing train and test values with the train set's medians and modes."""
    return impute(
        load_customers(spark, data_dir), load(spark, data_dir, "train_customers")
    )


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each scoring request as model inputs using the saved preprocessor."""
    preprocessor = Preprocessor.saved(spark, data_dir)
    encoded = preprocessor.encode(load_requests(spark, data_dir))
    return encoded.select("request_id", *preprocessor.named_inputs())


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and cardinality of each numeric feature."""
    return sketches.column_profile(
        load(spark, data_dir, "train_customers"), NUMERIC_FEATURES
    )
