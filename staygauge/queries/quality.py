"""Data quality queries over the typed train and test sets and the scoring requests."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.operators import quality
from staygauge.plans.validation import Rules, validate
from staygauge.schema import DECLARED_COLUMNS
from staygauge.session import run_concurrently
from staygauge.sources.catalog import (
    load,
    load_customers,
    load_raw_datasets,
    stack_datasets,
)
from staygauge.sources.tables import VersionedFolder

# Templates for custom schema files.
EXAMPLE_SCHEMAS = {
    "standard": Rules(),
    "lenient": Rules(max_missing_ratio=0.05, drift_level=0),
    "edited": Rules(
        columns=(
            *(name for name in DECLARED_COLUMNS if name != "tenure"),
            "branch",
            "region",
        ),
        max_missing_ratio=0.012,
        drift_level=0.001,
    ),
}


def _report_train_and_test(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train = load(spark, data_dir, "train_customers")
    test = load(spark, data_dir, "test_customers")
    return stack_datasets(report_fn(train), report_fn(test))


def validate_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and route the train and test sets; return column, missing-value and drift checks."""
    train, test = load_raw_datasets(spark, data_dir)
    validation = validate(train, test, output_dir or new_temp_path(spark, "validation"))
    return validation.status.drop("message")


def validate_by_schema_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write three editable schema files, then validate and route train and test with each."""
    base_dir = output_dir or new_temp_path(spark, "validation")
    train, test = load_raw_datasets(spark, data_dir)
    with VersionedFolder(spark, f"{base_dir}/schemas").publish() as schema_dir:
        for name, rules in EXAMPLE_SCHEMAS.items():
            rules.write(spark, f"{schema_dir}/{name}.json")

    def run_checks(name: str) -> DataFrame:
        status = validate(
            train, test, f"{base_dir}/{name}", f"{schema_dir}/{name}.json"
        ).status
        return status.selectExpr(f"'{name}' as schema_name", "*").drop("message")

    reports = run_concurrently(
        spark, [partial(run_checks, name) for name in EXAMPLE_SCHEMAS]
    )
    return reduce(DataFrame.union, reports)


def missing_value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value ratio of each declared column in the train and test sets."""
    return _report_train_and_test(spark, data_dir, quality.missing_ratios)


def allowed_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test values that are not in their column's allowed set."""
    return quality.find_disallowed_values(
        load_customers(spark, data_dir), by=["dataset"]
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance of the train and test sets."""
    return _report_train_and_test(spark, data_dir, quality.class_shares)


def request_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring requests with values that are missing or outside the input form's ranges."""
    return quality.out_of_range_requests(load(spark, data_dir, "score_requests"))
