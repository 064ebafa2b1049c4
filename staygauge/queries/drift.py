"""Queries that detect distribution drift between datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.storage import new_temp_path
from staygauge.functions.times import utc_month
from staygauge.functions.values import folded
from staygauge.operators import drift, monitoring, sketches
from staygauge.schema import (
    DECLARED_COLUMNS,
    DECLARED_TYPES,
    DECLARED_NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
)
from staygauge.sources.catalog import load, load_requests
from staygauge.sources.csv_lines import (
    file_headers,
    is_header,
    missing_or_duplicate_columns,
    read_records,
)
from staygauge.sources.prediction_log import read_predictions
from staygauge.sources.tables import write_table


def drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test every numeric column for drift between the train and test sets."""
    train = load(spark, data_dir, "train_customers")
    test = load(spark, data_dir, "test_customers")
    report = drift.compare_tables(train, test)
    return write_table(
        report, output_dir or new_temp_path(spark, "drift-report")
    ).read()


def drift_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for drift between the train and test sets within each geography."""

    def load_unpivoted(table: str) -> DataFrame:
        customers = load(spark, data_dir, table).withColumn(
            "geography", folded("geography")
        )
        with_geography = customers.filter(F.isnotnull("geography"))
        return drift.unpivot_numeric(
            with_geography, DECLARED_NUMERIC_COLUMNS, by=["geography"]
        )

    baseline = load_unpivoted("train_customers")
    current = load_unpivoted("test_customers")
    return drift.compare_samples(baseline, current, ["geography", "column_name"])


def drift_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each export with a valid header for drift against the train set."""
    lines = load(spark, data_dir, "export_lines").drop("delivered_at")
    widened_types = DECLARED_TYPES | dict.fromkeys(DECLARED_NUMERIC_COLUMNS, "double")
    records = read_records(lines, widened_types).filter("well_formed")
    headers = file_headers(lines.filter(is_header()))
    valid_files = headers.filter(
        F.array_size(missing_or_duplicate_columns(DECLARED_COLUMNS)) == 0
    ).select("file_id")
    current = drift.unpivot_numeric(
        records, DECLARED_NUMERIC_COLUMNS, by=["file_id"]
    ).unionByName(drift.build_placeholder_rows(valid_files, DECLARED_NUMERIC_COLUMNS))
    baseline = drift.unpivot_numeric(
        load(spark, data_dir, "train_customers"), DECLARED_NUMERIC_COLUMNS
    )
    return drift.compare_with_baseline(baseline, current, by=["file_id"])


def serving_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each month's scoring requests for drift against the train set."""
    requests = load_requests(spark, data_dir).withColumn(
        "month_start", utc_month("sent_at")
    )
    baseline = drift.unpivot_numeric(
        load(spark, data_dir, "train_customers"), NUMERIC_FEATURES
    )
    current = drift.unpivot_numeric(requests, NUMERIC_FEATURES, by=["month_start"])
    return drift.compare_with_baseline(baseline, current, by=["month_start"])


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the logged probabilities for month-over-month drift."""
    return monitoring.monthly_drift(
        read_predictions(load(spark, data_dir, "prediction_log"))
    )


def category_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare geography and gender distributions in training and serving; flag unseen codes."""
    train = load(spark, data_dir, "train_customers")
    return drift.category_shares(train, load_requests(spark, data_dir))


def approx_drift_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the drift statistic between the train set and all requests."""
    train = load(spark, data_dir, "train_customers")
    return sketches.drift_statistic(
        train, load_requests(spark, data_dir), NUMERIC_FEATURES
    )
