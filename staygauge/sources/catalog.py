"""The input tables and their declared schemas. Stored timestamps are read as UTC."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staygauge.core import storage
from staygauge.core.frames import to_ddl
from staygauge.schema import DECLARED_TYPES, REQUEST_TYPES
from staygauge.sources.text_files import read_exports, read_lines, read_log_lines

_CUSTOMER_SCHEMA = f"rownumber bigint, {to_ddl(DECLARED_TYPES)}"
_LOG_LINE_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "export_lines": "file_id bigint, line_no bigint, delivered_at timestamp, line string",
    "upload_lines": "file_id bigint, line_no bigint, received_at timestamp, line string",
    "train_customers": _CUSTOMER_SCHEMA,
    "test_customers": _CUSTOMER_SCHEMA,
    "holdout_scores": "rownumber bigint, model string, actual int, p double",
    "score_requests": (
        f"request_id bigint, sent_at timestamp, customerid bigint, {to_ddl(REQUEST_TYPES)}"
    ),
    "form_posts": "post_id bigint, posted_at timestamp, body string",
    "prediction_log": _LOG_LINE_SCHEMA,
    "feedback_log": _LOG_LINE_SCHEMA,
    "tracked_runs": (
        "run_id bigint, session_id bigint, stage string, model string, started_at timestamp, "
        "ended_at timestamp, best_params string, train_accuracy double, test_accuracy double, "
        "f1 double, precision_pos double, recall_pos double, roc_auc double, lift_score double, "
        "cv_f1 array<double>, importances array<struct<feature string, weight double>>"
    ),
    "saved_features": (
        "feature string, slot int, source_column string, category string, fill_value double, "
        "center double, spread double"
    ),
    "saved_models": (
        "model string, bias double, weights array<double>, nodes array<struct<tree_no int, "
        "node_no int, slot int, threshold double, low int, high int, leaf_value double, "
        "cover bigint>>"
    ),
}

# Readers that load each line-based table from a folder of text files.
_TEXT_READERS = {
    "export_lines": lambda spark, path: read_exports(spark, path)[0],
    "upload_lines": partial(read_lines, time_column="received_at"),
    "prediction_log": read_log_lines,
    "feedback_log": read_log_lines,
}


def table_path(input_dir: str, name: str) -> str:
    """Return the Parquet path of the named input table."""
    return f"{input_dir}/{name}.parquet"


def load(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising an error if it is missing.

    Line-based tables fall back to a folder of the same name containing the CSV or log files.
    """
    path = table_path(input_dir, name)
    text_dir = f"{input_dir}/{name}"
    if name in _TEXT_READERS and not storage.exists(spark, path):
        lines = _TEXT_READERS[name](spark, text_dir)
        return lines.select(*StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_raw_datasets(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the train and test customers with their stored schemas, for validation jobs."""
    return (
        spark.read.parquet(table_path(input_dir, "train_customers")),
        spark.read.parquet(table_path(input_dir, "test_customers")),
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate scoring requests by ``request_id``; retries are exact duplicates."""
    return requests.dropDuplicates(["request_id"])


def load_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load and deduplicate the scoring requests."""
    return deduplicate_requests(load(spark, input_dir, "score_requests"))


def stack_datasets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, labelling rows with a leading ``dataset`` column."""
    return train.select(F.lit("train").alias("dataset"), "*").unionByName(
        test.select(F.lit("test").alias("dataset"), "*")
    )


def load_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the train and test customers into one DataFrame with a ``dataset`` column."""
    return stack_datasets(
        load(spark, input_dir, "train_customers"),
        load(spark, input_dir, "test_customers"),
    )
