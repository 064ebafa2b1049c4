"""Queries over raw customer exports."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.operators import csv_quality
from staygauge.plans import ingestion, masters
from staygauge.schema import DECLARED_COLUMNS, DECLARED_TYPES
from staygauge.sources.catalog import load
from staygauge.sources.csv_lines import LINE_KEY, read_records


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's column count and its missing, extra and duplicate columns."""
    return csv_quality.check_headers(load(spark, data_dir, "export_lines"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column of each export is numeric or categorical."""
    return csv_quality.infer_types(load(spark, data_dir, "export_lines"))


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that do not match the declared type, per export and numeric column."""
    lines = load(spark, data_dir, "export_lines").drop("delivered_at")
    return csv_quality.check_type_conformance(read_records(lines, DECLARED_TYPES))


def ingest_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast exported records to the schema and return them with an 80/20 train/test split."""
    lines = load(spark, data_dir, "export_lines")
    ingested = ingestion.ingest(lines, output_dir or new_temp_path(spark, "ingestion"))
    return ingested.sets.read().select(*LINE_KEY, *DECLARED_COLUMNS, "split")


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records and return every record's violations and validation status."""
    lines = load(spark, data_dir, "export_lines")
    return ingestion.route_records(
        lines, output_dir or new_temp_path(spark, "screened-records")
    )


def validate_each_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route export files by schema and missing-value checks and return each file's status."""
    lines = load(spark, data_dir, "export_lines")
    return ingestion.route_files(
        lines, output_dir or new_temp_path(spark, "screened-files")
    )


def upsert_customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert exports into the master table in batches, keeping each customer's latest record."""
    master = masters.customer_master(
        spark, output_dir or new_temp_path(spark, "customer-master")
    )
    records = masters.customer_records(load(spark, data_dir, "export_lines"))
    return masters.backfill(master, records).drop("line_no")
