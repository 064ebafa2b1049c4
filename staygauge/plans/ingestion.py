"""Customer export ingestion: parsing, validation, quarantine and train/test splitting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.joins import join_lookup, latest_per_key
from staygauge.core.storage import materialize
from staygauge.functions.values import is_labelled
from staygauge.operators import csv_quality
from staygauge.operators.splits import EXACT_SPLIT, SplitRule
from staygauge.plans.masters import MASTER_TYPES, to_master_rows, has_customer_id
from staygauge.schema import DECLARED_COLUMNS, DECLARED_TYPES
from staygauge.session import run_concurrently
from staygauge.sources.csv_lines import LINE_KEY, read_records, stretch
from staygauge.sources.tables import Table, write_table, write_tables

_FILE_MESSAGES = {
    "column_count": f"The file does not have {len(DECLARED_COLUMNS)} columns besides its identifiers.",
    "required_columns": "The header does not name each declared column exactly once.",
    "malformed": "Some records have stray quotes or the wrong number of fields.",
    "missing_values": "Some records have missing values.",
}


@dataclass(frozen=True)
class IngestedTables:
    """Output tables of ingestion. ``sets`` is partitioned into train and test."""

    cleaned: Table
    sets: Table
    set_sizes: Table
    quarantine: Table
    refused_files: Table


def _validate_records(lines: DataFrame, strict: bool) -> DataFrame:
    records = read_records(lines.select(*LINE_KEY, "line"), DECLARED_TYPES)
    return materialize(csv_quality.with_violations(records, strict))


def _select_clean_records(validated: DataFrame) -> DataFrame:
    return validated.filter(csv_quality.is_clean()).select(*LINE_KEY, *DECLARED_COLUMNS)


def _write_ingested(
    cleaned: DataFrame,
    splits: DataFrame,
    validated: DataFrame,
    rejected_files: DataFrame,
    folder: str,
) -> IngestedTables:
    def write_splits() -> dict[str, Table]:
        table = write_table(splits, f"{folder}/sets", ["split"])
        sizes = table.read().groupBy("split").agg(F.count("*").alias("n_rows"))
        return {"sets": table, "set_sizes": write_table(sizes, f"{folder}/set_sizes")}

    quarantine = csv_quality.get_quarantined_records(validated)
    other_outputs = {
        "cleaned": cleaned,
        "quarantine": quarantine,
        "refused_files": rejected_files,
    }
    tasks = [write_splits, lambda: write_tables(folder, other_outputs)]
    split_tables, other_tables = run_concurrently(cleaned.sparkSession, tasks)
    return IngestedTables(**split_tables, **other_tables)


def ingest(
    lines: DataFrame, folder: str, strict: bool = False, split: SplitRule = EXACT_SPLIT
) -> IngestedTables:
    """Parse CSV exports into typed records, drop identifiers and split into train and test sets.

    Malformed records and records with type errors are quarantined. With ``strict``, records with
    missing or disallowed values are quarantined too.
    """
    validated = _validate_records(lines, strict)
    cleaned = _select_clean_records(validated)
    rejected_files = csv_quality.refused_files(lines, DECLARED_COLUMNS)
    return _write_ingested(
        cleaned, split.apply(cleaned, LINE_KEY), validated, rejected_files, folder
    )


def ingest_customers(
    lines: DataFrame, folder: str, split: SplitRule = EXACT_SPLIT
) -> IngestedTables:
    """Ingest each customer's latest record, if labelled, and split by customer to prevent leakage.

    Files and records without a valid customer ID are also rejected. Missing features are allowed.
    """
    records = read_records(lines, MASTER_TYPES)
    # Treat a missing or non-numeric ID as a type error.
    with_id = records.withColumns(
        {
            "customerid": F.when(has_customer_id(), F.col("customerid")),
            "text": F.col("text").withField(
                "customerid", F.coalesce("customerid", F.lit(""))
            ),
        }
    )
    validated = materialize(csv_quality.with_violations(with_id, strict=False))
    versions = to_master_rows(validated.filter(csv_quality.is_clean()))
    latest = latest_per_key(versions, ["customerid"], ["delivered_at", *LINE_KEY])
    cleaned = materialize(latest.filter(is_labelled()).drop("delivered_at"))
    rejected_files = csv_quality.refused_files(lines, MASTER_TYPES)
    return _write_ingested(
        cleaned, split.apply(cleaned, ["customerid"]), validated, rejected_files, folder
    )


def route_records(lines: DataFrame, folder: str) -> DataFrame:
    """Route each record to ``clean`` or ``quarantine``, and return its violations and verdict."""
    validated = _validate_records(lines, strict=True)
    write_tables(
        folder,
        {
            "clean": _select_clean_records(validated),
            "quarantine": csv_quality.get_quarantined_records(validated),
        },
    )
    verdict = csv_quality.verdict("violations").alias("verdict")
    return validated.select(*LINE_KEY, "violations", verdict)


def route_files(lines: DataFrame, folder: str) -> DataFrame:
    """Route each whole file to the valid or invalid partition, and return the verdicts."""
    verdicts = materialize(csv_quality.validate_files(lines))
    messages = F.map_from_arrays(
        F.lit(list(_FILE_MESSAGES)), F.lit(list(_FILE_MESSAGES.values()))
    )
    status = verdicts.withColumn(
        "messages", F.transform("failed", lambda check: messages[check])
    )

    def write_routed_files() -> Table:
        file_verdicts = verdicts.select("file_id", "verdict")
        routed = join_lookup(
            lines.distinct(), file_verdicts, ["file_id"], stretch(lines)
        )
        sorted_lines = routed.sortWithinPartitions("verdict", *LINE_KEY)
        return write_table(sorted_lines, f"{folder}/files", partition_by=["verdict"])

    run_concurrently(
        lines.sparkSession,
        [write_routed_files, lambda: write_table(status, f"{folder}/status")],
    )
    return verdicts
