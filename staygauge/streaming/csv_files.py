"""Streaming CSV jobs that score uploads and ingest exports as they arrive.

The input is either ``text_files.read_line_stream`` or a stream of numbered lines. Lines may arrive
out of order, so records are buffered until their file's header is available.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staygauge.core.storage import materialize
from staygauge.functions.times import utc_day
from staygauge.models.scoring import Scorer
from staygauge.operators import csv_quality
from staygauge.schema import (
    DECLARED_COLUMNS,
    DECLARED_TYPES,
    FEATURES,
    LABEL,
    UPLOAD_TYPES,
)
from staygauge.session import run_concurrently
from staygauge.sources.csv_lines import (
    LINE_KEY,
    file_headers,
    is_header,
    missing_or_duplicate_columns,
    read_records,
)
from staygauge.sources.tables import LayeredTable, LogTable, filter_by_keys
from staygauge.sources.text_files import add_line_numbers
from staygauge.streaming import micro_batches


def _aggregate_by_file(parts: DataFrame) -> DataFrame:
    days = F.array_distinct(F.flatten(F.collect_set("days")))
    return parts.groupBy("file_id").agg(
        F.max("header").alias("header"), days.alias("days")
    )


def _collect_distinct_days(files: DataFrame) -> list[date]:
    return (
        files.select(F.explode("days").alias("day"))
        .agg(F.collect_set("day"))
        .first()[0]
    )


def _build_header_lines(files: DataFrame) -> DataFrame:
    """Return each file's header line, or a placeholder line 0 if the header has not arrived."""
    return files.selectExpr(
        "file_id", "bigint(header is not null) as line_no", "header as line"
    )


class View(NamedTuple):
    """A non-materialized view, computed from stored tables on each read."""

    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class CsvStream(ABC):
    """Routes each incoming record to exactly one of ``accepted`` and ``quarantine``.

    A metadata table holds one row per file, with its header and the dates of its lines. Each
    batch looks up its files there and reads stored records for those dates only.
    """

    types: ClassVar[Mapping[str, str]]
    strict: ClassVar[bool]
    time_column: ClassVar[str]

    spark: SparkSession
    folder: str

    def _log(self, name: str) -> LogTable:
        return LogTable(self.spark, f"{self.folder}/{name}", LINE_KEY, self.time_column)

    @property
    def _files(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.folder}/files", ["file_id"], _aggregate_by_file
        )

    @property
    def accepted(self) -> LogTable:
        """The output rows for valid records, stored by day, file and line."""
        return self._log("accepted")

    @property
    def headless(self) -> View:
        """Buffered records with no header yet. They drop out of this view once it arrives."""

        def read() -> DataFrame:
            pending_file_ids = (
                self._files.read().filter("header is null").select("file_id")
            )
            return filter_by_keys(self._log("early").read(), pending_file_ids)

        return View(read)

    @property
    def quarantine(self) -> View:
        """All rejected and ``headless`` records, with their violations."""

        def read() -> DataFrame:
            pending_df = self.headless.read().withColumn(
                "violations", F.lit(["header"])
            )
            return self._log("rejected").read().unionByName(pending_df)

        return View(read)

    def start(self, lines: DataFrame, drain: bool = False) -> StreamingQuery:
        """Start the query on a stream of lines, resuming from its checkpoint if one exists."""
        return micro_batches.start(lines, self.folder, self.process, drain)

    def process(self, batch: DataFrame) -> None:
        """Process one micro-batch idempotently."""
        self._sort_records(batch)

    def _sort_records(self, batch: DataFrame) -> DataFrame:
        """Validate and write the batch's records, and return the updated metadata of its files."""
        batch = (
            materialize(batch)
            if "line_no" in batch.columns
            else add_line_numbers(batch)
        )
        files = self._register(batch)
        buffer_table = self._log("early")
        headers = _build_header_lines(files).filter(is_header())
        lines = batch.unionByName(headers, allowMissingColumns=True)
        if buffer_table.exists():
            new_header_file_ids = batch.filter(is_header()).select("file_id")
            buffered_lines = filter_by_keys(
                buffer_table.read(_collect_distinct_days(files)), new_header_file_ids
            )
            lines = lines.unionByName(materialize(buffered_lines))

        records = read_records(lines, self.types)
        validated_df = materialize(csv_quality.with_violations(records, self.strict))
        valid_df = validated_df.filter(csv_quality.is_clean())
        rejected_df = csv_quality.get_quarantined_records(
            validated_df.filter("has_header"), self.time_column
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.accepted.append_new(valid_df, self._accept),
                lambda: self._log("rejected").append_new(rejected_df),
                lambda: buffer_table.append_new(
                    validated_df.filter("not has_header").select(*batch.columns)
                ),
            ],
        )
        return files

    def _register(self, batch: DataFrame) -> DataFrame:
        file_metadata = batch.groupBy("file_id").agg(
            F.get(F.collect_set(F.when(is_header(), F.col("line"))), 0).alias("header"),
            F.collect_set(utc_day(self.time_column)).alias("days"),
        )
        self._files.add(file_metadata)
        return materialize(self._files.read(among=batch.select("file_id")))

    @abstractmethod
    def _accept(self, records: DataFrame) -> DataFrame:
        """Transform valid records into the rows written to ``accepted``."""


@dataclass(frozen=True)
class UploadStream(CsvStream):
    """Scores uploads, parsing each with its own header. Malformed files never fail the stream."""

    types = UPLOAD_TYPES
    strict = False
    time_column = "received_at"

    scorer: Scorer

    @property
    def refused_files(self) -> View:
        """Files whose header is invalid or has not arrived, with the offending columns."""
        return View(
            lambda: csv_quality.refused_files(
                _build_header_lines(self._files.read()), FEATURES
            )
        )

    def _accept(self, records: DataFrame) -> DataFrame:
        return self.scorer.score(records, text_codes=True).select(
            *LINE_KEY,
            self.time_column,
            *FEATURES,
            "churn_probability",
            "prediction",
            "risk_tier",
        )


class ExportStream(CsvStream):
    """Appends valid export records to the training table and tracks per-file quality metrics."""

    types = DECLARED_TYPES
    strict = True
    time_column = "delivered_at"

    @property
    def tally(self) -> LayeredTable:
        """Per-file metrics: ``header_ok``, ``n_valid``, ``n_invalid`` and ``n_churners``."""
        return LayeredTable(self.spark, f"{self.folder}/tally", ["file_id"])

    def _accept(self, records: DataFrame) -> DataFrame:
        return records.select(*LINE_KEY, self.time_column, *DECLARED_COLUMNS)

    def process(self, batch: DataFrame) -> None:
        """Process one micro-batch and update the metrics of its files.

        Counts are recomputed rather than incremented so that replays are idempotent.
        """
        files = self._sort_records(batch)
        days = _collect_distinct_days(files)
        outcomes = (
            self.accepted.read(days)
            .selectExpr("file_id", "'valid' as outcome", LABEL)
            .union(
                self._log("rejected")
                .read(days)
                .selectExpr("file_id", "'rejected'", "0")
            )
            .union(self._log("early").read(days).selectExpr("file_id", "'early'", "0"))
        )
        file_outcomes = filter_by_keys(outcomes, files.select("file_id"))
        counts = file_outcomes.groupBy("file_id").agg(
            F.expr("count_if(outcome = 'valid') as n_valid"),
            F.expr("count_if(outcome = 'rejected') as n_rejected"),
            F.expr("count_if(outcome = 'early') as n_early"),
            F.sum(LABEL).alias("n_churners"),
        )
        header_ok = (
            F.array_size(missing_or_duplicate_columns(DECLARED_COLUMNS)) == 0
        ).alias("header_ok")
        n_invalid = F.expr("if(has_header, n_rejected, n_early) as n_invalid")
        metrics = (
            file_headers(_build_header_lines(files))
            .join(counts, "file_id", "left")
            .fillna(0)
        )
        self.tally.add(
            metrics.select("file_id", header_ok, "n_valid", n_invalid, "n_churners")
        )
