"""Score uploaded files, API requests and form posts, and persist the results."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.joins import join_lookup
from staygauge.core.storage import materialize
from staygauge.functions.decisions import SERVING_THRESHOLD
from staygauge.functions.values import is_complete, is_labelled
from staygauge.models.scoring import Scorer, receipts
from staygauge.models.stored_trees import StoredTrees
from staygauge.operators import csv_quality, thresholds
from staygauge.schema import FEATURES, LABEL, UPLOAD_TYPES
from staygauge.session import run_concurrently
from staygauge.sources.catalog import deduplicate_requests
from staygauge.sources.csv_lines import LINE_KEY, read_records, stretch
from staygauge.sources.forms import parse_forms
from staygauge.sources.prediction_log import format_prediction_line
from staygauge.sources.tables import (
    LayeredTable,
    LogTable,
    Table,
    VersionedFolder,
    get_version_name,
    write_table,
)

_log = logging.getLogger(__name__)

_RESPONSE_COLUMNS = ("prediction", "churn_percent", "risk_tier", "p")


@dataclass(frozen=True)
class ScoredUploads:
    """The output tables of ``score_uploads``. Reads return the latest batch for each upload."""

    spark: SparkSession
    folder: str

    @property
    def _receipts(self) -> LayeredTable:
        return LayeredTable(self.spark, f"{self.folder}/receipts", ["file_id"])

    @property
    def _batches(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/batches")

    def receipts(self) -> DataFrame:
        """Return each upload's status, counts and, if accepted, its CSV's ``result_folder``."""
        folder = F.concat(
            F.lit(f"{self.folder}/"), "results", F.lit("/file_id="), "file_id"
        )
        result_folder = F.when(F.col("status") == "accepted", folder)
        return (
            self._receipts.read()
            .withColumn("result_folder", result_folder)
            .drop("batch", "results")
        )

    def _current(self, name: str) -> DataFrame:
        latest_table = Table(self.spark, f"{self._batches.current().path}/{name}")
        all_batches = latest_table.read_alike(
            f"{self._batches.path}/v*/{name}", partition_by=["file_id"]
        )
        path_pattern = rf"/(v[0-9]+)/{name}/v[0-9]+/(?:file_id=(-?[0-9]+)/)?[^/]+$"
        batch, file_id = (
            F.regexp_extract("file_path", path_pattern, group) for group in (1, 2)
        )
        join_keys = {
            "file_id": F.coalesce(file_id.try_cast("bigint"), "file_id"),
            "batch": batch,
        }
        df = all_batches.withColumns(join_keys)
        latest_batches = self._receipts.read().select(*join_keys)
        return join_lookup(df, latest_batches, list(join_keys), stretch(df)).drop(
            "batch", "file_path"
        )

    def results(self) -> DataFrame:
        """Return the scored records of all uploads."""
        return self._current("results")

    def quarantine(self) -> DataFrame:
        """Return the raw text of all uploaded records that could not be scored."""
        return self._current("quarantine")

    def _write_results(
        self, results: DataFrame, receipts_df: DataFrame, path: str
    ) -> str:
        """Write one CSV file per accepted upload, or several if it is too large for one task."""
        sorted_results = results.sortWithinPartitions(*LINE_KEY)
        location = write_table(
            sorted_results, path, ["file_id"], file_format="csv"
        ).location
        # Spark writes no file for an upload without rows, so write its header as the only row.
        header = [F.lit(name).alias(name) for name in results.drop("file_id").columns]
        empty_uploads = receipts_df.filter(
            "status = 'accepted' and num_predictions = 0"
        )
        empty_uploads.select("file_id", *header).write.partitionBy("file_id").csv(
            location, mode="append"
        )
        return location

    def add(
        self, results: DataFrame, quarantine: DataFrame, receipts_df: DataFrame
    ) -> None:
        """Write a batch. Receipts are committed last, so readers never see a partial batch.

        Each upload gets one CSV file per partition of ``results`` that contains its records.
        """
        with self._batches.publish() as path:
            writes = [
                lambda: self._write_results(results, receipts_df, f"{path}/results"),
                lambda: write_table(quarantine, f"{path}/quarantine"),
            ]
            location, _ = run_concurrently(self.spark, writes)
        metadata = {
            "batch": get_version_name(path),
            "results": location.removeprefix(f"{self.folder}/"),
        }
        self._receipts.add(
            receipts_df.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
        )


def _repartition_by_upload(df: DataFrame, n_lines: int) -> DataFrame:
    """Repartition by upload and line range (``stretch``).

    This co-locates duplicate lines as well as the records of each result file, so deduplication
    and the write share one shuffle. Partitions average half a line range, which leaves headroom
    for a full one.
    """
    spark = df.sparkSession
    n_partitions = max(
        settings.task_count(spark, n_lines), settings.group_count(spark, 2 * n_lines)
    )
    return df.withColumn("stretch", stretch(df)).repartition(
        n_partitions, "file_id", "stretch"
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines with a sort-based aggregation, using half the memory of ``distinct``."""
    hashed = lines.withColumn("line_hash", F.xxhash64("line"))
    return hashed.dropDuplicates([*LINE_KEY, "stretch", "line_hash"])


def score_uploads(lines: DataFrame, scorer: Scorer, folder: str) -> DataFrame:
    """Score the records of uploaded CSV files, add them to ``ScoredUploads`` and return them."""
    n_lines = lines.count()
    partitioned_lines = _repartition_by_upload(lines.select(*LINE_KEY, "line"), n_lines)
    records = read_records(_deduplicate_lines(partitioned_lines), UPLOAD_TYPES)
    # Retain the raw text and compute violations only for records that cannot be scored.
    error_details = F.when(
        ~F.col("well_typed"), F.struct("line", "text", "header_ok", "well_formed")
    )
    customers = records.select(*LINE_KEY, *FEATURES, error_details.alias("fault"))
    scored = scorer.score(customers, text_codes=True).withColumn(
        "prediction", F.when(F.isnull("fault"), F.col("prediction"))
    )
    if isinstance(scorer.model, StoredTrees):
        # Restore the partitioning lost in the join with the stored trees.
        scored = _repartition_by_upload(scored, n_lines)
    columns = [*LINE_KEY, *FEATURES, "churn_probability", "prediction"]
    materialized = materialize(scored.select(*columns, "fault"))
    results = materialized.filter(F.isnull("fault")).select(*columns)
    invalid = materialized.filter(F.isnotnull("fault")).select(
        *LINE_KEY, *FEATURES, "fault.*"
    )
    quarantine = csv_quality.get_quarantined_records(
        csv_quality.with_violations(invalid, strict=False)
    )
    uploads = ScoredUploads(lines.sparkSession, folder)
    uploads.add(results, quarantine, materialize(receipts(lines, materialized)))
    return results


def load_threshold(spark: SparkSession, folder: str) -> float:
    """Load the latest threshold saved to ``folder`` by ``tune_threshold``, or the default."""
    version = VersionedFolder(spark, f"{folder}/threshold").current()
    return version.notes["threshold"] if version else SERVING_THRESHOLD


def tune_threshold(customers: DataFrame, scorer: Scorer, folder: str) -> None:
    """Save the threshold that maximizes F1 on labelled customers, falling back to the default."""
    scores = scorer.score(customers.filter(is_labelled())).withColumnRenamed(
        LABEL, "actual"
    )
    sweep_metrics = thresholds.sweep(
        scores.withColumn("model", F.lit(scorer.model.family))
    )
    best = thresholds.best_by_f1(sweep_metrics).first()
    threshold, f1 = (
        (best.threshold_pct / 100, best.f1) if best else (SERVING_THRESHOLD, None)
    )
    versions = VersionedFolder(customers.sparkSession, f"{folder}/threshold")
    with versions.publish(threshold=threshold, f1=f1):
        _log.info("The serving threshold is now %s, with F1 %s", threshold, f1)


def prediction_log(spark: SparkSession, folder: str) -> LogTable:
    """Return the log table for single-request predictions in a serving folder."""
    return LogTable(
        spark, f"{folder}/prediction_log", ("request_id", "channel"), "sent_at"
    )


def log_predictions(scored: DataFrame, channel: str, folder: str) -> None:
    """Log scored requests as typed columns and a formatted line, skipping any already logged."""
    entries = scored.withColumn("input", F.struct(*FEATURES)).select(
        F.lit(channel).alias("channel"),
        "request_id",
        "sent_at",
        "input",
        "p",
        "churn_probability",
        "prediction",
        "risk_tier",
    )
    log = prediction_log(scored.sparkSession, folder)
    log.append_new(
        entries,
        lambda new_rows: new_rows.withColumn("line", format_prediction_line("sent_at")),
    )


def _response_columns_if(condition: str) -> list[str]:
    return [f"if({condition}, {name}, null) as {name}" for name in _RESPONSE_COLUMNS]


def serve_requests(requests: DataFrame, scorer: Scorer, folder: str) -> DataFrame:
    """Score deduplicated API requests and log the predictions. Reject incomplete requests."""
    deduplicated = deduplicate_requests(requests).withColumn("complete", is_complete())
    scored = materialize(scorer.score(deduplicated))
    log_predictions(scored.filter("complete"), "api", folder)
    status = "if(complete, 'ok', 'rejected') as status"
    return scored.selectExpr("request_id", status, *_response_columns_if("complete"))


def serve_forms(posts: DataFrame, scorer: Scorer, folder: str) -> DataFrame:
    """Score deduplicated form posts. Log valid ones and write the rest to ``refused_posts``."""
    spark = posts.sparkSession
    parsed = parse_forms(posts.distinct()).withColumn(
        "good", F.array_size("bad_fields") == 0
    )
    scored = materialize(scorer.score(parsed))
    requests = scored.withColumnsRenamed(
        {"post_id": "request_id", "posted_at": "sent_at"}
    )
    rejected = scored.filter("not good").select(*posts.columns, "bad_fields")
    rejected_log = LogTable(spark, f"{folder}/refused_posts", ("post_id",), "posted_at")
    run_concurrently(
        spark,
        [
            lambda: log_predictions(requests.filter("good"), "form", folder),
            lambda: rejected_log.append_new(rejected),
        ],
    )
    return scored.selectExpr("post_id", "bad_fields", *_response_columns_if("good"))
