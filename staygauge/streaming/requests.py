"""Streaming jobs that score requests and maintain hourly counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staygauge.core.storage import materialize
from staygauge.functions.times import utc_day, utc_hour
from staygauge.functions.values import constant_array, is_complete
from staygauge.models.scoring import Scorer, hourly_counts
from staygauge.plans.serving import log_predictions, prediction_log
from staygauge.session import run_concurrently
from staygauge.sources.catalog import deduplicate_requests
from staygauge.sources.tables import LayeredTable, LogTable
from staygauge.streaming import micro_batches

_SECONDS_PER_HOUR = 3_600


@dataclass(frozen=True)
class RequestStream:
    """Logs a prediction exactly once per complete request and quarantines incomplete requests."""

    spark: SparkSession
    folder: str
    scorer: Scorer

    @property
    def log(self) -> LogTable:
        """The log of predictions and their input features."""
        return prediction_log(self.spark, self.folder)

    @property
    def incomplete(self) -> LogTable:
        """Requests with at least one missing feature."""
        return LogTable(
            self.spark, f"{self.folder}/incomplete", ("request_id",), "sent_at"
        )

    def start(self, requests: DataFrame, drain: bool = False) -> StreamingQuery:
        """Start the query on a stream of requests, resuming from its checkpoint if one exists."""
        return micro_batches.start(requests, self.folder, self.process, drain)

    def process(self, batch: DataFrame) -> None:
        """Process one micro-batch idempotently."""
        self._record(batch)

    def _record(self, batch: DataFrame) -> DataFrame:
        scored_df = materialize(self.scorer.score(deduplicate_requests(batch)))
        complete_df = scored_df.filter(is_complete())
        incomplete_df = scored_df.filter(~is_complete())
        run_concurrently(
            self.spark,
            [
                lambda: log_predictions(complete_df, "api", self.folder),
                lambda: self.incomplete.append_new(
                    incomplete_df.select(*batch.columns)
                ),
            ],
        )
        return complete_df


class HourlyRiskStream(RequestStream):
    """A ``RequestStream`` that also maintains request counts by UTC hour and risk tier."""

    @property
    def counts(self) -> LayeredTable:
        """The hourly request counts per risk tier."""
        return LayeredTable(
            self.spark, f"{self.folder}/hourly_counts", ["hour_start", "risk_tier"]
        )

    def process(self, batch: DataFrame) -> None:
        """Process one micro-batch and recompute its hourly counts from the prediction log.

        Recomputing rather than incrementing keeps replays idempotent. Only the hours in the
        batch are read from the log, and only their counts are written.
        """
        complete_df = self._record(batch)
        hour = utc_hour("sent_at")
        days, hours = complete_df.agg(
            F.collect_set(utc_day("sent_at")), F.collect_set(F.unix_seconds(hour))
        ).first()
        start = min(hours, default=0)
        end = max(hours, default=0) + _SECONDS_PER_HOUR
        in_time_range = F.col("sent_at").between(
            *(F.timestamp_seconds(F.lit(ts)) for ts in (start, end))
        )
        predictions = self.log.read(days).filter(in_time_range)
        in_batch_hours = F.array_contains(
            constant_array(hours, "bigint"), F.unix_seconds(hour)
        )
        self.counts.add(hourly_counts(predictions.filter(in_batch_hours)))
