"""Idempotent loading of the service's text logs into tables."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import materialize
from staygauge.session import run_concurrently
from staygauge.sources.csv_lines import LINE_KEY
from staygauge.sources.feedback_log import format_feedback_entry, read_messages
from staygauge.sources.prediction_log import (
    get_malformed_entries,
    parse_entries,
    get_complete_entries,
)
from staygauge.sources.tables import LayeredTable, LogTable


def load_predictions(lines: DataFrame, folder: str) -> DataFrame:
    """Append log entries to ``predictions``, partitioned by day, and quarantine malformed ones."""
    spark = lines.sparkSession
    entries = materialize(parse_entries(lines))
    predictions = get_complete_entries(entries)
    malformed = get_malformed_entries(entries)
    predictions_table = LogTable(
        spark, f"{folder}/predictions", LINE_KEY, "predicted_at", period="day"
    )
    quarantine_table = LogTable(spark, f"{folder}/quarantine", LINE_KEY, "logged_at")
    run_concurrently(
        spark,
        [
            lambda: predictions_table.append_new(predictions),
            lambda: quarantine_table.append_new(malformed),
        ],
    )
    return predictions


def feedback_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table with the latest revision of each message loaded into ``folder``."""
    return LayeredTable(spark, f"{folder}/messages", LINE_KEY)


def load_feedback(lines: DataFrame, folder: str) -> DataFrame:
    """Load log lines into the feedback table, and return all messages from their source files.

    Raw lines are retained, and a message changed by late-arriving lines is appended as a new
    revision. The resulting table is therefore the same regardless of how the lines are batched.
    """
    spark = lines.sparkSession
    lines = materialize(lines.select(*LINE_KEY, "line").distinct())
    raw_table = LayeredTable(spark, f"{folder}/lines", LINE_KEY)
    messages_table = feedback_table(spark, folder)
    file_ids = lines.select("file_id")

    def append_new_rows(df: DataFrame, target: LayeredTable) -> None:
        target.add(df.subtract(target.read(among=file_ids)) if target.exists() else df)

    append_new_rows(lines, raw_table)
    messages = materialize(read_messages(raw_table.read(among=file_ids)))
    append_new_rows(messages, messages_table)
    return messages


def append_feedback(messages: DataFrame, folder: str) -> None:
    """Append rows with ``written_at`` and ``message`` to the feedback text logs in ``folder``."""
    messages.select(format_feedback_entry()).write.mode("append").text(folder)
