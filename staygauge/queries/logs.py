"""Queries over the scoring service's text logs."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.models import scoring
from staygauge.models.bundle import Bundle
from staygauge.operators import monitoring
from staygauge.plans import logs
from staygauge.sources.catalog import load
from staygauge.sources.prediction_log import read_predictions


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(load(spark, data_dir, "prediction_log"))


def load_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the prediction log into typed rows and write them partitioned by day."""
    lines = load(spark, data_dir, "prediction_log")
    return logs.load_predictions(
        lines, output_dir or new_temp_path(spark, "predictions")
    )


def load_feedback_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the feedback log into one row per message, reassembling multiline messages."""
    lines = load(spark, data_dir, "feedback_log")
    return logs.load_feedback(lines, output_dir or new_temp_path(spark, "feedback"))


def daily_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily volume, risk tiers and predictions inconsistent with the threshold."""
    return monitoring.daily_summary(_load_predictions(spark, data_dir))


def readable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged predictions with display labels and percentages for retention staff."""
    return monitoring.in_words(_load_predictions(spark, data_dir))


def replay_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the logged inputs with the current model and report which predictions change."""
    return scoring.replay_predictions(
        _load_predictions(spark, data_dir), Bundle.load(spark, data_dir).scorer()
    )
