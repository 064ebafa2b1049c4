"""Queries over the training run history."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.operators import history
from staygauge.plans import tracking
from staygauge.sources.catalog import load


def compare_training_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report comparing each session's baseline and tuned runs, flagging the best ones."""
    runs = load(spark, data_dir, "tracked_runs")
    return tracking.record_comparisons(
        runs, output_dir or new_temp_path(spark, "comparisons")
    )


def log_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each finished run's metrics and hyperparameters to the tracking table."""
    runs = load(spark, data_dir, "tracked_runs")
    return tracking.track_runs(runs, output_dir or new_temp_path(spark, "tracking"))


def record_session_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each session's status, best tuned model and duration as a JSON record."""
    runs = load(spark, data_dir, "tracked_runs")
    return tracking.record_sessions(
        runs, output_dir or new_temp_path(spark, "sessions")
    )


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished run's overfit label, lift label and performance issues."""
    labelled = history.with_verdicts(load(spark, data_dir, "tracked_runs"))
    return labelled.select(
        "run_id", "gap", "overfit_label", "lift_label", "issues", "is_strong"
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished run's overfit warning, lift status and conclusion as readable text."""
    return history.in_words(load(spark, data_dir, "tracked_runs"))


def top_features_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of each finished run."""
    return history.top_features(load(spark, data_dir, "tracked_runs"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families across all sessions by mean metrics, run time and win count."""
    return history.leaderboard(load(spark, data_dir, "tracked_runs"))
