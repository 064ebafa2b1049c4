"""Queries that evaluate and compare models using their holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.operators import comparison, deciles, evaluation, sketches, thresholds
from staygauge.operators.evaluation import BY_MODEL, rank_scores
from staygauge.operators.history import STAGE_SUFFIXES
from staygauge.schema import FAMILIES, FEATURES, LABEL
from staygauge.sources.catalog import load
from staygauge.sources.tables import write_table


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(load(spark, data_dir, "holdout_scores"))


def evaluate_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's accuracy, precision, recall, F1, ROC AUC and top-decile lift."""
    report = evaluation.model_report(rank_scores(_load_valid_scores(spark, data_dir)))
    return write_table(
        report, output_dir or new_temp_path(spark, "model-report")
    ).read()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at the default and serving thresholds."""
    return evaluation.confusion_counts(_load_valid_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with averages."""
    return evaluation.class_report(_load_valid_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return evaluation.roc_points(rank_scores(_load_valid_scores(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts and churn metrics at thresholds from 0.10 to 0.90."""
    return thresholds.sweep(_load_valid_scores(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each model."""
    return thresholds.best_by_f1(threshold_sweep(spark, data_dir))


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest-cost threshold when a false negative costs five false positives."""
    return thresholds.best_by_cost(threshold_sweep(spark, data_dir))


def lift_gain_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's lift and gain over ten equal-frequency score bins."""
    table = deciles.lift_table(
        rank_scores(_load_valid_scores(spark, data_dir)), BY_MODEL
    )
    return write_table(table, output_dir or new_temp_path(spark, "lift")).read()


def assign_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a score decile per model to every scored customer, including unlabelled ones."""
    scores = load(spark, data_dir, "holdout_scores").filter(evaluation.is_probability())
    binned = deciles.with_deciles(scores, rank_scores(scores), BY_MODEL)
    return binned.select("rownumber", "model", "decile", "is_top")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by geography and gender at the serving threshold."""
    customers = load(spark, data_dir, "test_customers")
    return comparison.segment_metrics(_load_valid_scores(spark, data_dir), customers)


def probability_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the baseline and tuned probabilities to one row per test customer.

    Feature columns are written to the table but dropped from the returned DataFrame.
    """
    models = [
        f"{family}_{suffix}"
        for suffix in STAGE_SUFFIXES.values()
        for family in FAMILIES
    ]
    customers = load(spark, data_dir, "test_customers").withColumnRenamed(
        LABEL, "actual"
    )
    pivoted = comparison.side_by_side(
        load(spark, data_dir, "holdout_scores"), customers, models
    )
    table = write_table(pivoted, output_dir or new_temp_path(spark, "probabilities"))
    return table.read().drop(*FEATURES)


def baseline_vs_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that tuning improved or worsened for each model family."""
    return comparison.tuning_effect(_load_valid_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC."""
    return sketches.roc_auc(_load_valid_scores(spark, data_dir))


def approx_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's gain and lift above approximate decile boundaries."""
    return sketches.lift_above_deciles(_load_valid_scores(spark, data_dir))
