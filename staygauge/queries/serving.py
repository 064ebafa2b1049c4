"""Queries that score customers with the saved preprocessor and models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.storage import new_temp_path
from staygauge.functions.decisions import (
    SERVING_THRESHOLD,
    decision_change,
    flag_at_threshold,
)
from staygauge.functions.values import is_complete, is_labelled
from staygauge.models import scoring
from staygauge.models.bundle import Bundle
from staygauge.models.columns import probability
from staygauge.models.scoring import Scorer
from staygauge.operators import outcomes
from staygauge.plans import masters, serving
from staygauge.schema import FAMILIES, LABEL
from staygauge.sources.catalog import load, load_requests


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = SERVING_THRESHOLD,
) -> DataFrame:
    """Score the uploaded CSV files and write a result file for each."""
    scorer = Bundle.load(spark, data_dir).scorer(threshold)
    lines = load(spark, data_dir, "upload_lines")
    return serving.score_uploads(
        lines, scorer, output_dir or new_temp_path(spark, "uploads")
    )


def upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's acceptance status and counts of scored and flagged customers."""
    lines = load(spark, data_dir, "upload_lines").drop("received_at")
    return scoring.score_upload_receipts(lines, Bundle.load(spark, data_dir).scorer())


def _load_scorer(
    spark: SparkSession, data_dir: str, base_dir: str, threshold: float | None
) -> Scorer:
    threshold = (
        serving.load_threshold(spark, base_dir) if threshold is None else threshold
    )
    return Bundle.load(spark, data_dir).scorer(threshold)


def score_api_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return each request's prediction, churn percentage and risk tier, and log the prediction.

    If ``threshold`` is None, use the one saved in ``output_dir``, falling back to the default.
    """
    base_dir = output_dir or new_temp_path(spark, "requests")
    scorer = _load_scorer(spark, data_dir, base_dir, threshold)
    requests = load(spark, data_dir, "score_requests")
    return serving.serve_requests(requests, scorer, base_dir).drop("p")


def score_form_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Report each form post's invalid fields, and score and log the valid posts.

    If ``threshold`` is None, use the one saved in ``output_dir``, falling back to the default.
    """
    base_dir = output_dir or new_temp_path(spark, "forms")
    scorer = _load_scorer(spark, data_dir, base_dir, threshold)
    return serving.serve_forms(
        load(spark, data_dir, "form_posts"), scorer, base_dir
    ).drop("p")


def retune_serving_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and save the threshold, then use it to score API requests and form posts.

    ``outcome`` compares each prediction with the one made at the default threshold.
    """
    base_dir = output_dir or new_temp_path(spark, "retuned")
    default_scorer = Bundle.load(spark, data_dir).scorer()
    serving.tune_threshold(
        load(spark, data_dir, "test_customers"), default_scorer, base_dir
    )
    scorer = replace(default_scorer, threshold=serving.load_threshold(spark, base_dir))

    api_scores = serving.serve_requests(
        load(spark, data_dir, "score_requests"), scorer, base_dir
    )
    form_scores = serving.serve_forms(
        load(spark, data_dir, "form_posts"), scorer, base_dir
    )
    scores = api_scores.selectExpr(
        "'api' as channel", "request_id as item_id", "*"
    ).unionByName(
        form_scores.selectExpr("'form' as channel", "post_id as item_id", "*"),
        allowMissingColumns=True,
    )
    return scores.filter(F.isnotnull("p")).select(
        "channel",
        "item_id",
        F.lit(round(scorer.threshold * 100)).alias("threshold_pct"),
        "prediction",
        decision_change(flag_at_threshold(F.col("p")), F.col("prediction")).alias(
            "outcome"
        ),
        "churn_percent",
        "risk_tier",
    )


def prediction_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month's served predictions against the labels that arrived later."""
    requests = load_requests(spark, data_dir).filter(is_complete())
    labels = masters.customer_records(load(spark, data_dir, "export_lines")).filter(
        is_labelled()
    )
    return outcomes.summarize_by_month(
        Bundle.load(spark, data_dir).scorer().score(requests), labels
    )


def upsert_latest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert scored requests in batches into a table of each customer's latest score."""
    scorer = Bundle.load(spark, data_dir).scorer()
    scores = masters.customer_scores(load(spark, data_dir, "score_requests"), scorer)
    table = masters.latest_scores(
        spark, output_dir or new_temp_path(spark, "latest-scores")
    )
    return masters.backfill(table, scores)


def score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test customer's churn probability from each of the four saved models."""
    bundle = Bundle.load(spark, data_dir)
    encoded = bundle.preprocessor.encode(load(spark, data_dir, "test_customers"))
    score_cols = [
        probability(bundle.model(family)).alias(f"p_{family}") for family in FAMILIES
    ]
    return encoded.withColumnRenamed(LABEL, "actual").select(
        "rownumber", "actual", *score_cols
    )


def risk_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual churn by risk tier for the labelled test customers."""
    customers = load(spark, data_dir, "test_customers")
    return scoring.tier_outcomes(customers, Bundle.load(spark, data_dir).scorer())


def retention_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 at-risk customers per country, based on each one's latest request."""
    requests = load(spark, data_dir, "score_requests")
    return scoring.outreach_list(requests, Bundle.load(spark, data_dir).scorer())
