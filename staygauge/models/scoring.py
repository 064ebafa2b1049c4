"""Customer scoring with a preprocessor and a model, and aggregations of the scores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.frames import add_optimization_barrier, create_local_df
from staygauge.core.joins import latest_per_key, top_k_per_group
from staygauge.functions import decisions
from staygauge.functions.times import utc_hour
from staygauge.functions.values import decoded, is_complete, is_labelled
from staygauge.models.columns import probability
from staygauge.models.stored_trees import AnyModel, StoredTrees
from staygauge.operators.preprocessing import Preprocessor
from staygauge.schema import FEATURES, LABEL, UPLOAD_TYPES
from staygauge.sources.csv_lines import (
    LINE_KEY,
    file_headers,
    missing_or_duplicate_columns,
    read_records,
)

OUTREACH_SIZE = 100
# Sort columns that determine a customer's latest request.
REQUEST_ORDER = ("sent_at", "request_id")


@dataclass(frozen=True)
class Scorer:
    """A preprocessor, a model and the decision threshold for flagging customers."""

    preprocessor: Preprocessor
    model: AnyModel
    threshold: float = decisions.SERVING_THRESHOLD

    def _with_p(self, encoded_df: DataFrame) -> DataFrame:
        if not isinstance(self.model, StoredTrees):
            return encoded_df.withColumn("p", probability(self.model))
        if encoded_df.isStreaming:
            return encoded_df.withColumn("p", probability(self.model.in_memory()))
        return self.model.score(encoded_df, "p")

    def score(self, df: DataFrame, text_codes: bool = False) -> DataFrame:
        """Add ``p``, ``churn_probability``, ``prediction``, ``churn_percent`` and ``risk_tier``.

        This is a projection, so it supports batch and streaming input without a shuffle. Stored
        trees are the exception: batch scoring uses a join, and streaming loads them into memory.
        """
        p = F.col("p")
        return (
            self._with_p(self.preprocessor.encode(df, text_codes))
            .drop("inputs")
            .withColumns(
                {
                    "churn_probability": decisions.churn_probability(p),
                    "prediction": decisions.flag_at_threshold(p, self.threshold),
                    "churn_percent": decisions.churn_percent(p),
                }
            )
            .withColumn("risk_tier", decisions.risk_tier(F.col("churn_percent")))
        )


def receipts(lines_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return each uploaded file's acceptance status and its scored and flagged record counts.

    ``outcomes_df`` has one row per record, with its ``file_id`` and, if scored, its ``prediction``.
    """
    counts_df = outcomes_df.groupBy("file_id").agg(
        F.expr("count(*) as n_records"),
        F.expr("count(prediction) as num_predictions"),
        F.expr("count_if(prediction = 1) as n_flagged"),
    )
    files_df = (
        file_headers(lines_df)
        .withColumn("bad_columns", missing_or_duplicate_columns(FEATURES))
        .selectExpr(
            "file_id",
            "if(size(bad_columns) = 0, 'accepted', 'rejected') as status",
            "bad_columns",
        )
    )
    return files_df.join(counts_df, "file_id", "left").fillna(0)


def score_upload_receipts(lines_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Parse and score uploaded files in one pass, returning only their ``receipts``."""
    scored_df = scorer.score(read_records(lines_df, UPLOAD_TYPES), text_codes=True)
    outcomes_df = scored_df.selectExpr(
        "file_id", "if(well_typed, prediction, null) as prediction"
    )
    return receipts(lines_df, outcomes_df)


def hourly_counts(scored_df: DataFrame) -> DataFrame:
    """Aggregate the request count, flagged count and mean ``p`` by UTC hour and risk tier."""
    return scored_df.groupBy(utc_hour("sent_at").alias("hour_start"), "risk_tier").agg(
        F.count("*").alias("n_requests"),
        F.sum("prediction").alias("n_flagged"),
        F.avg("p").alias("mean_probability"),
    )


def tier_outcomes(customers_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate predicted and actual churn of labelled customers by risk tier."""
    scored_df = scorer.score(customers_df.filter(is_labelled()))
    counts_df = scored_df.groupBy("risk_tier").agg(
        F.count("*").alias("n_customers"),
        F.sum(LABEL).alias("n_churners"),
        F.sum("prediction").alias("n_flagged"),
        F.avg("p").alias("mean_probability"),
        F.avg(LABEL).alias("churn_rate"),
    )
    tiers_df = create_local_df(
        customers_df.sparkSession, zip(decisions.RISK_TIERS), "risk_tier string"
    )
    return tiers_df.join(counts_df, "risk_tier", "left").fillna(
        0, ["n_customers", "n_churners", "n_flagged"]
    )


def known_customer_requests(requests_df: DataFrame) -> DataFrame:
    """Filter to complete requests with a non-null customer ID."""
    return requests_df.filter(F.isnotnull("customerid") & is_complete())


def outreach_list(
    requests_df: DataFrame, scorer: Scorer, top_k: int = OUTREACH_SIZE
) -> DataFrame:
    """Return the highest-risk flagged customers per country, scoring only their latest requests."""
    latest_df = latest_per_key(
        known_customer_requests(requests_df), ["customerid"], REQUEST_ORDER
    )
    with_country_df = latest_df.withColumn("country", decoded("geography")).filter(
        F.isnotnull("country")
    )
    output_cols = ["customerid", "request_id", "balance", "churn_probability"]
    scored_df = add_optimization_barrier(
        scorer.score(with_country_df).select("country", "prediction", *output_cols)
    )
    order_by = [F.desc("churn_probability"), F.desc("balance"), "customerid"]
    ranked_df = top_k_per_group(
        scored_df.filter("prediction = 1"), ["country"], order_by, top_k, "rank_no"
    )
    return ranked_df.select("country", "rank_no", *output_cols)


def replay_predictions(predictions_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Rescore the inputs of logged predictions and report which decisions would change."""
    logged_df = predictions_df.selectExpr(
        *LINE_KEY,
        "churn_probability logged_probability",
        "prediction logged_prediction",
        "input.*",
    )
    outcome = decisions.decision_change(F.col("logged_prediction"), F.col("prediction"))
    return scorer.score(logged_df).select(
        *LINE_KEY,
        "logged_probability",
        "logged_prediction",
        "churn_probability",
        "prediction",
        outcome.alias("outcome"),
    )
