"""Monitoring reports for the logged predictions read by ``sources.prediction_log``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.storage import materialize
from staygauge.functions import decisions
from staygauge.functions.times import utc_day, utc_month
from staygauge.functions.values import decoded
from staygauge.operators.drift import compare_samples
from staygauge.sources.csv_lines import LINE_KEY


def daily_summary(
    predictions: DataFrame, threshold: float = decisions.SERVING_THRESHOLD
) -> DataFrame:
    """Summarize daily volume, risk tiers and predictions that are inconsistent with ``threshold``."""
    p = F.col("churn_probability")
    is_high_risk = p >= decisions.HIGH_RISK_PERCENT / 100
    is_low_risk = p < decisions.MEDIUM_RISK_PERCENT / 100
    return predictions.groupBy(utc_day("predicted_at").alias("log_date")).agg(
        F.count("*").alias("n_predictions"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
        F.avg(p).alias("mean_probability"),
        F.count_if(is_high_risk).alias("n_high"),
        F.count_if(~is_high_risk & ~is_low_risk).alias("n_medium"),
        F.count_if(is_low_risk).alias("n_low"),
        F.count_if(
            F.col("prediction") != decisions.flag_at_threshold(p, threshold)
        ).alias("n_off_threshold"),
    )


def monthly_drift(predictions: DataFrame) -> DataFrame:
    """Test each month's logged probabilities for drift against the previous month."""
    monthly_scores = predictions.select(utc_month("predicted_at"), "churn_probability")
    current_month = materialize(monthly_scores.toDF("month_start", "value"))
    previous_month = current_month.withColumn(
        "month_start", F.add_months("month_start", 1)
    )
    return compare_samples(previous_month, current_month, ["month_start"]).filter(
        "n_cur > 0"
    )


def in_words(predictions: DataFrame) -> DataFrame:
    """Format predictions with human-readable labels and percentages for retention staff."""
    return predictions.select("*", "input.*").select(
        *LINE_KEY,
        F.initcap(decoded("geography")).alias("country"),
        F.initcap(decoded("gender")).alias("gender"),
        decisions.to_yes_no(F.col("hascrcard")).alias("has_card"),
        decisions.to_yes_no(F.col("isactivemember")).alias("is_active"),
        decisions.gauge_percent(F.col("churn_probability")).alias("gauge_percent"),
        decisions.outlook(F.col("prediction")).alias("outlook"),
    )
