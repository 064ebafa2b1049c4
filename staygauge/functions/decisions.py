"""Column expressions that convert churn probabilities to predictions, percentages and tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customers are flagged at or above this probability.
SERVING_THRESHOLD = 0.3
# Model reports predict churn above this probability.
DEFAULT_CUT = 0.5
# Risk tiers and the minimum percentages for High and Medium.
RISK_TIERS = ("High", "Medium", "Low")
HIGH_RISK_PERCENT = 70
MEDIUM_RISK_PERCENT = 40


def flag_at_threshold(
    probability: Column, threshold: float = SERVING_THRESHOLD
) -> Column:
    """Return 1 if the unrounded probability is at or above the threshold, else 0."""
    return (probability >= threshold).cast("int")


def decision_change(before: Column, after: Column) -> Column:
    """Classify the change between two predictions as 'same', 'newly_flagged' or 'cleared'."""
    return (
        F.when(after == before, "same")
        .when(after == 1, "newly_flagged")
        .otherwise("cleared")
    )


def churn_probability(probability: Column) -> Column:
    """Round the probability to four decimal places for logging and export."""
    return F.round(probability, 4)


def churn_percent(probability: Column) -> Column:
    """Convert the probability to a percentage with two decimal places for display."""
    return F.round(probability * 100, 2)


def risk_tier(percent: Column) -> Column:
    """Derive the risk tier from the displayed percentage so the two are always consistent."""
    return (
        F.when(percent >= HIGH_RISK_PERCENT, "High")
        .when(percent >= MEDIUM_RISK_PERCENT, "Medium")
        .when(percent.isNotNull(), "Low")
    )


def gauge_percent(value: Column) -> Column:
    """Normalize a probability or percentage to a percentage clamped to [0, 100]."""
    percent = F.when(value <= 1, value * 100).otherwise(value)
    return F.least(F.greatest(percent, F.lit(0.0)), F.lit(100.0))


def to_yes_no(flag: Column) -> Column:
    """Map 0 to 'No' and anything else to 'Yes'."""
    return F.when(flag == 0, "No").otherwise("Yes")


def outlook(prediction: Column) -> Column:
    """Return a human-readable label for the prediction."""
    return F.when(prediction == 1, "likely to churn").otherwise("likely to stay")
