"""Confusion matrices, ROC curves and summary metrics from a long-format table of scores.

A score table has grouping columns (``model`` by default), the label ``actual`` and the probability
``p``. All models in a table are evaluated together, and tied scores are aggregated before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.core.ordering import running_totals
from staygauge.functions.decisions import DEFAULT_CUT, SERVING_THRESHOLD
from staygauge.functions.metrics import churn_metrics, f1_score, ratio
from staygauge.functions.values import is_labelled
from staygauge.operators.deciles import lift_table

BY_MODEL = ("model",)


def is_probability() -> Column:
    """Return whether ``p`` is within [0, 1]; false for NaN."""
    return F.expr("p >= 0 and p <= 1")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a valid label and a valid probability."""
    return scores.filter(is_labelled("actual") & is_probability())


def rank_scores(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Aggregate to one row per group and score, with running totals in ascending score order.

    The count columns are ``n``, ``churners``, ``stayers`` and ``points`` (always 1).
    """
    counts = scores.groupBy(*keys, "p").agg(
        F.expr("count(*) as n"),
        F.expr("count_if(actual = 1) as churners"),
        F.expr("count_if(actual = 0) as stayers"),
        F.expr("1 as points"),
    )
    return running_totals(counts, keys, "p", ["n", "churners", "stayers", "points"])


def auc_from_totals() -> Column:
    """Return an aggregate for the exact ROC AUC of ranked scores; null if a class is missing."""
    concordant_pairs = "sum(churners * (stayers_upto - stayers / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, double(sum(churners)) * sum(stayers))"
    )


def metrics_at_threshold(
    ranked: DataFrame, keys: Sequence[str], is_flagged: Column
) -> DataFrame:
    """Compute counts, accuracy, churn metrics and ROC AUC for each group of ranked scores."""
    predictions = ranked.withColumn("flag", is_flagged.cast("int"))
    stats = predictions.groupBy(*keys).agg(
        F.expr("sum(n) as n_rows"),
        F.expr("sum(churners) as n_churners"),
        F.expr("sum(flag * n) as n_flagged"),
        F.expr("sum(flag * churners) as tp"),
        F.expr("sum(if(flag = 1, churners, stayers)) / sum(n) as accuracy"),
        auc_from_totals().alias("roc_auc"),
    )
    return stats.select(
        *keys,
        "n_rows",
        "n_churners",
        "n_flagged",
        "accuracy",
        *churn_metrics(F.col("tp"), F.col("n_flagged"), F.col("n_churners")),
        "roc_auc",
    )


def model_report(ranked: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Report per-model ROC AUC, top-decile lift, and accuracy and churn metrics at DEFAULT_CUT."""
    top_lift = F.max_by("lift", "decile").alias("lift_score")
    return (
        metrics_at_threshold(ranked, keys, F.col("p") > DEFAULT_CUT)
        .join(lift_table(ranked, keys).groupBy(*keys).agg(top_lift), list(keys))
        .drop("n_churners", "n_flagged")
    )


def roc_points(ranked: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return the origin and one ROC point per distinct score, for groups with both classes."""
    point = (
        "named_struct('point_no', points_all - points_upto + 1, 'threshold', p, "
        "'tp', churners_all - churners_upto + churners, 'fp', stayers_all - stayers_upto + stayers)"
    )
    origin = (
        "named_struct('point_no', 0L, 'threshold', double(null), 'tp', 0L, 'fp', 0L)"
    )
    points = ranked.filter("churners_all > 0 and stayers_all > 0").selectExpr(
        "*",
        f"inline(if(points_upto = points_all, array({origin}, {point}), array({point})))",
    )
    return points.selectExpr(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "tp / churners_all tpr",
        "fp / stayers_all fpr",
    )


def confusion_counts(
    scores: DataFrame,
    keys: Sequence[str] = BY_MODEL,
    threshold: float = SERVING_THRESHOLD,
) -> DataFrame:
    """Compute each group's confusion matrix at the default and serving thresholds."""
    decision_rules = {
        "default": F.col("p") > DEFAULT_CUT,
        "serving": F.col("p") >= threshold,
    }
    class_filters = {label: F.col("actual") == label for label in (0, 1)}
    matrix_rows = [
        F.struct(
            F.lit(rule),
            F.lit(label),
            F.count_if(in_class & ~flag),
            F.count_if(in_class & flag),
        )
        for rule, flag in decision_rules.items()
        for label, in_class in class_filters.items()
    ]
    return (
        scores.groupBy(*keys)
        .agg(F.array(*matrix_rows).alias("cells"))
        .select(*keys, F.inline("cells"))
        .toDF(*keys, "cut", "actual", "predicted_stay", "predicted_churn")
    )


def class_report(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus macro and weighted averages."""
    class_structs = ", ".join(
        f"named_struct('label', '{label}', 'hits', count_if(actual = {label} and guess = {label}), "
        f"'predicted', count_if(guess = {label}), 'support', count_if(actual = {label}))"
        for label in (0, 1)
    )
    true_positives = F.col("hits")
    predicted = F.col("predicted")
    support = F.col("support")
    # Every report row is a weighted mean: one class, equal weights (macro) or support weights.
    weights = F.create_map(
        "label", F.lit(1), F.lit("macro"), F.lit(1), F.lit("weighted"), support
    )

    def weighted_mean(metric: Column) -> Column:
        return F.sum(F.col("weight") * metric) / F.sum("weight")

    return (
        scores.withColumn("guess", (F.col("p") > DEFAULT_CUT).cast("int"))
        .groupBy(*keys)
        .agg(F.expr(f"array({class_structs}) as classes"))
        .select(*keys, F.inline("classes"))
        .select("*", F.explode(weights).alias("class_name", "weight"))
        .groupBy(*keys, "class_name")
        .agg(
            weighted_mean(ratio(true_positives, predicted)).alias("precision_score"),
            weighted_mean(ratio(true_positives, support)).alias("recall_score"),
            weighted_mean(f1_score(true_positives, predicted, support)).alias("f1"),
            F.sum(support).alias("support"),
        )
    )
