"""Evaluation of predictions against delayed ground-truth labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staygauge.core.storage import materialize
from staygauge.functions.metrics import churn_metrics
from staygauge.functions.times import utc_hour, utc_month
from staygauge.schema import LABEL
from staygauge.sources.csv_lines import LINE_KEY


def _build_timeline(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Union prediction counts and deduplicated labels, each keyed by customer and timestamp."""
    prediction_events = scored.groupBy("customerid", F.col("sent_at").alias("at")).agg(
        F.count("*").alias("n_requests"), F.sum("prediction").alias("n_flagged")
    )
    label_events = labels.groupBy("customerid", F.col("delivered_at").alias("at")).agg(
        F.max_by(LABEL, F.struct(*LINE_KEY)).alias("label")
    )
    events = prediction_events.unionByName(label_events, allowMissingColumns=True)
    return materialize(events.withColumn("hour", utc_hour("at")))


def _with_next_label(timeline: DataFrame) -> DataFrame:
    """Add ``outcome``, the customer's first label strictly after each row.

    The label comes from the same hour or is backfilled from later hours. This limits skew from
    high-volume customers: a window partition holds either one customer-hour or one row per hour.
    """
    hour_keys = ["customerid", "hour"]
    first_label = F.min_by("label", F.when(F.isnotnull("label"), F.col("at"))).alias(
        "label"
    )
    customer_window = Window.partitionBy("customerid").orderBy(F.desc("hour"))
    hour_window = Window.partitionBy(*hour_keys).orderBy(
        F.desc("at"), F.asc_nulls_first("label")
    )
    later_hour_label, same_hour_label = (
        F.last("label", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        for window in (customer_window, hour_window)
    )
    hourly = timeline.groupBy(*hour_keys).agg(first_label)
    joined = timeline.join(
        hourly.select(*hour_keys, later_hour_label.alias("carried")), hour_keys
    )
    return joined.withColumn("outcome", F.coalesce(same_hour_label, "carried"))


def summarize_by_month(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Report request volume, and confusion counts for known outcomes, by month of ``sent_at``.

    A request's outcome is the customer's first label delivered after it. Ties on delivery time go
    to the last file and line. Metrics are null for months without outcomes.
    """
    timeline = _build_timeline(scored, labels)
    identified = _with_next_label(timeline.filter(F.isnotnull("customerid")))
    anonymous = timeline.filter(F.isnull("customerid"))
    requests = identified.unionByName(anonymous, allowMissingColumns=True).filter(
        "n_requests > 0"
    )
    counts = requests.groupBy(utc_month("at").alias("month_start")).agg(
        F.expr("sum(n_requests) as n_requests"),
        F.expr("sum(if(outcome is null, 0, n_requests)) as n_known"),
        F.expr("sum(if(outcome = 1, n_flagged, 0)) as tp"),
        F.expr("sum(if(outcome = 0, n_flagged, 0)) as fp"),
        F.expr("sum(if(outcome = 1, n_requests - n_flagged, 0)) as fn"),
        F.expr("sum(if(outcome = 0, n_requests - n_flagged, 0)) as tn"),
    )
    metrics = F.struct(
        *churn_metrics(F.col("tp"), F.expr("tp + fp"), F.expr("tp + fn"))
    )
    summary = counts.withColumn("metrics", F.when(F.col("n_known") > 0, metrics))
    return summary.select(*counts.columns, "metrics.*")
