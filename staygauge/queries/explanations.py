"""Queries that compute feature attributions for the saved models on the full test set."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.frames import ensure_min_partitions
from staygauge.core.storage import new_temp_path
from staygauge.models import attribution
from staygauge.models.bundle import Bundle
from staygauge.schema import TREE_FAMILIES
from staygauge.sources.catalog import load
from staygauge.sources.tables import write_table


def _load_test_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "test_customers"), "rownumber")


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logistic model's features by mean absolute contribution to the log odds."""
    bundle = Bundle.load(spark, data_dir)
    train, test = (
        bundle.preprocessor.encode(load(spark, data_dir, table))
        for table in ("train_customers", "test_customers")
    )
    return attribution.linear_importance(
        train, test, bundle.preprocessor, bundle.model("logistic")
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the served model's log odds for each customer."""
    bundle = Bundle.load(spark, data_dir)
    encoded = bundle.preprocessor.encode(_load_test_customers(spark, data_dir))
    return attribution.explain(encoded, bundle.preprocessor, bundle.model())


def attribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a waterfall from the served model's mean log odds to each customer's log odds.

    Contributions are ordered largest first.
    """
    bundle = Bundle.load(spark, data_dir)
    encoded = bundle.preprocessor.encode(_load_test_customers(spark, data_dir))
    return attribution.waterfall(encoded, bundle.preprocessor, bundle.model())


def tree_attribution_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each tree model's features by mean absolute contribution."""
    bundle = Bundle.load(spark, data_dir)
    encoded = bundle.preprocessor.encode(_load_test_customers(spark, data_dir))
    models = {family: bundle.model(family) for family in TREE_FAMILIES}
    ranking = attribution.tree_importance(encoded, bundle.preprocessor, models)
    table = write_table(
        ranking, output_dir or new_temp_path(spark, "importance"), ["model"]
    )
    return table.read().select(*ranking.columns)


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the contribution of the served model's top feature varies with its value."""
    bundle = Bundle.load(spark, data_dir)
    customers = _load_test_customers(spark, data_dir)
    return attribution.top_dependence(customers, bundle.preprocessor, bundle.model())
