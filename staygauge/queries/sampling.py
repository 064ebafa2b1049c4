"""Queries for splitting, sampling and class-balancing the customer data."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import new_temp_path
from staygauge.functions.values import is_labelled
from staygauge.operators import balancing, splits
from staygauge.operators.preprocessing import Preprocessor
from staygauge.plans import resampling
from staygauge.queries.inputs import load_encoded_examples
from staygauge.schema import LABEL
from staygauge.sources.catalog import load
from staygauge.sources.tables import write_table

# Fraction of the true nearest neighbours that the approximate search may miss.
_MISS_RATE = 0.04


def stable_hash_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split customers roughly 80/20 by hash so assignments stay stable as the table grows."""
    split_df = splits.stable_split(
        load(spark, data_dir, "train_customers"), ["rownumber"]
    )
    table = write_table(
        split_df, output_dir or new_temp_path(spark, "split"), partition_by=["split"]
    )
    return table.read().select("rownumber", "bucket", "split")


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle customers deterministically and hold out exactly 20%, rounded up."""
    keys = load(spark, data_dir, "train_customers").select("rownumber")
    return splits.exact_split(keys, ["rownumber"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled train customer to a stratified cross-validation fold."""
    labelled = load(spark, data_dir, "train_customers").filter(is_labelled())
    return splits.stratified_folds(labelled.select("rownumber", LABEL))


def sample_for_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of at most 200 encoded test customers."""
    sample = splits.draw_sample(load(spark, data_dir, "test_customers"), ["rownumber"])
    encoded = Preprocessor.saved(spark, data_dir).encode(sample)
    return encoded.select("rownumber", "draw_no", "inputs")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's five exact nearest neighbours in that class."""
    examples, preprocessor = load_encoded_examples(spark, data_dir)
    return balancing.minority_neighbours(examples, preprocessor.width).drop("set_no")


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's five approximate nearest neighbours in that class."""
    examples, preprocessor = load_encoded_examples(spark, data_dir)
    neighbours = balancing.minority_neighbours(examples, preprocessor.width, _MISS_RATE)
    return neighbours.drop("set_no")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic minority-class rows needed to balance the classes."""
    examples, preprocessor = load_encoded_examples(spark, data_dir)
    return balancing.oversample(examples, preprocessor.width).drop("set_no")


def tomek_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove Tomek links from the training set and return the removed pairs.

    A Tomek link is a pair of mutual nearest neighbours with opposite labels.
    """
    examples, preprocessor = load_encoded_examples(spark, data_dir)
    base_dir = output_dir or new_temp_path(spark, "unlinked")
    return resampling.remove_tomek_links(examples, preprocessor.width, base_dir)


def balance_and_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a balanced training set and return all original and synthetic rows, even if removed."""
    examples, preprocessor = load_encoded_examples(spark, data_dir)
    base_dir = output_dir or new_temp_path(spark, "balanced")
    return resampling.write_balanced(examples, preprocessor.width, base_dir)
