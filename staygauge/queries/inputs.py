"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from staygauge.models.training_sets import labelled_examples
from staygauge.operators.preprocessing import Preprocessor
from staygauge.sources.catalog import load


def load_encoded_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Preprocessor]:
    """Return the encoded, labelled train customers and the saved preprocessor that encoded them."""
    preprocessor = Preprocessor.saved(spark, data_dir)
    return (
        labelled_examples(load(spark, data_dir, "train_customers"), preprocessor),
        preprocessor,
    )
