"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.storage import scratch_folder, materialize_and_clean_shuffle
from staygauge.llm.skew import salted_join


def _neighbour_stats(edges: DataFrame) -> DataFrame:
    """Count each node's smaller and larger neighbours and find the minimum, including itself."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count_if(F.col("low") < F.col("node")).alias("n_smaller"),
        F.count_if(F.col("low") == F.col("node")).alias("n_larger"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    lookup = nodes.withColumnRenamed("node", "low")
    joined = salted_join(edges, lookup, "low", "n_larger", F.col("high"))
    return joined.select("high", F.col("least").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    lookup = nodes.withColumnRenamed("node", "high")
    joined = salted_join(edges, lookup, "high", "n_smaller", F.col("low"))
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` is a two-column edge list. The number of iterations is logarithmic in the size of the
    largest component, and the edge count never grows. Self-loops and null endpoints are ignored.

    Each iteration is written as Parquet to the shared folder. A checkpoint would retain the
    planner's size estimate, which every join squares, until planning took longer than execution.
    """
    spark = links.sparkSession
    pairs = links.toDF("a", "b").filter("a != b")
    edges = materialize_and_clean_shuffle(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    with scratch_folder(spark, "components") as folder:
        for iteration, star_step in enumerate(cycle([_large_star, _small_star])):
            nodes = _neighbour_stats(edges)
            if not nodes.filter("n_smaller > 0 AND n_smaller + n_larger > 1").count():
                return materialize_and_clean_shuffle(edges.toDF("node", "root"))
            star_step(edges, nodes).distinct().write.parquet(f"{folder}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(f"{folder}/{iteration}")
