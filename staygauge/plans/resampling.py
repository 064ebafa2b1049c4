"""Training set resampling: Tomek link removal, optionally combined with oversampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.storage import materialize
from staygauge.operators import balancing
from staygauge.schema import LABEL
from staygauge.sources.tables import write_table, write_tables


def remove_tomek_links(examples: DataFrame, n_features: int, folder: str) -> DataFrame:
    """Write ``training_set`` with both endpoints of each Tomek link removed; return the links."""
    links = materialize(balancing.tomek_links(examples, n_features))
    training_set = examples.join(
        balancing.explode_link_endpoints(links, "rownumber"), "rownumber", "left_anti"
    )
    write_table(training_set, f"{folder}/training_set")
    return links.drop("set_no")


def write_balanced(examples: DataFrame, n_features: int, folder: str) -> DataFrame:
    """Write the balanced ``training_set`` and ``class_counts``.

    Return all rows, including those flagged as ``removed``.
    """
    resampled = materialize(balancing.balance(examples, n_features).drop("set_no"))
    class_counts = resampled.groupBy(LABEL).agg(
        F.expr("count_if(origin = 'real') as n_before"),
        F.expr("count(*) as n_oversampled"),
        F.expr("count_if(not removed) as n_after"),
    )
    training_set = resampled.filter("not removed").drop("removed")
    write_tables(folder, {"training_set": training_set, "class_counts": class_counts})
    return resampled
