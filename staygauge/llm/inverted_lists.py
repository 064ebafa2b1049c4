"""Inverted index and candidate pair generation for near-duplicate detection.

A posting adds a ``node`` to the posting list of a ``value``. Its ``room`` is an upper bound on the
shingle overlap with any node whose first shared value is this one. Nodes are indexed only by their
rarest values (prefix filtering), which keeps boilerplate out of the index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.core.storage import materialize_and_clean_shuffle
from staygauge.llm.batches import make_text_udf
from staygauge.llm.minhash import SimilarityConfig
from staygauge.llm.skew import salted_join

# Indexing a node by all its shingles costs about as much as comparing it with this many others.
_MAX_SKETCH_LIST_LENGTH = 12
_TILE_SIZE = 128


def _rank_by_frequency(nodes: DataFrame, values: Column) -> DataFrame:
    """Rank each node's values rarest first, returning one row per value shared with another node.

    ``n_left`` is how many of the node's ``n_values`` values rank at or after this one.
    ``least_size`` is the size of the smallest shingle set among the nodes with the value.
    """
    exploded = nodes.select("node", "n_shingles", values.alias("values")).selectExpr(
        "node",
        "n_shingles",
        "size(values) AS n_values",
        "explode_outer(values) AS value",
    )
    min_size = F.min("n_shingles").alias("least_size")
    counts = exploded.groupBy("value").agg(F.count("*").alias("n"), min_size)
    with_counts = salted_join(
        exploded,
        materialize_and_clean_shuffle(counts.filter("n > 1")),
        "value",
        "n",
        F.col("node"),
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "value", "least_size")))
    per_node = with_counts.groupBy("node", "n_shingles", "n_values").agg(
        rarest_first.alias("shared")
    )
    return per_node.selectExpr("*", "posexplode(shared)").selectExpr(
        "node", "n_shingles", "n_values", "size(shared) - pos AS n_left", "col.*"
    )


def sketch_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node by enough of its sketch values that any likely match shares one.

    ``crowded`` flags postings whose list is too long for pairwise comparison.
    """
    ranked = _rank_by_frequency(nodes, F.col("sketch"))
    in_prefix = F.col("n_left") >= F.col("n_values") * similarity.least_estimate - 1e-9
    postings = materialize_and_clean_shuffle(
        ranked.filter(in_prefix).selectExpr("value", "node", "n_shingles AS room")
    )
    list_sizes = postings.groupBy("value").count().filter("count > 1")
    with_counts = salted_join(postings, list_sizes, "value", "count", F.col("node"))
    return with_counts.withColumn(
        "crowded", F.col("count") > _MAX_SKETCH_LIST_LENGTH
    ).drop("count")


def shingle_postings(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node by its rarest shingles, as long as the overlap bound can meet the threshold.

    This is the exact fallback for oversized lists, where sketches cannot separate the many near
    misses from true matches. A near miss is pruned before its common shingles are indexed, because
    its unique shingles have already lowered the overlap bound.
    """
    ranked = _rank_by_frequency(
        texts, make_text_udf(similarity.hashes, "array<bigint>")("text")
    )
    max_overlap = F.col("n_left")
    min_union = (
        F.col("n_shingles") + F.greatest("least_size", max_overlap) - max_overlap
    )
    prefixes = ranked.filter(similarity.reaches(max_overlap, min_union))
    return prefixes.select(
        F.bitwise_not("value").alias("value"), "node", max_overlap.alias("room")
    )


def with_other_prefix(df: DataFrame, *keys: str) -> DataFrame:
    """Prefix all non-key columns with ``other_``, for the right side of a self-join."""
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def find_unresolved_lists(postings: DataFrame, iteration: int) -> DataFrame:
    """Return the posting lists that span multiple components, based on each posting's ``root``.

    Each row has the list's largest component (``main_root``), the number of members outside it,
    and a pivot node (``head``). The head is the member with the highest relative overlap bound on
    the first iteration, and a pseudorandom member after that.
    """
    priority = -F.col("room") / F.col("n_shingles") if iteration == 0 else F.lit(0)
    head = F.min(
        F.struct(priority, F.xxhash64("node", F.lit(iteration)), "node")
    ).alias("head")
    per_component = postings.groupBy("value", "root").agg(F.count("*").alias("n"), head)
    list_stats = per_component.groupBy("value").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max(F.struct("n", "root"))["root"].alias("main_root"),
        F.min("head")["node"].alias("head"),
    )
    return materialize_and_clean_shuffle(list_stats.filter("n_outside > 0"))


def pairs_with_heads(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Pair each member of a posting list with the list's head."""
    heads = list_stats.select("value", "n_members", F.col("head").alias("other_node"))
    heads = heads.join(with_other_prefix(postings, "value"), ["value", "other_node"])
    return salted_join(postings, heads, "value", "n_members", F.col("node"))


def pairs_across_components(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Pair each member outside a list's largest component with the members of other components.

    Long lists are split into square tiles to distribute their comparisons across tasks.
    """
    members = salted_join(postings, list_stats, "value", "n_members", F.col("node"))
    n_rows, n_cols = (
        F.ceil(F.col(name) / _TILE_SIZE) for name in ("n_outside", "n_members")
    )

    def assign_tiles(
        df: DataFrame, hashed: dict[str, Column], replicated: dict[str, Column]
    ) -> DataFrame:
        return df.select(
            *postings.columns,
            (F.col("root") == F.col("main_root")).alias("inside"),
            *(F.pmod(F.hash("node"), n).alias(name) for name, n in hashed.items()),
            *(
                F.explode(F.sequence(F.lit(0), n - 1)).alias(name)
                for name, n in replicated.items()
            ),
        )

    tile_keys = ["value", "row", "column"]
    left = assign_tiles(
        members.filter("root != main_root"), {"row": n_rows}, {"column": n_cols}
    )
    right = with_other_prefix(
        assign_tiles(members, {"column": n_cols}, {"row": n_rows}), *tile_keys
    )
    return left.join(right, tile_keys).filter("other_inside OR other_root < root")
