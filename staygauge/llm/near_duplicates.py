"""Near-duplicate document clustering with bottom-k MinHash.

1. Identical texts are deduplicated into one node, sketched by its ``k`` smallest shingle hashes.
2. An inverted index on those hashes generates candidate pairs. Posting lists are never truncated:
   members of an oversized list are reindexed by their rarest shingles, which loses no matches.
3. Candidates are filtered by size bounds and by the Jaccard estimate from their union sketch.
4. Remaining pairs are verified by exact Jaccard similarity on the full shingle sets.

A posting list is never expanded into all its pairs. Its members are first compared with a pivot
(its head), which merges a cluster of near-duplicates in linear time. After that, only members of
different components are compared, so no edge that would change a component is skipped.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.storage import materialize_and_clean_shuffle
from staygauge.llm import inverted_lists
from staygauge.llm.batches import make_text_udf
from staygauge.llm.components import connected_components
from staygauge.llm.minhash import SimilarityConfig
from staygauge.llm.rows import (
    sortable_id,
    unique_column_name,
    text_digest,
    text_or_empty,
    with_struct_fields,
    with_keys,
)
from staygauge.llm.skew import salted_join

_PAIRS_PER_POSTING = 32


def _distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Create one node per distinct text. Checkpointing keeps the generated node ids stable."""
    sketch_udf = make_text_udf(
        similarity.sketch, "struct<n_shingles: bigint, sketch: array<bigint>>"
    )
    keyed = docs.select(
        F.col("doc_id").cast("bigint"), "text", text_digest().alias("digest")
    )
    sketched = with_struct_fields(keyed, sketch_udf(text_or_empty()))
    nodes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"),
    )
    return materialize_and_clean_shuffle(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the text of the given nodes, returning one row per node."""
    node_keys = nodes.select(
        sortable_id().alias("doc"), "digest", "node", "n_shingles", "crowded"
    )
    texts = docs.select(
        sortable_id().alias("doc"), text_digest().alias("digest"), "text"
    )
    joined = texts.join(node_keys.hint("shuffle_hash"), ["doc", "digest"])
    return materialize_and_clean_shuffle(
        joined.dropDuplicates(["doc", "digest"]).drop("doc", "digest")
    )


def _build_index(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the inverted index and return its postings with the indexed nodes' sketches and texts.

    ``listed_again`` flags the sketch postings of nodes that are also indexed by their shingles.
    """
    by_sketch = materialize_and_clean_shuffle(
        inverted_lists.sketch_postings(nodes, similarity)
    )
    reindex_flags = by_sketch.groupBy("node").agg(F.max("crowded").alias("crowded"))
    indexed_nodes = materialize_and_clean_shuffle(nodes.join(reindex_flags, "node"))
    texts = _get_node_texts(docs, indexed_nodes)
    short_list_postings = (
        by_sketch.filter("NOT crowded").drop("crowded").join(reindex_flags, "node")
    )
    by_shingle = inverted_lists.shingle_postings(texts.filter("crowded"), similarity)
    postings = short_list_postings.unionByName(
        by_shingle.withColumn("crowded", F.lit(False))
    )
    sketches = indexed_nodes.select("node", "n_shingles", "sketch")
    return (
        materialize_and_clean_shuffle(
            postings.withColumnRenamed("crowded", "listed_again")
        ),
        sketches,
        texts,
    )


def _filter_candidate_pairs(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct cross-component pairs that pass the overlap bound and the sketch estimate."""
    max_overlap = F.least("room", "other_room")
    can_match = similarity.reaches(
        max_overlap, F.expr("n_shingles + other_n_shingles") - max_overlap
    )
    needs_check = F.expr(
        "root != other_root AND NOT (listed_again AND other_listed_again)"
    )
    is_likely = similarity.is_likely(F.col("sketch"), F.col("other_sketch"))
    endpoints = (
        "least(node, other_node) AS node",
        "greatest(node, other_node) AS other_node",
    )
    return (
        pairs.filter(F.when(needs_check & can_match, is_likely))
        .selectExpr(*endpoints)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def join_text(
        df: DataFrame, node_texts: DataFrame, join_key: str, salt_col: str
    ) -> DataFrame:
        lookup = node_texts.join(pairs.groupBy(join_key).count(), join_key)
        return salted_join(df, lookup, join_key, "count", F.col(salt_col)).drop("count")

    texts = texts.select("node", "text")
    with_left_text = join_text(pairs, texts, "node", "other_node")
    with_both_texts = join_text(
        with_left_text, inverted_lists.with_other_prefix(texts), "other_node", "node"
    )
    overlap_udf = make_text_udf(
        similarity.overlap, "struct<shared: bigint, total: bigint>"
    )
    overlaps = with_struct_fields(with_both_texts, overlap_udf("text", "other_text"))
    edges = overlaps.filter(similarity.reaches(F.col("shared"), F.col("total")))
    return edges.select("node", "other_node")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component root of every node that is connected to a node with a smaller id."""
    index, sketches, texts = _build_index(docs, nodes, similarity)
    roots = sketches.select("node", F.col("node").alias("root")).limit(0)
    prev_n_pairs = math.inf
    for iteration in count():
        postings = index.join(_with_roots(sketches, roots), "node")
        unresolved_lists = inverted_lists.find_unresolved_lists(postings, iteration)
        pair_count = F.sum(F.col("n_outside").cast("double") * F.col("n_members"))
        n_pairs, n_postings = unresolved_lists.agg(
            pair_count, F.sum("n_members")
        ).first()
        if not n_pairs:
            return roots
        # Keep picking new heads while it is cost-effective; the order does not affect the result.
        use_heads = (
            iteration == 0
            or _PAIRS_PER_POSTING * n_postings < n_pairs < prev_n_pairs / 2
        )
        pairs = (
            inverted_lists.pairs_with_heads(postings, unresolved_lists)
            if use_heads
            else inverted_lists.pairs_across_components(postings, unresolved_lists)
        )
        edges = _verify_pairs(
            materialize_and_clean_shuffle(_filter_candidate_pairs(pairs, similarity)),
            texts,
            similarity,
        )
        roots = connected_components(edges.union(roots))
        if not use_heads:
            return roots
        prev_n_pairs = n_pairs if iteration else math.inf


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its smallest ``doc_id`` and its component ``root``."""
    nodes = _distinct_texts(docs, similarity)
    return materialize_and_clean_shuffle(
        _with_roots(
            nodes.drop("sketch"), _find_component_roots(docs, nodes, similarity)
        )
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than a
    shingle counts as one shingle. A null or blank text has no shingles and never matches. Rows are
    clustered by their own text, so duplicate rows get the same result. ``component_id`` is null
    only if the component has no non-null id.
    """
    texts = _cluster_texts(docs, similarity)
    min_id = F.min("doc_id").alias("component_id")
    groups = texts.groupBy("root").agg(min_id, F.count("*").alias("n"))
    labelled = salted_join(texts, groups, "root", "n", F.col("node"))
    digest_col = unique_column_name(docs, "_digest")
    count_col = unique_column_name(docs, "_copies")
    lookup = labelled.select(
        F.col("digest").alias(digest_col),
        F.col("copies").alias(count_col),
        "n_shingles",
        "component_id",
    )
    keyed = docs.drop("n_shingles", "component_id").withColumn(
        digest_col, text_digest()
    )
    joined = salted_join(
        keyed,
        materialize_and_clean_shuffle(lookup),
        digest_col,
        count_col,
        F.col("doc_id"),
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    is_canonical = F.col("doc_id").eqNullSafe(component)
    return joined.drop(digest_col, count_col).withColumns(
        {"component_id": component, "kept": is_canonical}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Rows with the same id and text are deduplicated. All other blank and null texts are kept.
    """
    texts = _cluster_texts(docs, similarity).filter("n_shingles > 0")
    min_key = F.min(F.struct(sortable_id().alias("doc"), "digest")).alias("first")
    flag_col = unique_column_name(docs, "_leads")
    canonical = (
        texts.groupBy("root")
        .agg(min_key)
        .select("first.*", F.lit(True).alias(flag_col))
    )
    keyed, key_names = with_keys(docs, {"doc": sortable_id(), "digest": text_digest()})
    join_keys = list(key_names.values())
    flagged = keyed.join(
        canonical.withColumnsRenamed(key_names).hint("shuffle_hash"), join_keys, "left"
    )
    filtered = flagged.filter(F.col(flag_col) | ~text_or_empty().rlike(r"\S"))
    return filtered.dropDuplicates(join_keys).drop(flag_col, *join_keys)
