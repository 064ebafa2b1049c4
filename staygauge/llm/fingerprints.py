"""Bottom-k sketches of word shingles, in pure Spark SQL.

A sketch is the ascending array of the ``k`` smallest distinct 64-bit shingle hashes. This uniform
sample of the shingles is consistent across texts, so sketches can be merged and compared as long
as they use the same ``k``. A sketch with fewer than ``k`` values holds its entire set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.core.joins import top_k_per_group
from staygauge.llm.rows import (
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

SKETCH_SIZE = 64
_SHINGLES_PER_PART = 4096
_HASH_RANGE = 2.0**64


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the sketch of a text, ignoring case and spacing.

    A text shorter than a shingle is a single shingle. Long texts are processed in chunks, so only
    one chunk's hashes are sorted at a time.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(*(F.get(words, start + i) for i in range(shingle_words)))

        def merge_chunk(acc: Column, offset: Column) -> Column:
            starts = F.sequence(
                offset, F.least(offset + _SHINGLES_PER_PART - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        empty = F.array().cast("array<bigint>")
        offsets = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_PART))
        return F.when(
            F.size(words) > 0, F.aggregate(offsets, empty, merge_chunk)
        ).otherwise(empty)

    return let(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), sketch_words)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the k-th smallest hash. Exact below ``k``."""
    fraction = (F.get(hashes, k - 1).cast("double") + _HASH_RANGE / 2 + 1) / _HASH_RANGE
    estimate = F.greatest((k - 1) / fraction, F.lit(float(k)))
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(estimate)


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the ``hashes`` that fall within the hash range covered by the ``other`` sketch."""
    n_in_range = F.size(F.filter(hashes, lambda value: value <= F.get(other, k - 1)))
    return F.when(F.size(other) < k, F.size(hashes)).otherwise(n_in_range)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity over the range both sketches cover. Two empty sets score 1."""
    n_hashes = _count_comparable_hashes(left, right, k) + _count_comparable_hashes(
        right, left, k
    )
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        let(n_shared, lambda n: F.try_divide(n, n_hashes - n)), F.lit(1.0)
    )


def containment(query: Column, target: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``target``.

    Returns 1 for an empty query, and null if ``target`` is so much larger that its sketch covers
    none of the query's hashes.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(query, target)),
        _count_comparable_hashes(query, target, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    hex_hashes = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def add_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add the ``sketch`` of each full text, its string form ``fingerprint``, and ``n_shingles``.

    Identical texts, including duplicate rows, get the same fingerprint. A null or blank text has an
    empty sketch, an empty fingerprint and no shingles.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")

    def build_struct(hashes: Column) -> Column:
        return F.struct(
            hashes.alias("sketch"),
            to_hex(hashes).alias("fingerprint"),
            estimate_distinct_count(hashes, k).alias("n_shingles"),
        )

    return with_struct_fields(
        docs, let(sketch(text_or_empty(), k, shingle_words), build_struct)
    )


def merge_sketches(
    sketches: DataFrame, by: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate rows into one ``sketch`` per group, such as a book's pages or a whole source.

    Each task emits only its ``k`` smallest hashes per group, regardless of group size.
    Null sketches are treated as empty, and a null key forms its own group.
    """
    hash_col = unique_column_name(sketches, "_value")
    rank_col = unique_column_name(sketches, "_rank")
    hashes = sketches.select(*by, F.explode_outer("sketch").alias(hash_col)).distinct()
    bottom_k = top_k_per_group(hashes, by, [F.asc_nulls_last(hash_col)], k, rank_col)
    return bottom_k.groupBy(*by).agg(
        F.sort_array(F.collect_list(hash_col)).alias("sketch")
    )
