"""Tests that sketches merge exactly and approximate the metrics of the full shingle sets."""

import pytest
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.llm import fingerprints
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_no_shuffle,
    collect_sorted,
    create_documents_df,
    generate_text,
    words,
)


def shingles(text: str) -> set:
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def estimate_similarities(spark, pairs, k):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = create_local_df(spark, rows, "doc_id bigint, a string, b string")
    sketches = pairs_df.withColumns(
        {name: fingerprints.sketch(F.col(name), k) for name in "ab"}
    )
    a, b = F.col("a"), F.col("b")
    metrics = {
        "resemblance": fingerprints.resemblance(a, b, k),
        "containment": fingerprints.containment(a, b, k),
        "count": fingerprints.estimate_distinct_count(fingerprints.merge(a, b, k), k),
    }
    return collect_sorted(sketches.withColumns(metrics), *metrics)


def truth(pair):
    a, b = map(shingles, pair)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a | b)


def make_overlapping_pairs(length: int) -> list[tuple[str, str]]:
    tokens = words(3 * length, length)
    offsets = range(0, length + 1, length // 5)
    return [
        (" ".join(tokens[:length]), " ".join(tokens[i : i + 2 * length]))
        for i in offsets
    ]


def test_estimates_are_exact_for_sets_smaller_than_sketch_size(spark):
    pairs = [
        *make_overlapping_pairs(20),
        ("a b", "a b"),
        ("a b", "b a"),
        ("x " * 500, "x " * 9),
    ]
    assert estimate_similarities(spark, pairs, 64) == list(map(truth, pairs))


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = make_overlapping_pairs(10_000)
    for estimate, exact in zip(
        estimate_similarities(spark, pairs, 1024), map(truth, pairs), strict=True
    ):
        assert estimate[:2] == pytest.approx(exact[:2], abs=0.07)
        assert estimate[2] == pytest.approx(exact[2], rel=0.1)


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, " \n"), ("", "a"), ("a", None)]
    assert estimate_similarities(spark, pairs, 64) == [(1, 1, 0), (0, 1, 1), (0, 0, 1)]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    tokens = words(20_000, 1)
    chunks = [" ".join(tokens[i : i + 1004]) for i in range(0, 20_000, 1000)]
    sketches = fingerprints.add_fingerprints(
        create_documents_df(spark, [*chunks, *chunks, None])
    )
    merged = fingerprints.merge_sketches(
        sketches.withColumn("doc_id", F.isnull("text")), ["doc_id"]
    )
    expected = fingerprints.add_fingerprints(
        create_documents_df(spark, [" ".join(tokens), None])
    )
    assert collect_sorted(merged, "sketch") == collect_sorted(expected, "sketch")


def test_fingerprints_ignore_case_and_whitespace_without_udfs_or_shuffle(spark):
    text = generate_text(500, 1)
    texts = [
        text,
        text.upper().replace(" ", "\n "),
        f"{text} {generate_text(500, 2)}",
        None,
    ]
    docs = create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
    result = fingerprints.add_fingerprints(docs)
    original, reformatted, extended, empty = collect_sorted(result, "fingerprint")
    assert (
        original == reformatted != extended and len(original) == 16 * 64 and empty == ""
    )
    assert_no_python_udfs(result)
    assert_no_shuffle(result)
