"""Tests for substring deduplication against a brute-force comparison of all sliding windows."""

import random

import pytest

from staygauge.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    generate_text,
    rows_of,
    words,
)


def brute_force_deduplicate(
    texts: list[str | None], window_size: int
) -> list[list[bytes]]:
    seen, deduplicated = set(), []
    for text in texts:
        tokens, removed_indices = (text or "").encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in removed_indices]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, window_size, anchor_words=8):
    result = remove_repeated_passages(
        create_documents_df(spark, texts), window_size, anchor_words
    )
    actual = collect_sorted(result, "kept_text", "n_words", "n_removed")
    assert [text.encode().split() for text, _, _ in actual] == brute_force_deduplicate(
        texts, window_size
    )
    assert all(
        len(text.encode().split()) == n_words - n_removed
        for text, n_words, n_removed in actual
    )


@pytest.mark.parametrize(("size", "anchor_words"), [(20, 8), (20, 1), (7, 3), (1, 8)])
def test_deduplicates_overlapping_edited_passages(spark, size, anchor_words):
    rng = random.Random(size)
    source = words(300, 0)
    texts = []
    for i in range(120):
        tokens = words(rng.randrange(30), i + 1)
        for _ in range(rng.randrange(4)):
            start = rng.randrange(300)
            tokens += source[start : start + rng.randrange(45)] + words(
                rng.randrange(2), start
            )
        texts.append(" ".join(tokens))
    assert_matches_brute_force(spark, texts, size, anchor_words)


def test_handles_small_vocabulary_and_self_overlap(spark):
    texts = [generate_text(400, seed, vocabulary=2) for seed in range(40)] + [
        "x " * 5_000,
        "a b c " * 50,
    ]
    assert_matches_brute_force(spark, texts, 14, 4)


def test_detects_duplicate_when_anchors_first_occur_in_separate_documents(spark):
    passage = words(25, 1)
    fragments = [
        " ".join(passage[start : start + 12] + words(30, start + 9))
        for start in range(14)
    ]
    assert_matches_brute_force(
        spark, [*fragments, " ".join(passage), " ".join(passage)], 20
    )


def test_deduplicates_frequent_passage_and_very_long_text(spark):
    shared_passage = generate_text(60, 0)
    long_text = generate_text(80_000, 1)
    texts = [
        f"{generate_text(n % 25, n + 2)} {shared_passage} {generate_text(9, n + 700)}"
        for n in range(600)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, long_text, f"new {long_text}", None, "", " \n", "a\xa0b \x1c"],
        20,
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d e", "x\n\ny  a b\tc d e z\n", None]
    result = remove_repeated_passages(create_documents_df(spark, texts), min_words=3)
    assert collect_sorted(result, "kept_text", "repeats") == [
        ("a b c d e", []),
        ("x\n\ny  z\n", [{"start": 2, "stop": 7}]),
        ("", []),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a b c"), *[(5, "a b c")] * 9, (-1, "d e f 1"), (-1, "d e f 2")]
    removed_counts = collect_sorted(
        remove_repeated_passages(rows_of(spark, rows), 3), "n_removed"
    )
    assert sorted(removed_counts[:2]) == [0, 3]
    assert removed_counts[2:] == [0] * 9 + [3]
