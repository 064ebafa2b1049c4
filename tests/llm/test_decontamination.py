"""Tests that benchmark contamination detection matches a brute-force n-gram scan."""

import random
import re

import pytest

from staygauge.core.frames import create_local_df
from staygauge.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_sorted,
    create_documents_df,
    generate_text,
    rows_of,
    words,
)


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window_size):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        length = min(window_size, len(item_words))
        windows = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        }
        for start in range(len(doc_words) - length + 1):
            if length and tuple(doc_words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def test_matches_brute_force_on_random_small_vocabulary_texts(spark, any_limits):
    rng = random.Random(1)
    items = [(i, generate_text(rng.randint(2, 14), i, vocabulary=4)) for i in range(15)]
    texts = [
        generate_text(rng.randrange(60), 100 + i, vocabulary=4) for i in range(150)
    ]
    result = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        window_words=5,
    )
    expected = [brute_force_contamination(text, items, 5) for text in texts]
    assert (
        collect_sorted(result, "n_words", "n_hit", "items", "contaminated") == expected
    )
    assert_no_python_udfs(result)


def test_matches_brute_force_on_edge_cases(spark, any_limits):
    leaked_text = generate_text(30, 1)
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (10, leaked_text),
        (2, "Solo"),
        (3, None),
        (4, "?!"),
        (None, "É a"),
    ]
    texts = [
        None,
        "",
        "SOLO, solo.",
        "é A",
        "É-A",
        leaked_text.upper(),
        " ".join(leaked_text.split()[:9]),
    ]
    texts.append(f"{generate_text(50_000, 2)} {leaked_text.replace(' ', ' ,\n')}")
    docs = create_documents_df(spark, texts)
    benchmark = create_benchmark_df(spark, items)
    result = find_contamination(docs, benchmark)
    actual = collect_sorted(result, "n_words", "n_hit", "items", "contaminated")
    assert actual == [brute_force_contamination(text, items, 10) for text in texts]
    assert collect_sorted(drop_contaminated(docs, benchmark), "doc_id") == [0, 1, 3, 6]


def test_hits_are_merged_into_maximal_spans_per_row(spark):
    rows = [
        (1, "x a b c d y a b c"),
        (1, "x a b c d y a b c"),
        (1, "z"),
        (None, "b c d"),
    ]
    result = find_contamination(
        rows_of(spark, rows), create_benchmark_df(spark, [(7, "a b c d")]), 3
    )
    spans = [
        [tuple(hit.values()) for hit in hits] for hits in collect_sorted(result, "hits")
    ]
    assert spans == [[(1, 5), (6, 9)], [(1, 5), (6, 9)], [], [(0, 3)]]


@pytest.mark.parametrize(("min_containment", "most_changes"), [(1.0, 0), (0.8, 2)])
def test_lower_containment_threshold_allows_word_substitutions(
    spark, min_containment, most_changes
):
    item_words, rng = words(10, 1), random.Random(2)
    changed_positions = [set(rng.sample(range(10), i % 5)) for i in range(60)]
    texts = [
        " ".join(
            "other" if position in positions else word
            for position, word in enumerate(item_words)
        )
        for positions in changed_positions
    ]
    benchmark = create_benchmark_df(spark, [(1, " ".join(item_words))])
    result = find_contamination(
        create_documents_df(spark, texts), benchmark, 10, 1, min_containment
    )
    assert collect_sorted(result, "contaminated") == [
        len(positions) <= most_changes for positions in changed_positions
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
    )
    assert collect_sorted(result, "n_words", "n_hit", "items", "contaminated") == [
        (2, 0, [], False)
    ]
