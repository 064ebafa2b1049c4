"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from staygauge.core.frames import create_local_df
from staygauge.llm.components import connected_components
from staygauge.llm.minhash import SimilarityConfig
from staygauge.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    generate_text,
    rows_of,
    words,
)


def find_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(
    texts, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        size = similarity.shingle_words
        starts = range(max(len(tokens) - size + 1, bool(tokens)))
        return {b" ".join(tokens[start : start + size]) for start in starts}

    shingle_sets = list(map(get_shingles, texts))
    threshold = Fraction(str(similarity.threshold))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and Fraction(n_shared := len(a & b), len(a) + len(b) - n_shared) >= threshold
    ]
    return list(
        zip(map(len, shingle_sets), find_connected_components(len(shingle_sets), edges))
    )


def edited(source: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_indices = set(rng.sample(range(len(source)), n_edits))
    return [
        f"e{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(source)
    ]


def assert_matches_brute_force(spark, texts, similarity):
    result = group_near_duplicates(create_documents_df(spark, texts), similarity)
    assert collect_sorted(
        result, "n_shingles", "component_id"
    ) == brute_force_near_duplicates(texts, similarity)


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 0.85)])
def test_groups_edit_chains_and_boilerplate_near_threshold(spark, similarity):
    rng = random.Random(1)
    boilerplate = words(100, 1)
    chain = [words(200, 2)]
    texts = [
        edited(words(20 + 15 * group, 10 + group), rng.randrange(2 + group // 2), rng)
        for group in range(20)
        for _ in range(6)
    ]
    for _ in range(25):
        chain.append(edited(chain[-1], 3, rng))
    texts += chain + [
        boilerplate + words(rng.randrange(5, 60), 100 + n) for n in range(300)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(map(" ".join, texts)), similarity)


def test_handles_large_groups_of_exact_and_near_duplicates(spark):
    rng, source = random.Random(2), words(120, 1)
    texts = [generate_text(50, 2)] * 400 + [
        generate_text(40, 10 + n) for n in range(400)
    ]
    texts += [
        " ".join(edited(source, 9 if n % 50 == 0 else 1, rng)) for n in range(400)
    ]
    assert_matches_brute_force(spark, texts, SimilarityConfig(3, 0.85))


def test_handles_edge_case_texts_and_pair_at_threshold(spark):
    long_text = generate_text(60_000, 1)
    boundary_words = words(22, 2)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    assert brute_force_near_duplicates(texts, SimilarityConfig(3, 0.85))[-3:] == [
        (20, 11),
        (17, 11),
        (16, 13),
    ]
    assert_matches_brute_force(spark, texts, SimilarityConfig(3, 0.85))


def test_deduplication_handles_duplicate_and_null_ids(spark):
    a, b, c = (f"{letter} {generate_text(100, ord(letter))}" for letter in "abc")
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (2, f"{a} x"),
        (3, ""),
        (4, None),
        (None, b),
        (None, c),
    ]
    docs_df = rows_of(spark, rows)
    assert collect_sorted(group_near_duplicates(docs_df), "component_id", "kept") == [
        *[(1, True)] * 3,
        (1, False),
        (3, True),
        (4, True),
        (1, False),
        (None, True),
    ]
    deduplicated = collect_sorted(drop_near_duplicates(docs_df), "doc_id", "text")
    assert deduplicated == [(1, a), (1, b), (3, ""), (4, None), (None, c)]


def test_long_path_graph_forms_single_component(spark):
    edges_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )
    sizes = connected_components(edges_df).groupBy("root").count().collect()
    assert [size for _, size in sizes] == [20_000]


def test_finds_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((600, n) for n in range(200, 600)), (700, 700)]
    edges += [(rng.randrange(601, 900), rng.randrange(601, 900)) for _ in range(200)]
    result = connected_components(
        create_local_df(spark, [*edges, (1, None)], "a bigint, b bigint")
    )
    expected = {
        node: root
        for node, root in enumerate(find_connected_components(900, edges))
        if node != root
    }
    assert sorted(result.collect()) == sorted(expected.items())
