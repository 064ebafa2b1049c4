"""Tests for pattern- and entropy-based secret detection. All credentials here are fake."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staygauge.llm import queries
from staygauge.llm.secrets import find_secrets, redact_secrets, window_entropies
from staygauge.llm.tables import load
from tests.llm.corpus import collect_sorted, create_documents_df, generate_text

RANDOM_KEY = "q8Zr4TnV1xKp7LwB0yHd5GsJ3mFc9AeU"
HEX_KEY = "9f3a71c0be5d2846af19c7e03b5d"
ACCESS_KEY = "AKIA" + "Q7" * 8


def find_secret_spans(spark, texts, **options):
    secrets_per_doc = collect_sorted(
        find_secrets(create_documents_df(spark, texts), **options), "secrets"
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in secrets]
        for secrets in secrets_per_doc
    ]


@given(st.text("abcXYZ019", max_size=80), st.integers(1, 30))
def test_sliding_window_entropy_matches_brute_force(text, window):
    def compute_entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    expected = [
        compute_entropy(text[start : start + window])
        for start in range(len(text) - window + 1)
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_pattern_matches_use_code_point_offsets(spark):
    cases = {
        None: [],
        "": [],
        '🙂é API_Key\' :  "abc.de"': [("assign", 3, 22)],
        "token=short paſſword=abcdefgh": [],
        "token=token: abcdefgh": [],
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", 0, 20)],
        f"{'a' * 23} secret={'a' * 24}": [("assign", 24, 55), ("hex", 31, 55)],
        "password=example-password": [("assign", 0, 25)],
    }
    assert find_secret_spans(spark, cases) == list(cases.values())


def test_entropy_detects_keys_without_known_pattern(spark):
    long_text = generate_text(100_000, 1)
    base64_spans, hex_spans, padded_spans, long_text_spans = find_secret_spans(
        spark,
        [
            f"({RANDOM_KEY})",
            HEX_KEY.upper(),
            f"{'1z' * 500}{RANDOM_KEY}",
            f"{long_text} {RANDOM_KEY}",
        ],
    )
    assert base64_spans == [("entropy_base64", 1, 33)]
    assert hex_spans[0] == ("entropy_hex", 0, 28)
    assert (
        len(padded_spans) == 1
        and 985 <= padded_spans[0][1] <= 1000
        and padded_spans[0][2] == 1032
    )
    assert long_text_spans == [
        ("entropy_base64", len(long_text) + 1, len(long_text) + 33)
    ]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(0)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(1_000)]
    assert sum(map(bool, find_secret_spans(spark, keys))) >= 990


def test_allow_list_suppresses_false_positives(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog",
        "/usr/lib/python3/dist-packages/xml_query",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(
        find_secret_spans(
            spark, [*false_positives, "z" * 200_000, "Ab" * 100_000 + "+"]
        )
    )
    assert all(find_secret_spans(spark, false_positives, allow_list=()))


def test_redaction_masks_each_value_once_and_leaves_no_secrets(spark):
    texts = [None, "clean", f'token = "{HEX_KEY}" and {RANDOM_KEY}.', ACCESS_KEY]
    redacted_df = redact_secrets(create_documents_df(spark, texts))
    expected = [None, "clean", 'token = "[REDACTED]" and [REDACTED].', "[REDACTED]"]
    assert collect_sorted(redacted_df, "text") == expected
    assert not any(collect_sorted(find_secrets(redacted_df), "secrets"))


def test_secret_findings_match_regex_search_and_exclude_clean_texts(spark, medium_dir):
    keyword_pattern = "(?ai)(?:passw(?:or)?d|secret|token|api_?key)"
    rules = {
        "assign": (keyword_pattern + r"[\"']? *[:=] *[\"']?([\w+/.=-]+)", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    texts = collect_sorted(load(spark, medium_dir, "documents"), "text")
    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    report = collect_sorted(queries.secret_findings(spark, medium_dir), *columns)
    for text, (*counts, digest, spans) in zip(texts, report, strict=True):
        findings = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, span))
            for span in sorted(findings, key=lambda span: span[1])
        ]
        assert counts == [sum(span[0] == kind for span in findings) for kind in rules]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(",")) and bool(
            expected_spans
        ) == bool(spans)
