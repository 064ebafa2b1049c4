"""Tests that BPE encoding matches tiktoken and decodes back to the original text."""

import hashlib
import random

import pyarrow as pa
import pytest

from staygauge.core.frames import create_local_df
from staygauge.llm import bpe, queries
from staygauge.llm.tables import load
from tests.llm.corpus import (
    assert_no_shuffle,
    collect_sorted,
    create_documents_df,
    generate_text,
)

BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'll\t\n\n  DON'T ",
    "<|endoftext|>",
    "naïve café 日本語のテキスト 🙂🙂 ١٢٣",
    "a\x00b\x1c\x1f \x85\xa0 　﻿ x",
    "aaaaaaa aaaaaaa",
    "a" * (bpe.MAX_RECURSIVE_WORD_LENGTH - 1),
    "a" * 20_001,
    "=-" * 3_000 + " " * 2_000 + "漢字" * 700,
    generate_text(60_000, 1),
]


def test_edge_case_and_random_texts_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(0)
    alphabets = ["ab ", "eth'sr \n", "äé日本🙂 1.", "abcdefghijklmnopqrstuvwxyz"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(900)))
        for _ in range(200)
    ]
    result = bpe.round_trip(create_documents_df(spark, texts), vocabulary)
    expected = [(expected_ids(text), (text or "").encode()) for text in texts]
    assert collect_sorted(result, "token_ids", "decoded") == expected


def test_encoding_is_correct_after_word_cache_overflow(spark, vocabulary, expected_ids):
    texts = [
        " ".join(map(str, range(start, start + 550_000))) for start in (0, 500_000)
    ]
    result = bpe.encode(create_documents_df(spark, texts).coalesce(1), vocabulary)
    assert collect_sorted(result, "token_ids") == list(map(expected_ids, texts))


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = BYTE_VOCABULARY | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    result = bpe.encode(
        create_documents_df(spark, ["aaa", "abc", "xyz", "xyzx"]), bpe.Vocabulary(ranks)
    )
    assert collect_sorted(result, "token_ids") == [
        [257, 97],
        [97, 256],
        [259],
        list(b"xyzx"),
    ]


def test_decode_uses_only_token_ids_and_returns_null_for_unknown_ids(
    spark, vocabulary, expected_ids
):
    invalid_utf8_id = vocabulary.ranks[b"\xff"]
    sequences = [
        expected_ids("héllo wörld"),
        [],
        None,
        [1, 10**6],
        [None],
        [invalid_utf8_id],
    ]
    docs = create_local_df(
        spark, enumerate(sequences), "doc_id bigint, token_ids array<int>"
    )
    decoded = bpe.decode(docs, vocabulary)
    assert collect_sorted(decoded, "decoded") == [
        "héllo wörld".encode(),
        b"",
        b"",
        None,
        None,
        b"\xff",
    ]
    assert_no_shuffle(decoded)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_report_hashes_token_ids_and_decoded_bytes(spark, small_dir, expected_ids):
    def build_expected_row(text):
        ids = expected_ids(text)
        payloads = ",".join(map(str, ids)), text or ""
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    report = queries.token_round_trip(spark, small_dir)
    texts = collect_sorted(load(spark, small_dir, "documents"), "text")
    assert collect_sorted(report, "n_tokens", "ids_sha256", "decoded_sha256") == list(
        map(build_expected_row, texts)
    )


def test_codec_close_clears_word_cache_before_releasing_memory(monkeypatch):
    codec = bpe._Codec(bpe.Vocabulary(BYTE_VOCABULARY))
    cache_sizes_at_release = []
    codec.encode(pa.array(["some words to remember"]))
    monkeypatch.setattr(
        bpe, "release_memory", lambda: cache_sizes_at_release.append(len(codec._words))
    )
    codec.close()
    assert cache_sizes_at_release == [0]
