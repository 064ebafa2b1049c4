"""Tests for offset-based tokenization against ``bytes.split``, and for word hashing."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from staygauge.llm.words import Words

TEXT_FRAGMENTS = [
    b" ",
    b"\t",
    b"\r\n",
    b"\x0b",
    b"\x08",
    b"\x0e",
    b"\0",
    b"\xff",
    b"a",
    b"b",
    b"aaaaaaa",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(b"".join), max_size=6
)


@given(TEXTS)
def test_word_offsets_match_whitespace_split(texts):
    words = Words(texts)
    indices = np.arange(len(words.starts))
    expected = [(row, word) for row, text in enumerate(texts) for word in text.split()]
    assert list(zip(words.owners(), words.pieces(indices, indices))) == expected


@given(TEXTS)
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    tokens = b" ".join(texts).split()
    hashes = Words(texts).hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_word_hash_depends_on_every_byte():
    texts = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    assert len(set(Words(texts).hashes().tolist())) == len(texts)
