"""Fixtures for the BPE vocabulary and its tiktoken reference encoder."""

import pytest
import tiktoken

from staygauge.llm.bpe import Vocabulary
from staygauge.llm.queries import load_multilingual_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_multilingual_vocabulary()


@pytest.fixture(scope="session")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
