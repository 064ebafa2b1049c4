"""Vectorized tokenization of text batches into byte offsets, for use on executors."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from staygauge.llm.batches import lengths_to_offsets
from staygauge.llm.shingles import combine_hashes

_CHUNK_BYTES = 8


class Words:
    """A batch of texts tokenized on ASCII whitespace, without allocating an object per word.

    Words are indexed across the batch: word ``i`` is ``data[starts[i] : stops[i]]``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``firsts[t]``, and begins at byte ``text_starts[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
        raw = np.frombuffer(self.data, np.uint8)
        is_space = (raw == ord(" ")) | ((raw >= ord("\t")) & (raw <= ord("\r")))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.text_starts = (
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1) + 1
        )
        self.firsts = self.starts.searchsorted(self.text_starts)
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def pieces(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[bytes]:
        """Return the bytes spanned by each inclusive range of word indices."""
        bounds = zip(
            self.starts[first_indices].tolist(), self.stops[last_indices].tolist()
        )
        return [self.data[start:stop] for start, stop in bounds]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words up to 16 bytes are read as one or two integers."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        lengths = (self.stops - self.starts).view(np.uint64)
        prefixes = chunks[self.starts] << 8 * (
            _CHUNK_BYTES - np.minimum(lengths, _CHUNK_BYTES)
        )
        suffixes = np.zeros_like(prefixes)
        multi_chunk = np.flatnonzero(lengths > _CHUNK_BYTES)
        oversized = np.flatnonzero(lengths > 2 * _CHUNK_BYTES)
        suffixes[multi_chunk] = chunks[self.stops[multi_chunk] - _CHUNK_BYTES]
        suffixes[oversized] = np.fromiter(
            map(xxh3_64_intdigest, self.pieces(oversized, oversized)), np.uint64
        )
        return combine_hashes([lengths, prefixes, suffixes])
