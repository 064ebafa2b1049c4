"""Byte-level BPE encoding and decoding, as recursive SQL that each task runs in DuckDB.

Each task splits its texts into words and encodes each distinct word once. No shuffle is needed,
and task memory is bounded by the vocabulary, a fixed-size word cache and the longest text.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.llm.batches import (
    lengths_to_offsets,
    release_memory,
    slice_by_size,
    slice_texts,
)
from staygauge.llm.bpe_sql import MERGE_PAIRS, CREATE_MERGES, DECODE_SEQUENCES
from staygauge.llm.rows import valid_utf8_text, with_struct_fields

# The pre-tokenization pattern used with the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query rescans a word on every merge, which takes quadratic time. Longer words use
# a heap instead, which applies the same merges in the same order.
MAX_RECURSIVE_WORD_LENGTH = 512
_WORD_CACHE_SIZE = 500_000
_TEXT_BYTES_PER_BATCH = 3 << 20
_ROWS_PER_STATEMENT = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization pattern, whose matches are encoded separately."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def _encode_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    size = len(word)
    token_stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pair_heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and token_stops[start] < size:
            stop = token_stops[token_stops[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(pair_heap, (rank, start, stop))

    for start in range(size):
        push_pair(start)
    while pair_heap:
        _, start, stop = heapq.heappop(pair_heap)
        middle = token_stops[start]
        if 0 < middle < size and token_stops[middle] == stop:
            token_stops[start], token_stops[middle], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(token_stops) if stop]


class _Codec:
    """Per-task encoder and decoder, backed by in-process DuckDB and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_ids = np.array(
            [self._ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tokens = {
            "id": pa.array(self._ranks.values(), pa.int32()),
            "bytes": list(self._ranks),
        }
        self._database.from_arrow(pa.table(tokens)).create("vocabulary")
        self._database.execute(CREATE_MERGES)
        self._forget_words()

    def close(self) -> None:
        self._database.close()
        self._forget_words()
        release_memory()

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _query(self, statement: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        start = (np.arange(len(ids)) - lengths_to_offsets(lengths)[word_idx]).astype(
            np.int32
        )
        next_ids = pa.array(np.roll(ids, -1), mask=start == lengths[word_idx] - 1)
        columns = {"word": word_idx, "start": start, "id": ids, "next_id": next_ids}
        tokens = self._query(MERGE_PAIRS, "single_bytes", columns)
        counts = np.bincount(tokens["word"].to_numpy(), minlength=len(words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), tokens["id"].combine_chunks()
        )

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode each word as one token if it is in the vocabulary, else by merging its bytes."""
        resolved, pending = {}, []
        for i, word in enumerate(words):
            if word in self._ranks:
                resolved[i] = [self._ranks[word]]
            elif len(word) > MAX_RECURSIVE_WORD_LENGTH:
                resolved[i] = _encode_long_word(word, self._ranks)
            else:
                pending.append(i)
        short_words = [words[i] for i in pending]
        chunks = slice_by_size(
            np.fromiter(map(len, short_words), np.int64), _ROWS_PER_STATEMENT
        )
        encoded = [pa.array(resolved.values(), self._word_ids.type)]
        encoded += [self._contract(short_words[chunk]) for chunk in chunks]
        return pa.concat_arrays(encoded).take(np.argsort([*resolved, *pending]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._word_ids) > _WORD_CACHE_SIZE:
            self._forget_words()
        word_lists = (self._split(text, concurrent=False) for text in texts.to_pylist())
        words = pa.chunked_array(
            [pa.array(word_list, pa.string()) for word_list in word_lists]
        )
        indexed = words.combine_chunks().dictionary_encode()
        distinct = indexed.dictionary
        uncached = distinct.filter(pc.invert(pc.is_in(distinct, self._words)))
        encoded = self._encode_words(uncached.cast(pa.binary()).to_pylist())
        self._words = pa.concat_arrays([self._words, uncached])
        self._word_ids = pa.concat_arrays([self._word_ids, encoded])

        ids_by_word = self._word_ids.take(pc.index_in(distinct, self._words)).take(
            indexed.indices
        )
        text_offsets = lengths_to_offsets(np.fromiter(map(len, words.chunks), np.int64))
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        chunks = slice_by_size(lengths, _ROWS_PER_STATEMENT)
        decoded = pa.chunked_array(
            [self._decode(sequences[c]) for c in chunks], pa.binary()
        )
        return pc.if_else(lengths == 0, b"", decoded.combine_chunks())

    def _decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten()
        text_indices = np.arange(len(sequences), dtype=np.int32)
        columns = {
            "text_no": np.repeat(
                text_indices, pc.list_value_length(sequences).fill_null(0)
            ),
            "place": np.arange(len(ids), dtype=np.int32),
            "id": ids,
        }
        texts = self._query(DECODE_SEQUENCES, "sequences", columns)
        ordered_bytes = texts["bytes"].take(pc.index_in(text_indices, texts["text_no"]))
        return ordered_bytes.cast(pa.binary()).combine_chunks()


def _with_codec(
    docs: DataFrame,
    vocabulary: Vocabulary,
    input_col: Column,
    process_batch: Callable[[_Codec, pa.Array], Iterator[dict[str, pa.Array]]],
    schema: str,
) -> DataFrame:
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.ranks), vocabulary.pattern)
    )

    def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with closing(_Codec(Vocabulary(*vocab_bc.value))) as codec:
            for batch in chain([first_batch], batches):
                for result in process_batch(codec, batch):
                    release_memory()
                    yield pa.StructArray.from_arrays(
                        list(result.values()), list(result)
                    )

    return with_struct_fields(docs, F.arrow_udf(apply_codec, schema)(input_col))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    A null or empty text yields no tokens. When pairs tie on rank, the leftmost is merged first.
    Duplicate rows get the same encoding.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> Iterator[dict[str, pa.Array]]:
        for chunk in slice_texts(texts, _TEXT_BYTES_PER_BATCH):
            yield {"token_ids": codec.encode(texts[chunk])}

    return _with_codec(
        docs, vocabulary, valid_utf8_text(), encode_batch, "token_ids array<int>"
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``.

    A null or empty array yields empty bytes. An array with a null or unknown id yields null.
    """

    def decode_batch(
        codec: _Codec, sequences: pa.Array
    ) -> Iterator[dict[str, pa.Array]]:
        yield {"decoded": codec.decode(sequences)}

    ids = F.col("token_ids").cast("array<int>")
    return _with_codec(docs, vocabulary, ids, decode_batch, "decoded binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def round_trip_batch(
        codec: _Codec, texts: pa.Array
    ) -> Iterator[dict[str, pa.Array]]:
        for chunk in slice_texts(texts, _TEXT_BYTES_PER_BATCH):
            ids = codec.encode(texts[chunk])
            yield {"token_ids": ids, "decoded": codec.decode(ids)}

    schema = "token_ids array<int>, decoded binary"
    return _with_codec(docs, vocabulary, valid_utf8_text(), round_trip_batch, schema)
