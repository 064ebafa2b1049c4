"""Substring deduplication: remove passages seen earlier in the corpus, using seed-and-extend.

Winnowing selects one anchor for each window of words: the shingle with the minimum hash.
Identical windows have identical anchors at the same offsets, so no duplicate is missed.

1. **Seed.** Shuffle only the anchor hashes to find anchors that occur more than once.
2. **Extend.** Compare each seed's context with that of its first occurrence and extend the match in
   both directions. Each occurrence is compared once, avoiding an all-pairs comparison.
3. **Resolve.** Windows outside the match may still duplicate another occurrence. Compare them by a
   digest of the full window, which makes the result exact.
4. **Remove.** Merge each document's matches into maximal spans and remove them from its text.

Keys that are frequent within a batch are salted or resolved locally to limit skew, so a passage
shared by a third of the corpus sends only a few rows per batch to any one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from staygauge.core.storage import materialize_and_clean_shuffle
from staygauge.llm.batches import slice_texts
from staygauge.llm.rows import document_key
from staygauge.llm.shingles import combine_hashes, shifted_slices
from staygauge.llm.words import Words

_BATCH_BYTES = 8 << 20
_BATCH_FREQUENCY_THRESHOLD = 4
# Winnowing compares the high 32 bits of a hash; the low 32 bits hold the index of its first word.
_LOW_32_MASK = np.uint64(2**32 - 1)

_DOC_KEY_SCHEMA = "doc bigint, variant bigint"
_ANCHOR_SCHEMA = f"{_DOC_KEY_SCHEMA}, position int, key bigint, repeated boolean"
_CONTEXT_SCHEMA = f"{_DOC_KEY_SCHEMA}, position int, lead int, words binary, anchor bigint, lane int, split boolean"
_WINDOW_SCHEMA = f"{_DOC_KEY_SCHEMA}, start int, stop int, digest binary"
_DEDUP_RESULT_TYPE = pa.struct(
    [
        ("kept_text", pa.binary()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("repeats", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ]
)


def _count_key_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's key frequency and whether it is the key's first occurrence."""
    _, first_indices, inverse, counts = np.unique(keys, True, True, True)
    return counts[inverse], first_indices[inverse] == np.arange(len(keys))


def _iter_tokenized_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], _BATCH_BYTES):
            texts = batch["text"][row_slice].cast(pa.binary()).fill_null(b"")
            yield batch[row_slice], Words(texts.to_pylist())


def _take_doc_keys(
    docs: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: docs[name].take(row_indices) for name in ("doc", "variant")}


class _Anchors(NamedTuple):
    """Each anchor's row index, hash and word index, and the first and last word of its windows."""

    row: np.ndarray
    key: np.ndarray
    word: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    """The per-partition steps of the seed-and-extend search."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend beyond its anchor on either side."""
        return self.window - self.anchor

    def winnow(self, words: Words) -> _Anchors:
        """Select the anchors of all texts in a batch. Hash ties go to the leftmost shingle."""
        hashes = combine_hashes(shifted_slices(words.hashes(), self.anchor))
        indexed_hashes = hashes & ~_LOW_32_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        window_minima = reduce(
            np.minimum, shifted_slices(indexed_hashes, self.reach + 1)
        )
        row_indices = shifted_slices(words.owners(), self.window)
        window_starts = np.flatnonzero(row_indices[0] == row_indices[-1])
        window_anchors = (window_minima[window_starts] & _LOW_32_MASK).view(np.int64)
        boundaries = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
        anchor_starts = window_anchors[boundaries[:-1]]
        first = window_starts[boundaries[:-1]]
        last = window_starts[boundaries[1:] - 1] + self.window - 1
        return _Anchors(
            row_indices[0][first],
            hashes[anchor_starts].view(np.int64),
            anchor_starts,
            first,
            last,
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per anchor, salting all but the first occurrence of a key in each batch."""
        for docs, words in _iter_tokenized_batches(batches):
            anchors = self.winnow(words)
            counts, is_first = _count_key_occurrences(anchors.key)
            yield pa.record_batch(
                {
                    **_take_doc_keys(docs, anchors.row),
                    "position": (anchors.word - words.firsts[anchors.row]).astype(
                        np.int32
                    ),
                    "key": np.where(
                        is_first, anchors.key, anchors.key + np.arange(len(counts))
                    ),
                    "repeated": counts > 1,
                }
            )

    def _seeded(self, words: Words, positions: pa.ListArray) -> _Anchors:
        anchors = self.winnow(words)
        seeds = (
            words.firsts[positions.value_parent_indices()]
            + positions.flatten().to_numpy()
        )
        is_seed = np.isin(anchors.word, seeds, kind="table")
        return _Anchors(*(values[is_seed] for values in anchors))

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each seed's context: the words of all its windows, ``lead`` of which precede it.

        An anchor that is frequent in a batch is flagged ``split``: one occurrence stays in the
        shared salt bucket (``lane`` 0) to propagate the flag, and the rest go to a per-batch bucket.
        """
        seeded_batches = (batch.filter(batch["found"].is_valid()) for batch in batches)
        for docs, words in _iter_tokenized_batches(seeded_batches):
            seeds = self._seeded(words, docs["found"])
            counts, is_first = _count_key_occurrences(seeds.key)
            is_hot_key = counts >= _BATCH_FREQUENCY_THRESHOLD
            batch_salt = (
                hash((docs["doc"][0].as_py(), seeds.key[0].item())) % (1 << 30) + 1
            )
            contexts = [
                b" ".join(passage.split())
                for passage in words.pieces(seeds.first, seeds.last)
            ]
            yield pa.record_batch(
                {
                    **_take_doc_keys(docs, seeds.row),
                    "position": (seeds.word - words.firsts[seeds.row]).astype(np.int32),
                    "lead": (seeds.word - seeds.first).astype(np.int32),
                    "words": pa.array(contexts, pa.binary()),
                    "anchor": seeds.key,
                    "lane": np.where(is_hot_key & ~is_first, batch_salt, 0).astype(
                        np.int32
                    ),
                    "split": is_hot_key,
                }
            )

    def match(
        self,
        words: list[bytes],
        anchor_offset: int,
        reference: list[bytes],
        reference_offset: int,
    ) -> range:
        """Extend the match with ``reference`` from the anchor; return the covered window starts."""
        shift = reference_offset - anchor_offset
        start = stop = anchor_offset
        while (
            start > max(0, -shift) and words[start - 1] == reference[start - 1 + shift]
        ):
            start -= 1
        while (
            stop < min(len(words), len(reference) - shift)
            and words[stop] == reference[stop + shift]
        ):
            stop += 1
        return range(start, stop - self.window + 1)

    def _extend_one(
        self,
        position: int,
        anchor_offset: int,
        context: bytes,
        reference: bytes | None,
        reference_offset: int,
    ) -> list[tuple]:
        context_start = position - anchor_offset
        if context == reference:
            return [(context_start, context_start + context.count(b" ") + 1, None)]
        words = context.split()
        matched = (
            self.match(words, anchor_offset, reference.split(), reference_offset)
            if reference
            else range(0)
        )
        rows = (
            [
                (
                    context_start + matched[0],
                    context_start + matched[-1] + self.window,
                    None,
                )
            ]
            if matched
            else []
        )
        for start in range(len(words) - self.window + 1):
            if start not in matched:
                digest = xxh3_128_digest(b" ".join(words[start : start + self.window]))
                rows.append(
                    (context_start + start, context_start + start + self.window, digest)
                )
        return rows

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit confirmed duplicates with a null digest, and unresolved windows with their digest.

        A window that duplicates an earlier one in the same batch is confirmed locally.
        """
        column_names = (
            "doc",
            "variant",
            "position",
            "lead",
            "words",
            "first_words",
            "first_lead",
        )
        for batch in filter(len, batches):
            first_seen, rows = {}, []
            records = zip(*(batch[name].to_pylist() for name in column_names))
            for row_index, (doc, variant, *occurrence) in enumerate(records):
                for start, stop, digest in self._extend_one(*occurrence):
                    location = doc, variant, start
                    is_confirmed = (
                        digest and first_seen.setdefault(digest, location) < location
                    )
                    rows.append(
                        (row_index, start, stop, None if is_confirmed else digest)
                    )
            row_indices, starts, stops, digests = zip(*rows)
            yield pa.record_batch(
                {
                    **_take_doc_keys(batch, np.array(row_indices)),
                    "start": pa.array(starts, pa.int32()),
                    "stop": pa.array(stops, pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _remove_matches(words: Words, row_index: int, matches: list[dict] | None) -> tuple:
    """Return one deduplicated text, its total and removed word counts, and the merged spans."""
    spans: list[tuple[int, int]] = []
    for start, stop in sorted(
        (match["start"], match["stop"]) for match in matches or ()
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    word_starts = words.starts[words.firsts[row_index] : words.firsts[row_index + 1]]
    text_end = words.text_starts[row_index + 1] - 1
    span_offsets = (
        word_starts[index] if index < len(word_starts) else text_end
        for span in spans
        for index in span
    )
    boundaries = [words.text_starts[row_index], *span_offsets, text_end]
    kept_text = b"".join(
        words.data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        kept_text,
        len(word_starts),
        sum(stop - start for start, stop in spans),
        spans,
    )


def _remove_matches_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs, words in _iter_tokenized_batches(batches):
        results = [
            _remove_matches(words, *indexed_matches)
            for indexed_matches in enumerate(docs["found"].to_pylist())
        ]
        yield docs.select(["row", "text"]).append_column(
            "cut", pa.array(results, _DEDUP_RESULT_TYPE)
        )


def _find_seeds(keyed_docs: DataFrame, search: _RepeatSearch) -> DataFrame:
    anchors = keyed_docs.select("doc", "variant", "text").mapInArrow(
        search.anchors, _ANCHOR_SCHEMA
    )
    has_duplicates = F.count("*").over(Window.partitionBy("key")) > 1
    seeds = anchors.withColumn("repeated", F.col("repeated") | has_duplicates).where(
        "repeated"
    )
    return materialize_and_clean_shuffle(
        seeds.groupBy("doc", "variant").agg(F.collect_set("position").alias("found"))
    )


def _extend_matches(contexts: DataFrame, search: _RepeatSearch) -> DataFrame:
    location = F.struct("doc", "variant", "position")
    bucket_window = Window.partitionBy("anchor", "lane").orderBy(
        "doc", "variant", "position"
    )
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_after_first = F.first(location).over(unbounded_window) < location
    paired = contexts.withColumns(
        {
            "first_words": F.when(
                is_after_first, F.first("words").over(unbounded_window)
            ),
            "first_lead": F.first("lead").over(unbounded_window),
            "split": F.max("split").over(unbounded_window),
        }
    )
    # A bucket's first occurrence is already paired with all its duplicates, so it can be dropped
    # unless its anchor spans other salt buckets.
    unresolved = paired.where("first_words IS NOT NULL OR split").drop(
        "anchor", "lane", "split"
    )
    return unresolved.mapInArrow(search.extend, _WINDOW_SCHEMA)


def _matches(windows: DataFrame) -> DataFrame:
    """Collect the duplicate spans of each document.

    Confirmed duplicates pass through the same shuffle so that upstream stages run only once.
    """
    is_confirmed = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_confirmed, F.hash("doc", "variant"))
    )
    is_after_first = F.rank().over(digest_window.orderBy("doc", "variant", "start")) > 1
    duplicates = windows.withColumn("repeated", is_confirmed | is_after_first).where(
        "repeated"
    )
    spans = F.collect_set(F.struct("start", "stop"))
    return duplicates.groupBy("doc", "variant").agg(spans.alias("found"))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a
    document with a smaller ``doc_id``, or at a smaller offset in the same one. Sequences may overlap
    and are matched against the original input. Adds ``kept_text`` (with its original spacing),
    ``n_words``, ``n_removed`` and ``repeats``, the maximal removed spans in word positions.

    Nothing is removed from null, empty or short text, and null gives an empty ``kept_text``. Rows
    with the same id and text count as one document and get the same result. Different texts with
    the same id are ordered by hash. ``anchor_words`` affects performance only.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("min_words and anchor_words must be at least 1")
    search = _RepeatSearch(min_words, min(anchor_words, min_words))
    keyed_docs = docs.select(
        *(value.alias(name) for name, value in document_key().items()),
        F.struct("*").dropFields("text").alias("row"),
        "text",
    )

    def join_to_docs(results: DataFrame) -> DataFrame:
        # Both joins read the same columns of the documents, so Spark shuffles them only once.
        return keyed_docs.join(results.hint("shuffle_hash"), ["doc", "variant"], "left")

    contexts = join_to_docs(_find_seeds(keyed_docs, search)).mapInArrow(
        search.contexts, _CONTEXT_SCHEMA
    )
    docs_with_matches = join_to_docs(_matches(_extend_matches(contexts, search)))
    schema = keyed_docs.select("row", "text").schema.add(
        "cut", from_arrow_type(_DEDUP_RESULT_TYPE)
    )
    result_columns = {
        field.name: F.col("cut")[field.name] for field in _DEDUP_RESULT_TYPE
    }
    result_columns["kept_text"] = result_columns["kept_text"].cast("string")
    input_columns = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in result_columns
    }
    output_columns = input_columns | {"text": F.col("text")} | result_columns
    deduplicated = docs_with_matches.mapInArrow(_remove_matches_in_batches, schema)
    return deduplicated.select(
        *(value.alias(name) for name, value in output_columns.items())
    )
