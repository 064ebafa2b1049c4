"""Language identification with a string kernel and kernel ridge regression.

The kernel of two texts is the number of character n-grams of length up to ``max_n`` they share,
divided by the geometric mean of their n-gram counts. Nyström landmarks approximate the full kernel
matrix, so fitting only aggregates per-task partial sums, sized by the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.joins import top_k_per_group
from staygauge.core.storage import materialize_and_clean_shuffle
from staygauge.functions.hashing import uniform
from staygauge.llm.batches import release_memory, slice_texts
from staygauge.llm.rows import (
    valid_utf8_text,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"

# N-grams are hashed. The text index and n-gram hash are packed into a 32-bit key for fast sorting.
_HASH_BITS = 20
_TEXTS_PER_BATCH = 1 << 32 - _HASH_BITS
_BYTES_PER_BATCH = 1 << 17
_COLUMNS_PER_BATCH = 4096
_OVERSAMPLE_MARGIN = 50
# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A margin of 1 over the other languages, typical of a training text, gives a score near 1.
_SOFTMAX_SCALE = 8.0


class Spectra(NamedTuple):
    """Binary CSR matrix: row ``i`` has the n-grams ``columns[offsets[i] : offsets[i + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], max_n: int) -> "Spectra":
        """Extract the distinct n-grams of each full text, lowercased and padded with spaces."""
        padded = [f" {text.lower()}{' ' * max_n}" for text in texts]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        text_bits = np.arange(len(texts), dtype=np.uint32) << _HASH_BITS
        n_positions = len(code_points) - max_n + 1
        key_prefixes = np.repeat(text_bits, lengths)[:n_positions]
        # An n-gram that starts in the padding would extend into the next text.
        in_padding = (np.cumsum(lengths)[:-1, None] - np.arange(1, max_n)).ravel()

        keys = np.empty((max_n, n_positions), np.uint32)
        hashes = np.zeros(n_positions, np.uint32)
        for n, row in enumerate(keys):
            hashes ^= hashes >> 15
            hashes += code_points[n : n + n_positions]
            hashes *= _HASH_MULTIPLIER
            np.bitwise_or(key_prefixes, hashes >> 32 - _HASH_BITS, out=row)
        keys[:, in_padding] = keys[0, 0]
        keys = keys.ravel()
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        offsets = np.append(np.searchsorted(keys, text_bits), len(keys))
        return cls(offsets, keys & (1 << _HASH_BITS) - 1)

    @property
    def norms(self) -> np.ndarray:
        return np.sqrt(np.diff(self.offsets))

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the L2-normalised rows by a dense matrix."""
        sums = np.add.reduceat(weights.take(self.columns, axis=0), self.offsets[:-1])
        return sums / self.norms[:, None]

    def _dense_blocks(self, column_ids: np.ndarray) -> Iterator[np.ndarray]:
        mask = np.isin(self.columns, column_ids, kind="table")
        rows = self.rows[mask]
        positions = np.searchsorted(column_ids, self.columns[mask])
        for start in range(0, len(column_ids), _COLUMNS_PER_BATCH):
            block = np.zeros((len(self.offsets) - 1, _COLUMNS_PER_BATCH), np.float32)
            in_block = (positions >= start) & (positions < start + _COLUMNS_PER_BATCH)
            block[rows[in_block], positions[in_block] - start] = 1
            yield block

    def kernel(self, other: "Spectra") -> np.ndarray:
        """Compute the kernel matrix between these texts and those in ``other``."""
        shared = np.intersect1d(self.columns, other.columns)
        blocks = zip(self._dense_blocks(shared), other._dense_blocks(shared))
        return sum(left @ right.T for left, right in blocks) / np.outer(
            self.norms, other.norms
        )


def _spectra_in_batches(
    texts: pa.Array, max_n: int, batch_bytes: int
) -> Iterator[tuple[slice, Spectra]]:
    for chunk in slice_texts(texts, batch_bytes):
        for start in range(chunk.start, chunk.stop, _TEXTS_PER_BATCH):
            rows = slice(start, min(start + _TEXTS_PER_BATCH, chunk.stop))
            yield rows, Spectra.of(texts[rows].to_pylist(), max_n)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: landmark texts and their ``coefficients``, with one column per language."""

    languages: tuple[str, ...]
    landmarks: tuple[str, ...]
    coefficients: np.ndarray
    max_n: int

    def ngram_weights(self) -> np.ndarray:
        """Compute per-n-gram weights by multiplying the landmark spectra by the coefficients.

        Multiplying text spectra by this matrix is equivalent to multiplying their kernel rows by
        the coefficients, but the cost does not depend on the number of landmarks.
        """
        spectra = Spectra.of(self.landmarks, self.max_n)
        weights = np.zeros((1 << _HASH_BITS, len(self.languages)), np.float32)
        for lang_idx, scaled in enumerate(self.coefficients.T / spectra.norms):
            weights[:, lang_idx] = np.bincount(
                spectra.columns, scaled[spectra.rows], len(weights)
            )
        return weights


def has_letter() -> Column:
    """Check whether the text contains a Unicode letter, which language identification requires."""
    return text_or_empty().rlike(r"\p{L}")


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    An approximate distinct count sets a hash cutoff per language, so little more than the sample
    is shuffled, however many texts a language has.
    """
    valid_docs = labelled.filter(F.col("lang").isNotNull() & has_letter())
    sample_hash = uniform(["text"], "language sample").alias("draw")
    hashed = valid_docs.select(F.col("lang").cast("string"), "text", sample_hash)
    cutoff = (2 * sample_size + _OVERSAMPLE_MARGIN) / F.approx_count_distinct("draw")
    cutoffs = hashed.groupBy("lang").agg(cutoff.alias("cutoff"))
    top_languages = materialize_and_clean_shuffle(
        cutoffs.orderBy("cutoff", "lang").limit(max_languages)
    )
    candidates = hashed.join(F.broadcast(top_languages), "lang").filter("draw < cutoff")
    deduped = candidates.dropDuplicates(["lang", "draw"]).withColumn(
        "text", valid_utf8_text()
    )
    return materialize_and_clean_shuffle(
        top_k_per_group(deduped, ["lang"], ["draw"], sample_size, "rank")
    )


def _normal_equations(
    sample: DataFrame, landmarks: Sequence[str], languages: Sequence[str], max_n: int
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` from the sample's kernel rows ``K`` and one-vs-rest targets ``Y``."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(
        tuple(Spectra.of(landmarks, max_n))
    )
    shape = len(landmarks), len(landmarks) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for rows, spectra in _spectra_in_batches(
                batch["text"], max_n, 8 * _BYTES_PER_BATCH
            ):
                kernel = spectra.kernel(Spectra(*landmarks_bc.value))
                targets = np.equal.outer(batch["lang"][rows].to_pylist(), languages)
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    n_tasks = sample.sparkSession.sparkContext.defaultParallelism
    cells = sample.repartition(n_tasks).mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy().reshape(shape)


def fit_language_model(
    labelled: DataFrame,
    examples_per_language: int = 1000,
    n_landmarks: int = 384,
    max_n: int = 4,
    reg_param: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, with up to ``examples_per_language`` rows per language.

    The sample and landmarks are selected by text hash, so duplicates count once and partitioning
    does not affect the selection. Rows with no label or no letters are excluded; if none remain,
    the model is empty. Each language adds 4 MB to the model, so only the ``max_languages`` labels
    with the most distinct texts are used, with ties broken by name.
    """
    sizes = examples_per_language, n_landmarks, max_n, max_languages
    if n_landmarks > _TEXTS_PER_BATCH or min(sizes) < 1:
        raise ValueError(
            f"Sizes must be at least 1, and n_landmarks at most {_TEXTS_PER_BATCH}"
        )
    sample = _sample_per_language(labelled, examples_per_language, max_languages)
    languages = sorted(
        row.lang for row in sample.filter("rank = 1").select("lang").collect()
    )
    if not languages:
        return LanguageModel((), (), np.zeros((0, 0)), max_n)
    landmark_keys = (
        sample.orderBy("rank", "lang").limit(n_landmarks).select("lang", "rank")
    )
    landmark_docs = sample.join(F.broadcast(landmark_keys), ["lang", "rank"])
    landmarks = sorted(row.text for row in landmark_docs.select("text").collect())

    equations = _normal_equations(sample, landmarks, languages, max_n)
    gram, moments = np.hsplit(equations, [len(landmarks)])
    spectra = Spectra.of(landmarks, max_n)
    regularised_gram = gram + reg_param * spectra.kernel(spectra)
    coefficients = np.linalg.lstsq(regularised_gram, moments, rcond=1e-12)[0]
    return LanguageModel(tuple(languages), tuple(landmarks), coefficients, max_n)


def _prediction(spark: SparkSession, model: LanguageModel) -> Column:
    unknown = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return unknown
    weights_bc = spark.sparkContext.broadcast(model.ngram_weights())
    languages = list(model.languages)
    max_n = model.max_n

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            chunks = _spectra_in_batches(texts, max_n, _BYTES_PER_BATCH)
            outputs = np.vstack(
                [spectra.times(weights_bc.value) for _, spectra in chunks]
            )
            odds = np.exp(
                _SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            )
            predictions = pa.array(languages).take(outputs.argmax(axis=1))
            scores = pa.array(np.round(1 / odds.sum(axis=1), 6))
            yield pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )
        release_memory()

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for a filter on its result.
    predict_udf = F.arrow_udf(
        predict, "lang_pred string, score double"
    ).asNondeterministic()
    return F.when(has_letter(), predict_udf(valid_utf8_text())).otherwise(unknown)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` alone.

    The score is the language's softmax probability over the one-vs-rest outputs. The result is
    ``und`` with score 0 if the text is null, the text has no letters, or the model is empty. Ties
    go to the language that sorts first. Duplicate rows get the same result.
    """
    return with_struct_fields(docs, _prediction(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows identified with at least ``min_score``; fill null ``lang`` with the prediction."""
    temp_col = unique_column_name(docs, "_prediction")
    language = F.col(temp_col)["lang_pred"]
    score = F.col(temp_col)["score"]
    scored = docs.withColumn(temp_col, _prediction(docs.sparkSession, model))
    filtered = scored.filter((language != UNDETERMINED) & (score >= min_score))
    return filtered.withColumn("lang", F.coalesce("lang", language)).drop(temp_col)
