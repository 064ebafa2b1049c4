"""Report queries that each apply one operator to a full table in a directory (see ``tables``).

Each returns one row per input row. Large outputs such as token ids and deduplicated text are
reported as SHA-256 digests so runs can be compared cheaply; the operators return them in full.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.llm import bpe
from staygauge.llm.decontamination import find_contamination
from staygauge.llm.html_text import extract_text
from staygauge.llm.language import fit_language_model, identify_language
from staygauge.llm.licenses import scan_licenses
from staygauge.llm.minhash import SimilarityConfig
from staygauge.llm.near_duplicates import group_near_duplicates
from staygauge.llm.rows import text_or_empty
from staygauge.llm.secrets import PATTERN_KINDS, find_secrets
from staygauge.llm.sharding import assign_shards
from staygauge.llm.substrings import remove_repeated_passages
from staygauge.llm.tables import load

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Flag the 20% of documents, selected by id hash, held out from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _array_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.round_trip(load(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _array_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier 20-word sequences."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s(?:\s+|(?<! ))", " "))
    return remove_repeated_passages(docs, min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        F.size("repeats").cast("bigint").alias("n_repeats"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    results = find_contamination(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")
    )
    item_names = F.sort_array(F.col("items").cast("array<string>"))
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _array_digest(item_names).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licences, their most restrictive category and matched sentence ids."""
    return scan_licenses(load(spark, sf_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with a count per known pattern."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(load(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, by length, language and source."""
    docs = load(spark, sf_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, ["n_chars", "lang", "source"], n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = extract_text(load(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = load(spark, sf_dir, "documents").withColumn("held_out", is_held_out())
    model = fit_language_model(docs.filter("NOT held_out AND doc_id IS NOT NULL"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    groups = group_near_duplicates(load(spark, sf_dir, "documents"), similarity)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
