"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

Each stage takes the SparkSession, the documents and the input table directory. All stages except
the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.storage import new_temp_path
from staygauge.llm import bpe, language
from staygauge.llm.decontamination import drop_contaminated
from staygauge.llm.minhash import SimilarityConfig
from staygauge.llm.near_duplicates import drop_near_duplicates
from staygauge.llm.queries import load_multilingual_vocabulary
from staygauge.llm.rows import text_or_empty
from staygauge.llm.secrets import redact_secrets
from staygauge.llm.tables import load

# Below this score, the top predicted language is less likely than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier, drop documents in unknown languages, and fill in null labels.

    Texts that are null or contain no letters are dropped. If no row is labelled, the rest are kept.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(language.has_letter())
    return language.filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row (lowest id) per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a round-trip decoding check. Null text has no tokens."""
    encoded_df = bpe.round_trip(docs, load_multilingual_vocabulary())
    checks = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == text_or_empty().cast("binary"),
    }
    return encoded_df.withColumns(checks).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to Parquet and reloading it.

    Outputs go to new subdirectories of ``output_dir``, by default under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = load(spark, output_dir, name)
    return docs
