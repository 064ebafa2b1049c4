"""Helpers for generating small synthetic corpora and inspecting results."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma".split(),
    "bb": "sch ung keit ber ein ge ver lich ö ß".split(),
    "cc": "ло ми да ре ну по ст ов ый ка".split(),
}


def words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words. A smaller ``vocabulary`` size produces more duplicates."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count: int, seed: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def generate_language_text(language: str, count: int, seed: int) -> str:
    """Generate a text of ``count`` random words in the given synthetic language."""
    rng = random.Random(f"{language}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(count)
    )
    return " ".join(map("".join, word_syllables))


def rows_of(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    return rows_of(spark, enumerate(texts))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id`` and ``text``, with null IDs last.

    Return plain values for a single column and tuples for multiple columns.
    """
    rows = df.toArrow().to_pylist()
    rows.sort(
        key=lambda row: (row["doc_id"] is None, row["doc_id"], row.get("text") or "")
    )
    selected = [tuple(row[column] for column in columns) for row in rows]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def assert_no_shuffle(df: DataFrame) -> None:
    assert "Exchange" not in get_physical_plan(df)


def with_clashing_columns(docs: DataFrame, *more: str) -> DataFrame:
    """Add columns whose names need quoting or collide with the operators' internal columns."""
    internal_names = (
        "doc variant digest key row found cut node root count rank draw words position value "
        "window shingle weight place copies _doc _DOC_ _variant _digest _record _lane _lanes "
        "_copies _leads _prediction"
    )
    names = dict.fromkeys([*internal_names.split(), "a.b", "two words", *more])
    return docs.select("*", *(F.lit(f"own {name}").alias(name) for name in names))
