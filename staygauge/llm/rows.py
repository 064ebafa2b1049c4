"""Document keys, and helpers for adding result columns to documents with any schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def sortable_id() -> Column:
    """Return ``doc_id`` as a bigint, with nulls replaced by a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))


def text_digest() -> Column:
    """Return a 128-bit digest of the text, for grouping exact duplicates."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def document_key() -> dict[str, Column]:
    """Return a compact key that identifies and orders documents, even with null or reused ids."""
    return {"doc": sortable_id(), "variant": F.xxhash64(text_or_empty())}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_keys(
    df: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, str]]:
    """Add the key columns under temporary names. Return the DataFrame and the name mapping."""
    temp_names = {key: unique_column_name(df, f"_{key}") for key in keys}
    return (
        df.withColumns({temp_names[key]: value for key, value in keys.items()}),
        temp_names,
    )


def join_results(
    docs: DataFrame, results: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs``. ``results`` must contain ``keys`` and be unique on them."""
    keyed_docs, temp_names = with_keys(docs, keys)
    result_columns = [column for column in results.columns if column not in keys]
    join_keys = list(temp_names.values())
    return (
        keyed_docs.drop(*result_columns)
        .join(results.withColumnsRenamed(temp_names), join_keys, how)
        .drop(*join_keys)
    )
