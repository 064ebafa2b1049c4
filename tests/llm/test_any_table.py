"""Tests common to all operators: empty input, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.llm import bpe
from staygauge.llm.decontamination import find_contamination
from staygauge.llm.fingerprints import add_fingerprints
from staygauge.llm.html_text import extract_text
from staygauge.llm.language import fit_language_model, identify_language
from staygauge.llm.licenses import scan_licenses
from staygauge.llm.near_duplicates import group_near_duplicates
from staygauge.llm.queries import load_multilingual_vocabulary
from staygauge.llm.secrets import find_secrets
from staygauge.llm.sharding import assign_shards
from staygauge.llm.skew import salted_join
from staygauge.llm.substrings import remove_repeated_passages
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns
from tests.support import assert_tables_equal, assert_scalable_plan, configured

ROWS = [
    (None, None, None, None, None),
    *[(1, "ka ki ku ta", "aa", "s", 11)] * 2,
    (2, "ka ki ku ta", None, None, None),
    (3, "", "aa", "s", 0),
]


def contamination(docs):
    benchmark = create_local_df(
        docs.sparkSession, [(1, "ki ku")], "item_id bigint, text string"
    )
    return find_contamination(docs, with_clashing_columns(benchmark, "doc_id"))


OPERATORS = {
    "bpe": lambda docs: bpe.round_trip(docs, load_multilingual_vocabulary()),
    "substrings": lambda docs: remove_repeated_passages(docs, 2),
    "contamination": contamination,
    "licenses": scan_licenses,
    "secrets": find_secrets,
    "shards": lambda docs: assign_shards(docs, ["n_chars", "source"], n_shards=2),
    "fingerprints": add_fingerprints,
    "html": lambda docs: extract_text(docs.withColumn("html", F.col("text"))),
    "language": lambda docs: identify_language(docs, fit_language_model(docs)),
    "near duplicates": group_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    docs = create_local_df(spark, ROWS, DOCUMENT_SCHEMA)
    baseline_df = OPERATORS[name](docs)
    assert_scalable_plan(baseline_df)
    added_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    wide_df = with_clashing_columns(docs, *added_columns)
    result = OPERATORS[name](wide_df).toArrow()

    assert sorted(result.column_names) == sorted(wide_df.columns)
    assert_tables_equal(result.select(baseline_df.columns), baseline_df)
    passthrough_columns = [
        column for column in wide_df.columns if column not in (*added_columns, "text")
    ]
    assert_tables_equal(
        result.select(passthrough_columns),
        wide_df.toArrow().select(passthrough_columns),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    docs = create_local_df(spark, [], DOCUMENT_SCHEMA)
    result = OPERATORS[name](docs)
    assert set(result.columns) > set(docs.columns) and not result.collect()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, name):
    # The invalid UTF-8 bytes are synthetic test data.
    docs = create_local_df(spark, ROWS, DOCUMENT_SCHEMA).withColumn(
        "text", F.expr("string(X'6B61FF20C3')")
    )
    result = OPERATORS[name](docs)
    assert len(result.select(F.hash("*")).collect()) == len(ROWS)


def test_salted_join_balances_skewed_key_without_aqe(spark):
    skewed_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, config | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "count", F.col("id")
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 32
