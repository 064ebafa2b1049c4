"""Tests that queries match their reference SQL on the corpus and on edge-case rows."""

import duckdb
import pyarrow.parquet as pq
import pytest

from staygauge.core.frames import create_local_df
from staygauge.llm import queries, queries_sql
from tests.llm.corpus import generate_text
from tests.support import assert_tables_equal

SQL_BY_QUERY = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    passage = generate_text(40, 1)
    texts = [None, "", "\x0b", passage, passage.upper(), f"É\xa0é {passage}"]
    texts += ["a " * 50, "Hi!", "hi!"]
    benchmark_rows = [(10, passage), (9, passage), (2, "HI"), (3, None), (4, "a a a")]
    tables = {
        "documents": create_local_df(
            spark, enumerate(texts), "doc_id bigint, text string"
        ),
        "benchmark": create_local_df(
            spark, benchmark_rows, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(
            query(spark, data_dir), connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
        )
