"""End-to-end tests that each stage's changes reach the output and clean documents are unchanged."""

import pytest

import corpus_pipeline
from staygauge.core.frames import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_sorted,
    generate_language_text,
    with_clashing_columns,
)

LEAKED_TEXT = generate_language_text("aa", 20, 900)
CLEAN_DOCUMENTS = [
    (lang, generate_language_text(lang, 80, seed))
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows, transform=lambda df: df):
        transform(create_local_df(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = create_local_df(
            spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    return run_pipeline


def test_each_stage_drops_or_cleans_expected_documents(
    spark, run, tmp_path, expected_ids
):
    rows = [
        (n, text, lang, "s", len(text))
        for n, (lang, text) in enumerate(CLEAN_DOCUMENTS)
    ]
    base_text, unlabelled_text, long_text = (
        generate_language_text("bb", size, 500 + size) for size in (60, 70, 40_000)
    )
    edge_case_rows = [
        (100, None, None, None, None),
        (101, "", "aa", "s", 0),
        (102, "12345 !!!", "aa", "s", 9),
        (103, "日本語のテキストです", None, "s", 10),
        rows[0],
        (104, rows[1][1], "aa", "s", 1),
        (105, f"{rows[2][1]} ka", "aa", "s", 1),
        (106, f"{generate_language_text('aa', 60, 901)} {LEAKED_TEXT}", "aa", "s", 1),
        # The password is made up for the test.
        (107, f"{base_text} password=hunter22", "bb", "s", 1),
        (108, long_text, "bb", "s", 1),
        (None, unlabelled_text, None, None, None),
    ]
    result = run(rows + edge_case_rows, with_clashing_columns)

    cleaned_rows = [
        (107, f"{base_text} password=[REDACTED]"),
        (108, long_text),
        (None, unlabelled_text),
    ]
    expected = [row[:3] for row in rows] + [(*row, "bb") for row in cleaned_rows]
    assert collect_sorted(result, "doc_id", "text", "lang") == expected
    assert collect_sorted(result, "token_ids", "n_chars", "round_trips") == [
        (expected_ids(text), len(text), True) for _, text, _ in expected
    ]
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet") for name in stage_names
    ]
    assert [df.count() for df in stage_dfs] == [67, 64, 63, 63]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)


def test_downstream_stages_handle_null_and_empty_texts(spark, run, tmp_path):
    assert not run([]).collect()
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "s", 0),
        (None, "ka", None, None, 2),
    ]
    for _, stage in corpus_pipeline.STAGES[1:]:
        result = stage(
            spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path)
        )
        assert (
            collect_sorted(result, "doc_id", "text", "lang", "source", "n_chars")
            == rows
        )


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = create_local_df(
        spark, [(1, "ka", None, "s", 2), (2, "12", None, "s", 2)], DOCUMENT_SCHEMA
    )
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [1]
