"""Tests for per-record processing cost and edge-case handling in upload scoring."""

import csv
import re
from dataclasses import replace
from pathlib import Path

import pytest

from staygauge.models import selection
from staygauge.models.candidates import Tree
from staygauge.models.stored_trees import StoredTrees
from staygauge.operators import csv_quality
from staygauge.plans import serving
from staygauge.queries.inputs import load_encoded_examples
from tests.odd_rows import UPLOAD_HEADER, at, make_file_rows, upload_line
from tests.support import (
    configured,
    get_physical_plan,
    read,
    sorted_rows,
    create_input_df,
)

# All records, including the corrupt ones, are synthetic test data.
EDGE_CASE_LINES = [
    *make_file_rows(
        1,
        [UPLOAD_HEADER, upload_line(), upload_line(age="x", tenure="1e999"), '"', " "],
    ),
    *make_file_rows(1, [UPLOAD_HEADER, upload_line()]),
    (1, 2, at(0), upload_line(age="NA")),
    (1, 6, at(0), None),
    (1, None, at(0), upload_line()),
    (None, 2, at(0), upload_line()),
    *make_file_rows(2, [None, upload_line()]),
]


@pytest.fixture
def odd_lines(spark):
    return create_input_df(spark, "upload_lines", EDGE_CASE_LINES)


def test_computes_violations_only_for_invalid_records(
    odd_lines, bundle, folder, monkeypatch
):
    row_counts = []
    with_violations = csv_quality.with_violations

    def spy_with_violations(records, strict):
        row_counts.append(records.count())
        return with_violations(records, strict)

    monkeypatch.setattr(csv_quality, "with_violations", spy_with_violations)
    serving.score_uploads(odd_lines, bundle.scorer(), folder)
    assert row_counts == [4]


def test_handles_null_duplicate_and_malformed_lines(
    spark, odd_lines, bundle, folder, any_limits
):
    scored_df = serving.score_uploads(odd_lines, bundle.scorer(0.0), folder)
    assert set(
        scored_df.select("file_id", "line_no", "age", "prediction").collect()
    ) == {
        (1, 2, 40.0, 1),
        (1, 2, None, 1),
    }
    assert set(sorted_rows(read(spark, f"{folder}/batches/v00000001/quarantine"))) == {
        (1, 3, upload_line(age="x", tenure="1e999"), ("age:type", "tenure:type")),
        (1, 4, '"', ("malformed",)),
        (2, 2, upload_line(), ("header",)),
        (None, 2, upload_line(), ("header",)),
    }
    receipts_df = serving.ScoredUploads(spark, folder).receipts()
    assert set(receipts_df.drop("bad_columns", "result_folder").collect()) == {
        (1, "accepted", 4, 2, 2),
        (2, "rejected", 1, 0, 0),
        (0, "rejected", 0, 0, 0),
    }


def test_records_are_shuffled_once(odd_lines, bundle, folder, monkeypatch):
    plans = []

    def with_plan_capture(write_fn):
        def capture_plan_and_write(df, *args, **kwargs):
            if "line_no" in df.columns:
                plans.append(get_physical_plan(df))
            return write_fn(df, *args, **kwargs)

        return capture_plan_and_write

    for name in ("materialize", "write_table"):
        monkeypatch.setattr(serving, name, with_plan_capture(getattr(serving, name)))
    serving.score_uploads(odd_lines, bundle.scorer(), folder)
    assert len(re.findall(r"\(\d+\) Exchange", "".join(plans))) == 1


@pytest.mark.parametrize("stored_trees", [False, True])
def test_writes_one_sorted_file_per_upload_chunk(
    spark, small_dir, bundle, folder, tiny_limits, monkeypatch, stored_trees
):
    scorer = bundle.scorer()
    if stored_trees:
        monkeypatch.setattr(selection, "_MOST_SPARK_ML_DEEP_ROWS", 0)
        examples_df = load_encoded_examples(spark, small_dir)[0]
        (tree,) = selection.fit_models(examples_df, scorer.preprocessor.width, [Tree()])
        assert isinstance(tree, StoredTrees)
        scorer = replace(scorer, model=tree)
    chunks_by_file_id = {
        1: [range(2, 40), range(40, 80), range(80, 92)],
        2: [range(2, 32)],
    }
    rows = make_file_rows(1, [UPLOAD_HEADER] + [upload_line()] * 90)
    rows += make_file_rows(2, [UPLOAD_HEADER] + [upload_line()] * 30)
    lines_df = create_input_df(spark, "upload_lines", rows[::-1] * 2).repartition(5)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        serving.score_uploads(lines_df, scorer, folder)

    receipts_df = serving.ScoredUploads(spark, folder).receipts()
    result_folders = dict(receipts_df.select("file_id", "result_folder").collect())
    for file_id, expected_chunks in chunks_by_file_id.items():
        files = [
            path.read_text().splitlines()
            for path in Path(result_folders[file_id]).glob("*.csv")
        ]
        line_numbers = [
            [int(record["line_no"]) for record in csv.DictReader(lines)]
            for lines in files
        ]
        assert sorted(line_numbers) == list(map(list, expected_chunks))
