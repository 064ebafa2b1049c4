"""Tests for parsing CSV fields, text files and logs."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.functions.parsing import parse_header
from staygauge.plans.logs import append_feedback
from staygauge.queries.exports import ingest_exports
from staygauge.queries.logs import load_feedback_log
from staygauge.sources import text_files
from staygauge.sources.csv_lines import read_records
from tests.odd_rows import at, make_file_rows
from tests.support import assert_tables_equal, configured, create_input_df


def scan_fields(line: str) -> list[str]:
    """Parse a CSV line character by character, returning an empty list if it is malformed."""
    tokens, in_quotes = [""], False
    for char in line:
        in_quotes ^= char == '"'
        if char == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += char
    fields = []
    for token in (token.strip(" ") for token in tokens):
        if '"' in token:
            is_quoted = len(token) > 1 and token[0] == token[-1] == '"'
            if not is_quoted or '"' in token[1:-1].replace('""', ""):
                return []
            token = token[1:-1].replace('""', '"')
        fields.append(token.strip(" "))
    return fields


def test_short_lines_match_reference_parser(spark):
    lines = [
        "".join(line)
        for size in range(8)
        for line in itertools.product('a ,"', repeat=size)
    ]
    df = create_local_df(spark, zip(lines), "line string")
    actual = dict(df.select("line", parse_header(F.col("line"))).collect())
    assert actual == {line: scan_fields(line) for line in lines}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="\r\n")), min_size=1
    )
)
def test_quoted_text_round_trips(spark, texts):
    texts = [f"<{text}>" for text in texts]
    lines = ["other,note", *['1, "' + text.replace('"', '""') + '" ' for text in texts]]
    records_df = read_records(
        create_input_df(spark, "export_lines", make_file_rows(1, lines)),
        {"note": "string"},
    )
    assert [row.note for row in records_df.orderBy("line_no").collect()] == texts


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = create_input_df(
        spark, "export_lines", make_file_rows(1, ["note", '"' + 'a"",' * 200_000 + '"'])
    )
    assert read_records(lines_df, {"note": "string"}).first().note == 'a",' * 200_000


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, any_limits):
    contents = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(900)],
        "short.csv": ["a", "b"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = text_files.read_lines(spark, str(tmp_path))
    rows = lines.join(text_files.list_files(spark, str(tmp_path)), "file_id").collect()
    for name, expected in contents.items():
        actual = sorted(
            (row.line_no, row.line) for row in rows if row.file_path.endswith(name)
        )
        assert actual == list(enumerate(expected, start=1))


def test_missing_source_path_raises(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_exports(spark, folder)


def test_feedback_log_round_trips(spark, folder):
    # The messages are synthetic test data.
    texts = ["works - mostly", "", "first line\n\nthird line", " größer 🙂 "]
    rows = [(at(day / 7), text) for day, text in enumerate(texts)]
    messages_df = create_local_df(spark, rows, "written_at timestamp, message string")
    append_feedback(messages_df, f"{folder}/feedback_log")
    assert_tables_equal(
        load_feedback_log(spark, folder).select("written_at", "message"), messages_df
    )
