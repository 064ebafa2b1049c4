"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from staygauge.functions.values import is_complete
from staygauge.models.scoring import hourly_counts
from staygauge.plans import ingestion, serving
from staygauge.sources import text_files
from staygauge.sources.catalog import load, load_requests
from staygauge.streaming import micro_batches
from staygauge.streaming.csv_files import ExportStream, UploadStream
from staygauge.streaming.requests import HourlyRiskStream
from tests.odd_rows import (
    EXPORT_HEADER,
    UPLOAD_HEADER,
    export_line,
    make_file_rows,
    make_request,
    upload_line,
)
from tests.support import (
    assert_tables_equal,
    read,
    sorted_rows,
    create_input_df,
    unreadable,
)


def run_batches_with_restarts(job, data_dir: str, table: str, *conditions: str) -> None:
    """Append each filtered batch and restart the job. The last batch fails once before commit."""
    landing_dir = f"{job.folder}-landing"

    def process_and_fail(batch_df):
        job.process(batch_df)
        raise OSError("stopped")

    for condition in conditions:
        load(job.spark, data_dir, table).filter(condition).write.parquet(
            landing_dir, mode="append"
        )
        stream_df = micro_batches.read_table_stream(job.spark, landing_dir, table)
        if condition == conditions[-1]:
            with pytest.raises(StreamingQueryException, match="stopped"):
                micro_batches.start(
                    stream_df, job.folder, process_and_fail, True
                ).awaitTermination()
        job.start(stream_df, drain=True).awaitTermination()


def test_requests_are_logged_and_counted_exactly_once(spark, odd_dir, bundle, folder):
    job = HourlyRiskStream(spark, folder, bundle.scorer())
    run_batches_with_restarts(
        job,
        odd_dir,
        "score_requests",
        "request_id between 2 and 20",
        "request_id != 10",
    )

    requests_df = load_requests(spark, odd_dir)
    scored_df = bundle.scorer().score(requests_df.filter(is_complete()))
    log_cols = ("request_id", "sent_at", "churn_probability", "prediction", "risk_tier")
    assert_tables_equal(
        job.log.read().select(*log_cols, "input.age"),
        scored_df.select(*log_cols, "age"),
    )
    assert_tables_equal(job.incomplete.read(), requests_df.filter(~is_complete()))
    assert_tables_equal(job.counts.read(), hourly_counts(scored_df))


def test_single_hour_batch_does_not_read_or_rewrite_other_hours(spark, bundle, folder):
    job = HourlyRiskStream(spark, folder, bundle.scorer())
    job.process(
        create_input_df(
            spark, "score_requests", [make_request(n, days=n) for n in range(5)]
        )
    )
    with unreadable(Path(folder)):
        job.process(
            create_input_df(spark, "score_requests", [make_request(9, days=60)])
        )
    assert spark.read.parquet(f"{job.counts.path}/v00000002").count() == 1
    assert job.counts.read().count() == 6


def test_export_batch_does_not_read_records_from_other_days(spark, folder):
    job = ExportStream(spark, folder)
    lines = [EXPORT_HEADER, export_line(), "cut short"]
    job.process(create_input_df(spark, "export_lines", make_file_rows(1, lines)))
    with unreadable(Path(folder, "accepted")), unreadable(Path(folder, "rejected")):
        job.process(
            create_input_df(spark, "export_lines", make_file_rows(2, lines, days=60))
        )
    file_stats_df = job.tally.read().select("file_id", "n_valid", "n_invalid")
    assert sorted_rows(file_stats_df) == [(1, 1, 1), (2, 1, 1)]


def test_upload_records_are_buffered_until_header_arrives(
    spark, odd_dir, bundle, folder
):
    job = UploadStream(spark, folder, bundle.scorer())
    run_batches_with_restarts(
        job,
        odd_dir,
        "upload_lines",
        "line_no between 2 and 20",
        "line_no < 5",
        "line_no > 9",
    )

    lines_df = load(spark, odd_dir, "upload_lines")
    expected = serving.score_uploads(lines_df, bundle.scorer(), f"{folder}-batch")
    assert_tables_equal(job.accepted.read().select(*expected.columns), expected)
    receipts_df = serving.ScoredUploads(spark, f"{folder}-batch").receipts()
    rejected_df = receipts_df.filter("status = 'rejected'")
    assert_tables_equal(
        job.refused_files.read().select("file_id"), rejected_df.select("file_id")
    )


def test_export_stream_counts_match_batch(spark, odd_dir, folder):
    job = ExportStream(spark, folder)
    run_batches_with_restarts(
        job,
        odd_dir,
        "export_lines",
        "line_no between 2 and 20",
        "line_no < 5",
        "line_no > 9",
    )

    verdicts_df = ingestion.route_records(
        load(spark, odd_dir, "export_lines"), f"{folder}-batch"
    )
    clean_df, quarantine_df = (
        read(spark, f"{folder}-batch/{name}") for name in ("clean", "quarantine")
    )
    assert_tables_equal(job.accepted.read().drop("delivered_at"), clean_df)
    assert_tables_equal(job.quarantine.read().drop("delivered_at"), quarantine_df)
    assert sorted_rows(job.headless.read().select("file_id").distinct()) == [(2,)]
    file_stats_df = job.tally.read()
    assert (
        sum(row.n_invalid for row in file_stats_df.collect())
        == job.quarantine.read().count()
    )
    counts_df = (
        verdicts_df.groupBy("file_id")
        .pivot("verdict", ["valid", "invalid"])
        .count()
        .fillna(0)
    )
    actual = file_stats_df.selectExpr(
        "file_id", "n_valid as valid", "n_invalid as invalid"
    )
    assert sorted_rows(actual) == sorted([*sorted_rows(counts_df), (4, 0, 0)])
    valid_header_df = file_stats_df.filter("header_ok").select("file_id", "n_churners")
    assert sorted_rows(valid_header_df) == [(1, 1), (4, 0), (7, 0), (9, 0)]


def test_files_in_landing_directory_are_scored(spark, bundle, tmp_path, folder):
    landing_dir = Path(tmp_path, "drop")
    landing_dir.mkdir()
    job = UploadStream(spark, folder, bundle.scorer())
    # The first file is deliberately corrupt test data.
    files = {
        "a.csv": b'\xff\x00"\n\xfe',
        "b.csv": f"{UPLOAD_HEADER}\n{upload_line(age=55)}".encode(),
    }
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
        lines_df = text_files.read_line_stream(spark, str(landing_dir), job.time_column)
        job.start(lines_df, drain=True).awaitTermination()
    assert sorted_rows(job.accepted.read().select("line_no", "age")) == [(2, 55.0)]
    assert job.refused_files.read().count() == job.quarantine.read().count() == 1
