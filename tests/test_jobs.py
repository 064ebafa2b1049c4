"""Tests for batch job outputs and idempotent reruns."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staygauge.core import storage
from staygauge.models.bundle import Bundle
from staygauge.plans import ingestion, logs, masters, serving, validation
from staygauge.queries import serving as serving_queries
from staygauge.schema import DECLARED_COLUMNS, FEATURES
from staygauge.sources.catalog import load
from staygauge.sources.prediction_log import read_predictions
from staygauge.sources.tables import Table
from staygauge.sources.text_files import read_lines
from tests.odd_rows import (
    CUSTOMER,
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


@pytest.fixture
def exports(spark):
    # The invalid records are synthetic test data.
    mixed_lines = [export_line(), export_line(age=""), export_line(age="old"), "1,2"]
    rows = [
        *make_file_rows(
            1, [EXPORT_HEADER, *[export_line(age=age) for age in range(20, 24)]]
        ),
        *make_file_rows(2, [EXPORT_HEADER, *mixed_lines]),
        *make_file_rows(3, [EXPORT_HEADER.replace("Tenure", "Age"), export_line()]),
    ]
    return create_input_df(spark, "export_lines", rows + rows[:2])


def customers(spark, ages):
    rows = [CUSTOMER | {"rownumber": i, "age": age} for i, age in enumerate(ages)]
    return create_input_df(spark, "train_customers", rows)


def test_ingestion_accounts_for_every_record(exports, folder):
    for _ in range(2):
        outputs = ingestion.ingest(exports, folder)
    assert outputs.cleaned.read().count() == 6
    assert sorted_rows(outputs.set_sizes.read()) == [("test", 2), ("train", 4)]
    assert (Path(outputs.sets.location) / "split=test").is_dir()
    assert sorted_rows(outputs.refused_files.read()) == [(3, ("tenure",), ("age",))]
    assert sorted_rows(outputs.quarantine.read()) == [
        (2, 4, export_line(age="old"), ("age:type",)),
        (2, 5, "1,2", ("malformed",)),
        (3, 2, export_line(), ("header",)),
    ]


def test_every_record_is_either_clean_or_quarantined(spark, exports, folder):
    verdicts_df = ingestion.route_records(exports, folder)
    for table, verdict in (("clean", "valid"), ("quarantine", "invalid")):
        expected = verdicts_df.filter(F.col("verdict") == verdict).select(
            "file_id", "line_no"
        )
        assert_tables_equal(
            read(spark, f"{folder}/{table}").select("file_id", "line_no"), expected
        )


def test_files_are_routed_by_validation_result(spark, exports, folder):
    ingestion.route_files(exports, folder)
    routed_df = read(spark, f"{folder}/files")
    assert_tables_equal(routed_df.drop("verdict"), exports.distinct())
    assert sorted_rows(
        routed_df.filter("verdict = 'valid'").select("file_id").distinct()
    ) == [(1,)]
    status_df = read(spark, f"{folder}/status").select("file_id", F.size("messages"))
    assert sorted_rows(status_df) == [(1, 0), (2, 2), (3, 1)]


def test_datasets_without_drift_or_nulls_pass_validation(spark, folder):
    train_df = customers(spark, range(40))
    test_df = customers(spark, range(1, 41))
    assert validation.validate(train_df, test_df, folder).passed
    assert read(spark, f"{folder}/valid/train").count() == 40
    assert not Table(spark, f"{folder}/invalid/train").exists()


def test_drift_invalidates_both_datasets_without_reporting_defects(spark, folder):
    train_df = customers(spark, range(40))
    test_df = customers(spark, range(30, 70))
    validation.validate(train_df, train_df, folder)
    result = validation.validate(train_df, test_df, folder)
    assert (result.passed, result.defects) == (False, [])
    assert read(spark, f"{folder}/invalid/test").count() == 40
    assert read(spark, f"{folder}/valid/test").isEmpty()
    assert (
        read(spark, f"{folder}/drift_report").filter("drifted").first().column_name
        == "age"
    )
    assert (
        "age"
        in read(spark, f"{folder}/status")
        .filter("check_name = 'drift'")
        .first()
        .message
    )


def test_schema_mismatches_and_missing_values_fail_validation(spark, folder):
    train_df = customers(spark, [30, None]).withColumnRenamed("tenure", "years")
    test_df = customers(spark, [30]).withColumn("surname", F.lit("Quill"))
    failed = [
        check
        for check in validation.validate(train_df, test_df, folder).checks
        if not check.ok
    ]
    assert {(check.dataset, check.check_name): check.offenders for check in failed} == {
        ("train", "required_columns"): ("tenure",),
        ("train", "missing_values"): ("age",),
        ("test", "column_count"): (),
        ("both", "overall"): (),
    }


def test_validation_uses_missing_ratio_from_schema_file(spark, folder, tmp_path):
    train_df = customers(spark, [None, *range(49)])
    test_df = customers(spark, range(50))
    schema_path = tmp_path / "schema.json"
    with pytest.raises(FileNotFoundError):
        validation.validate(train_df, test_df, folder, str(schema_path))
    for ratio, passes in ((0.02, True), (0.019, False)):
        schema_path.write_text(
            json.dumps({"columns": DECLARED_COLUMNS, "max_missing_ratio": ratio})
        )
        assert (
            validation.validate(train_df, test_df, folder, str(schema_path)).passed
            == passes
        )


@pytest.mark.parametrize(
    "content", ["", "{", "[]", '{"columns": "age"}', '{"columns": [], "x": 1}']
)
def test_invalid_schema_file_raises(spark, tmp_path, content):
    (tmp_path / "schema.json").write_text(content)
    with pytest.raises(ValueError, match="cannot be used"):
        validation.Rules.read(spark, str(tmp_path / "schema.json"))


def test_saved_schema_file_can_be_edited_in_place(spark, tmp_path):
    schema_path = tmp_path / "schema.json"
    validation.Rules().write(spark, str(schema_path))
    schema_path.write_text(schema_path.read_text().replace("0.05", "0.25"))
    assert validation.Rules.read(spark, str(schema_path)) == validation.Rules(
        drift_level=0.25
    )


def test_each_upload_has_one_result_file_and_receipt(spark, bundle, folder):
    first_batch = [
        *make_file_rows(
            1, [UPLOAD_HEADER, upload_line(), upload_line(age="x"), upload_line(age=70)]
        ),
        *make_file_rows(2, [UPLOAD_HEADER.replace("age,", ""), "1"]),
    ]
    second_batch = [
        *make_file_rows(3, [UPLOAD_HEADER]),
        *make_file_rows(4, [UPLOAD_HEADER, upload_line()]),
    ]
    for rows in (first_batch, second_batch, first_batch):
        serving.score_uploads(
            create_input_df(spark, "upload_lines", rows), bundle.scorer(0.0), folder
        )
    uploads = serving.ScoredUploads(spark, folder)

    result_dirs = dict(uploads.receipts().select("file_id", "result_folder").collect())
    for file_id, expected in {
        1: [("2", "1"), ("4", "1")],
        3: [],
        4: [("2", "1")],
    }.items():
        (result_file,) = Path(result_dirs[file_id]).glob("*.csv")
        header, *records = csv.reader(result_file.read_text().splitlines())
        assert header == ["line_no", *FEATURES, "churn_probability", "prediction"]
        assert [(record[0], record[-1]) for record in records] == expected
    assert sorted_rows(uploads.receipts().drop("result_folder")) == [
        (1, "accepted", (), 3, 2, 2),
        (2, "rejected", ("age",), 1, 0, 0),
        (3, "accepted", (), 0, 0, 0),
        (4, "accepted", (), 1, 1, 1),
    ]
    assert sorted_rows(uploads.results().select("file_id", "line_no")) == [
        (1, 2),
        (1, 4),
        (4, 2),
    ]
    quarantine_df = uploads.quarantine().select("file_id", "line")
    assert sorted_rows(quarantine_df) == [(1, upload_line(age="x")), (2, "1")]


def test_requests_and_forms_use_configured_threshold(spark, small_dir, folder):
    retuned_df = serving_queries.retune_serving_threshold(spark, small_dir, folder)
    assert (
        serving.load_threshold(spark, folder)
        == retuned_df.first().threshold_pct / 100
        != 0.3
    )
    log_df = (
        serving.prediction_log(spark, folder)
        .read()
        .withColumnRenamed("request_id", "item_id")
    )
    prediction_cols = ("channel", "item_id", "prediction")
    assert_tables_equal(
        log_df.select(*prediction_cols), retuned_df.select(*prediction_cols)
    )

    channels = {
        "api": serving_queries.score_api_requests,
        "form": serving_queries.score_form_posts,
    }
    for channel, query in channels.items():
        n_flagged = retuned_df.filter(
            f"channel = '{channel}' and prediction = 1"
        ).count()
        assert (
            query(spark, small_dir, folder).filter("prediction = 1").count()
            == n_flagged
        )
        assert query(spark, small_dir, threshold=0).filter("prediction = 0").isEmpty()


def test_scoring_requires_preprocessor_and_model(spark, bundle, folder):
    with pytest.raises(FileNotFoundError, match="saved_features"):
        Bundle.load(spark, folder)
    with pytest.raises(LookupError, match="boosted"):
        Bundle(bundle.preprocessor, {"tree": bundle.model("tree")}).scorer()


def test_predictions_are_logged_once_as_parseable_lines(spark, odd_dir, bundle, folder):
    requests_df = load(spark, odd_dir, "score_requests")
    posts_df = load(spark, odd_dir, "form_posts")
    for _ in range(2):
        api_df = serving.serve_requests(requests_df, bundle.scorer(), folder)
        form_df = serving.serve_forms(posts_df, bundle.scorer(), folder)
    log_df = serving.prediction_log(spark, folder).read()
    assert log_df.count() == api_df.dropna().count() + form_df.dropna().count()
    rejected_df = spark.read.parquet(f"{folder}/refused_posts").select(
        "post_id", "bad_fields"
    )
    assert_tables_equal(
        rejected_df,
        form_df.filter("prediction is null").select("post_id", "bad_fields"),
    )

    lines_df = log_df.selectExpr(
        "xxhash64(channel) as file_id", "request_id as line_no", "line"
    )
    entry_cols = ("input", "prediction", "churn_probability")
    parsed_df = read_predictions(lines_df).selectExpr(
        "predicted_at as sent_at", *entry_cols
    )
    assert_tables_equal(parsed_df, log_df.select("sent_at", *entry_cols))


def test_log_loading_is_idempotent(spark, odd_dir, folder):
    for _ in range(2):
        predictions_df = logs.load_predictions(
            load(spark, odd_dir, "prediction_log"), folder
        )
        messages_df = logs.load_feedback(
            load(spark, odd_dir, "feedback_log"), f"{folder}/feedback"
        )
    assert_tables_equal(
        spark.read.parquet(f"{folder}/predictions").drop("month", "day"), predictions_df
    )
    assert_tables_equal(
        logs.feedback_table(spark, f"{folder}/feedback").read(), messages_df
    )
    assert (
        spark.read.parquet(f"{folder}/feedback/messages/v*").count()
        == messages_df.count()
    )
    assert (Path(folder) / "predictions" / "day=2025-01-31").is_dir()
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert quarantine_df.filter(F.col("line").endswith(" and more")).count() == 1


def test_log_rotation_does_not_duplicate_predictions(
    spark, small_dir, folder, tmp_path
):
    source_df = load(spark, small_dir, "prediction_log")
    valid_df = (
        source_df.join(read_predictions(source_df), ["file_id", "line_no"])
        .select("line")
        .distinct()
    )
    entries = [f"{row.line}\n" for row in valid_df.orderBy("line").take(6)]
    log_path = tmp_path / "prediction_log" / "service.log"
    log_path.parent.mkdir()

    log_path.write_text("".join(["\n", *entries[:3]]))
    logs.load_predictions(load(spark, str(tmp_path), "prediction_log"), folder)
    log_path.with_suffix(".log.1").write_text("".join(["\n", *entries[:4]]))
    log_path.write_text("".join(["\n", *entries[4:]]))
    loaded_df = logs.load_predictions(
        load(spark, str(tmp_path), "prediction_log"), folder
    )
    assert loaded_df.count() == 6
    assert_tables_equal(
        spark.read.parquet(f"{folder}/predictions").drop("month", "day"), loaded_df
    )


def test_overwritten_file_is_treated_as_new_upload(spark, bundle, folder, tmp_path):
    for age in (30, 60):
        (tmp_path / "upload.csv").write_text(f"{UPLOAD_HEADER}\n{upload_line(age=age)}")
        serving.score_uploads(
            read_lines(spark, f"{tmp_path}/upload.csv"), bundle.scorer(), folder
        )
    ages_df = serving.ScoredUploads(spark, folder).results().select("age")
    assert sorted_rows(ages_df) == [(30.0,), (60.0,)]


def test_late_feedback_lines_update_stored_messages(spark, folder):
    # The messages are synthetic test data.
    texts = [
        "2025-01-02T10:00:00 - one",
        "one more",
        "2025-03-04T11:00:00 - two",
        "two more",
    ]
    for line_nos in ([1, 4], [3], [2, 3]):
        lines = [(7, line_no, texts[line_no - 1]) for line_no in line_nos]
        logs.load_feedback(create_input_df(spark, "feedback_log", lines), folder)
    stored_df = (
        logs.feedback_table(spark, folder)
        .read()
        .select("line_no", "message", "n_lines")
    )
    assert sorted_rows(stored_df) == [(1, "one\none more", 2), (3, "two\ntwo more", 2)]


def test_late_or_duplicate_batch_does_not_overwrite_newer_record(spark, folder):
    newer = make_file_rows(
        1, [EXPORT_HEADER, export_line("7", age=41, tenure="")], days=90
    )
    older = make_file_rows(
        2, [EXPORT_HEADER, export_line("07", age=40), export_line("8")], days=1
    )
    master = masters.customer_master(spark, folder)
    for batch in (newer, older, older, newer):
        master.merge(
            masters.customer_records(create_input_df(spark, "export_lines", batch))
        )
    actual = master.read().select(
        "customerid", "age", "tenure", "file_id", "n_versions"
    )
    assert sorted_rows(actual) == [(7, 41, None, 1, 2), (8, 40, 3, 2, 1)]


def test_single_customer_merge_does_not_read_or_rewrite_other_customers(
    spark, bundle, folder
):
    table = masters.latest_scores(spark, folder)

    def merge_requests(*requests):
        batch_df = create_input_df(spark, "score_requests", requests)
        table.merge(masters.customer_scores(batch_df, bundle.scorer()))

    merge_requests(*[make_request(i) | {"customerid": i} for i in range(50)])
    with unreadable(Path(folder, "latest")):
        merge_requests(make_request(99, days=3) | {"customerid": 7})
    assert spark.read.parquet(f"{folder}/latest/v00000002").count() == 1
    assert table.read().count() == 50
    updated_df = (
        table.read().filter("n_requests > 1").select("customerid", "request_id")
    )
    assert sorted_rows(updated_df) == [(7, 99)]


def test_interrupted_merge_can_be_retried(spark, bundle, folder, monkeypatch):
    table = masters.latest_scores(spark, folder)

    def merge_requests(*requests):
        batch_df = create_input_df(spark, "score_requests", requests)
        table.merge(masters.customer_scores(batch_df, bundle.scorer()))

    def fail_before_commit(session, location, content, write_note=storage.write_note):
        if (
            Path(location).parent.parent == Path(folder, "latest")
            and "finished" in location
        ):
            raise OSError("stopped")
        write_note(session, location, content)

    merge_requests(make_request(2, days=5))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_note", fail_before_commit)
        merge_requests(make_request(1), make_request(3, days=4))
    assert sorted_rows(table.read().select("request_id", "n_requests")) == [(2, 1)]
    merge_requests(make_request(1), make_request(3, days=4), make_request(2, days=5))
    assert sorted_rows(table.read().select("request_id", "n_requests")) == [(2, 3)]
