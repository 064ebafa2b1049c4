"""Tests for resumable data preparation and end-to-end training via the library and CLI."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from staygauge import cli
from staygauge.plans.preparation import PreparationRun, InvalidTrainingDataError
from staygauge.plans.serving import ScoredUploads
from staygauge.sources.catalog import load
from staygauge.sources.tables import Table
from staygauge.sources.text_files import read_exports
from tests.odd_rows import EXPORT_HEADER, export_line, make_file_rows
from tests.support import read, sorted_rows, create_input_df


@pytest.fixture
def exports(spark, odd_dir):
    return load(spark, odd_dir, "export_lines")


def test_resume_reruns_ingestion_when_input_changes(exports, folder):
    first_ingest_dir = PreparationRun(exports, folder).ingest()
    changed_df = exports.withColumn("line", F.regexp_replace("line", "600", "601"))
    assert PreparationRun(changed_df, folder, resume=True).ingest() != first_ingest_dir


def test_missing_values_abort_preparation(spark, exports, folder):
    preparation = PreparationRun(exports, folder)
    ingest_dir = preparation.ingest()
    splits_table = Table(spark, f"{ingest_dir}/sets")
    splits_table.replace(
        splits_table.read().withColumn("age", F.nullif("age", F.lit(70)))
    )
    with pytest.raises(InvalidTrainingDataError, match="missing values in age"):
        preparation.validate(ingest_dir)
    assert preparation.outcomes == {"ingest": "ran", "validate": "stopped"}
    assert (
        not read(spark, f"{preparation.folders['validate']}/status")
        .filter("not ok")
        .isEmpty()
    )


def test_preparation_by_customer_keeps_latest_records_including_nulls(spark, folder):
    older = [export_line("1", age=30), export_line("2"), export_line("3", age=50)]
    newer = [export_line("01", age=""), export_line("2", exited="")]
    newer += [export_line("x"), export_line("")]
    rows = [
        *make_file_rows(2, [EXPORT_HEADER, *older]),
        *make_file_rows(1, [EXPORT_HEADER, *newer], days=9),
    ]
    preparation = PreparationRun(
        create_input_df(spark, "export_lines", rows), folder, by_customer=True
    )
    preparation.run()
    ingest_dir = preparation.folders["ingest"]
    valid_df = read(spark, f"{ingest_dir}/sets").select("customerid", "age")
    assert sorted_rows(valid_df) == [(1, None), (3, 50)]
    quarantine_df = read(spark, f"{ingest_dir}/quarantine").select(
        "line_no", "violations"
    )
    assert sorted_rows(quarantine_df) == [
        (4, ("customerid:type",)),
        (5, ("customerid:type",)),
    ]


def run_command(capsys, *args) -> str:
    assert cli.main(list(map(str, args))) == 0
    return capsys.readouterr().out
