"""Tests for output tables and shared storage."""

import re
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staygauge.core import storage
from staygauge.core.frames import create_local_df
from staygauge.sources.tables import LayeredTable, LogTable, Table
from tests.odd_rows import at
from tests.support import assert_tables_equal, get_physical_plan, sorted_rows


def events(spark, *rows):
    return create_local_df(spark, rows, "id bigint, at timestamp, note string")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_table_replace_is_idempotent(spark, folder, file_format):
    table = Table(spark, folder)
    df = events(spark, (1, at(0.5), 'a, "b"'), (2, at(1), None))
    for _ in range(2):
        table.replace(df, file_format=file_format)
    assert_tables_equal(table.read(), df)


def test_failed_write_preserves_previous_version(spark, folder):
    table = Table(spark, folder).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(3).select(F.raise_error("stopped").cast("bigint").alias("id"))
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).read().count() == 5


def test_uncommitted_table_cannot_be_read(spark, folder):
    spark.range(3).write.parquet(f"{folder}/v00000001")
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_empty_partitioned_table_preserves_schema(spark, folder):
    table = Table(spark, folder).replace(events(spark), partition_by=["note"])
    assert table.read().columns == ["id", "at", "note"]


def test_upsert_replaces_all_rows_for_given_keys(spark, folder):
    table = Table(spark, folder).replace(
        events(spark, *[(n // 2, at(0), "old") for n in range(5)])
    )
    table.upsert(events(spark, (0, at(0), "new")), keys=spark.range(2))
    assert sorted_rows(table.read().drop("at")) == [(0, "new"), (2, "old")]


def test_compaction_merges_small_layers_and_skips_large_layer(spark, folder):
    table = LayeredTable(spark, folder, ["id"])
    table.add(spark.range(50_000).withColumn("turn", F.lit(-1)))
    for batch_id in range(12):
        table.add(
            create_local_df(spark, [(batch_id % 3, batch_id)], "id bigint, turn int")
        )
    layers = table.notes["layers"]
    assert layers[0] == "v00000001" and len(layers) < 8
    assert table.read().count() == 50_000
    assert sorted_rows(table.read(among=spark.range(4))) == [
        (0, 9),
        (1, 10),
        (2, 11),
        (3, -1),
    ]


def test_log_append_deduplicates_keys_including_late_arrivals(
    spark, folder, any_limits
):
    log = LogTable(spark, folder, ["id"], "at")
    rows = [(n, at(20 * n), "x") for n in range(6)]
    for batch in ([], rows[2:], rows[:4], rows):
        log.append_new(events(spark, *batch))
    assert_tables_equal(log.read(), events(spark, *rows))


def test_orphaned_files_from_aborted_append_are_not_committed(spark, folder):
    log = LogTable(spark, folder, ["id"], "at")
    df = events(spark, (1, at(0), "x"))
    orphaned_task_dir = (
        f"{folder}/_temporary/0/task_20250101_0001_m_000000/month=2025-01-01"
    )
    df.write.parquet(orphaned_task_dir)
    log.append_new(df)
    assert_tables_equal(log.read(), df)


@pytest.mark.parametrize(
    ("period", "subfolder", "pruning"),
    [
        ("day", "day=2025-01-02", r"PartitionFilters: .*= 2025-01-02"),
        ("month", "month=2025-01-01", r"PushedFilters: .*EqualTo\(day,2025-01-02\)"),
    ],
)
def test_log_scan_is_pruned_to_batch_dates(spark, folder, period, subfolder, pruning):
    log = LogTable(spark, folder, ["id"], "at", period)
    log.append_new(events(spark, (1, at(0), "x"), (2, at(1.9), "x")))
    assert Path(folder, subfolder).is_dir()
    assert re.search(
        pruning, get_physical_plan(log.unseen(events(spark, (3, at(1), "x"))))
    )


def test_shared_dir_is_read_from_session_config(spark, tmp_path):
    storage.get_shared_dir(spark)
    session = Mock(sparkContext=spark.sparkContext)
    session.conf.get.return_value = str(tmp_path)
    assert storage.new_temp_path(session, "job").startswith(str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_dir_is_required_outside_local_mode(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    if master == "yarn":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_shared_dir(session)
    else:
        storage.get_shared_dir(session)
    assert session.sparkContext.setCheckpointDir.called == (master != "yarn")


def test_scratch_folder_removes_only_its_own_directory(spark):
    with storage.scratch_folder(spark, "outer") as outer:
        with storage.scratch_folder(spark, "inner") as inner:
            storage.write_note(spark, f"{inner}/note.json", {})
        assert storage.exists(spark, outer) and not storage.exists(spark, inner)


def test_materialization_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    materialized_df = storage.materialize_and_clean_shuffle(
        spark.range(10_000).groupBy(F.col("id") % 100).count()
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert len(materialized_df.collect()) == 100
