"""Tests that shards are balanced, clustered by metadata and deterministic, with contiguous slots."""

import random
import zlib

import pytest

from staygauge.core.frames import create_local_df
from staygauge.llm import queries
from staygauge.llm.sharding import assign_shards, write_shards
from staygauge.llm.tables import load
from tests.llm.corpus import assert_no_python_udfs, collect_sorted
from tests.support import assert_tables_equal

POINT_SCHEMA = "doc_id bigint, text string, x double, y string"


def assert_contiguous_slots(sharded_pdf) -> None:
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def assert_balanced(sharded_pdf, n_shards: int, rel_tol: float) -> None:
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(n_shards))
    assert list(sizes) == pytest.approx([sizes.mean()] * n_shards, rel=rel_tol)


def test_tree_splits_widest_dimension_until_leaves_reach_target_size(spark):
    grid = [
        (32 * x + y, f"{x:02}{y:02}", x, 1000 * y) for x in range(32) for y in range(32)
    ]
    docs_df = create_local_df(spark, grid, "doc_id bigint, text string, x int, y int")
    sharded_df = assign_shards(docs_df, ["x", "y"], target_bytes=5 * 256)
    quadrants = [2 * (x >= 16) + (y >= 16_000) for _, _, x, y in grid]
    assert collect_sorted(sharded_df, "shard") == quadrants
    assert_no_python_udfs(sharded_df)


def test_uses_weighted_medians_and_splits_oversized_duplicate_group(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{n}" + "é" * rng.randrange(200), rng.expovariate(), "a")
        for n in range(2000)
    ]
    rows += [(n, "copy" * 50, 1.0, "b") for n in range(2000, 3000)]
    docs_df = create_local_df(spark, rows, POINT_SCHEMA)
    sharded_df = assign_shards(docs_df, ["x", "y"], n_shards=5)
    assert_balanced(sharded_df.toPandas(), 5, 0.03)
    assert_contiguous_slots(sharded_df.toPandas())
    assert_tables_equal(
        assign_shards(docs_df.repartition(7), ["x", "y"], n_shards=5), sharded_df
    )


def test_duplicate_texts_share_shard_regardless_of_metadata(spark):
    rows = [(n, f"text {n % 401}", float(n), f"source {n % 7}") for n in range(1500)]
    sharded_pdf = assign_shards(
        create_local_df(spark, rows, POINT_SCHEMA), ["x", "y"], n_shards=4
    ).toPandas()
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
    assert_balanced(sharded_pdf, 4, 0.03)


def test_assigns_and_writes_all_edge_case_rows(spark, folder):
    rows = [
        (None, None, None, None),
        *[(1, "", float("nan"), "")] * 3,
        (1, "é", -1e308, "a"),
    ]
    rows += [(2, "long " * 200_000, float("inf"), None)]
    sharded_df = assign_shards(
        create_local_df(spark, rows, POINT_SCHEMA), ["x", "y"], n_shards=8
    )
    assert collect_sorted(sharded_df, "size") == [1, 1, 1, 3, 1_000_001, 1]
    assert_contiguous_slots(sharded_df.toPandas())
    write_shards(sharded_df, folder)
    assert_tables_equal(
        spark.read.parquet(folder).select(sharded_df.columns), sharded_df
    )


def test_shard_layout_has_eight_balanced_shards(spark, medium_dir):
    layout_df = queries.shard_layout(spark, medium_dir)
    texts = [
        text.encode()
        for text in collect_sorted(load(spark, medium_dir, "documents"), "text")
    ]
    expected = [(len(text) + 1, zlib.crc32(text), "bytes", None) for text in texts]
    assert (
        collect_sorted(layout_df, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced(layout_df.toPandas(), 8, 0.06)
    assert_contiguous_slots(layout_df.toPandas())
