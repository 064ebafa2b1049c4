"""Tests for ordering and join helpers that spread hot keys and large groups across tasks."""

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staygauge.core.joins import salted_cogroup, hash_salt, join_lookup, latest_per_key
from staygauge.core.ordering import running_totals, with_shuffle_index
from tests.support import assert_tables_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 1,000 rows, half of which have key 0."""
    return spark.range(1000).withColumn("key", F.expr("if(id % 2 = 0, 0, id % 31)"))


def test_running_totals_match_pandas_cumsum(spark, any_limits):
    rng = np.random.default_rng(1)
    values = np.r_[
        rng.normal(size=500), 0.5 + rng.random(300) * 1e-9, -math.inf, math.inf
    ]
    pdf = pd.DataFrame({"value": values, "n": rng.integers(9, size=len(values))})
    pdf["team"] = rng.choice(["hot", "hot", "cold"], len(pdf))
    actual = running_totals(spark.createDataFrame(pdf), ["team"], "value", ["n"])

    counts = pdf.sort_values("value").groupby("team").n
    expected = pdf.assign(n_upto=counts.cumsum(), n_all=counts.transform("sum"))
    assert_tables_equal(
        actual.select(*expected.columns), pa.Table.from_pandas(expected)
    )


def test_running_totals_partition_large_groups_by_range(skewed, tiny_limits):
    plan = get_physical_plan(
        running_totals(skewed.withColumn("n", F.lit(1)), ["key"], "id", ["n"])
    )
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and all("_band" in line for line in windows)


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_shuffle_index_follows_md5_order(skewed, n_partitions):
    indexed_df = with_shuffle_index(skewed.repartition(n_partitions), ["id"], seed=3)
    expected = sorted(
        range(1000), key=lambda n: hashlib.md5(f"{n}:3".encode()).hexdigest()
    )
    assert dict(indexed_df.select("shuffle_no", "id").collect()) == dict(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, skewed, how, any_limits):
    lookup_df = spark.range(20).selectExpr("id as key", "id * id as square")
    joined_df = join_lookup(skewed, lookup_df, ["key"], hash_salt("id"), how)
    assert_tables_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_lookup_above_threshold_is_not_broadcast(spark, skewed, tiny_limits):
    joined_df = join_lookup(
        skewed, spark.range(20).toDF("key"), ["key"], hash_salt("id")
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_salted_cogroup_splits_hot_key_into_small_groups(spark, skewed, tiny_limits):
    def count_group_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table({"n_rows": [len(left)], "n_companions": [len(right)]})

    right_df = spark.range(80).selectExpr("id div 2 as key")
    schema = "n_rows bigint, n_companions bigint"
    groups = salted_cogroup(
        skewed, right_df, "key", count_group_rows, schema, 1000, n_tasks=4
    ).toPandas()
    assert groups.n_rows.sum() == 1000
    assert groups.n_rows.max() < 80
    assert set(groups.n_companions) == {2}


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    latest_df = latest_per_key(skewed, ["key"], ["id"])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert_tables_equal(
        latest_df.select("key", "id"),
        skewed.groupBy("key").agg(F.max("id").alias("id")),
    )
