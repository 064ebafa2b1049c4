"""Tests for efficient synthetic row generation during oversampling."""

from staygauge.operators import balancing
from tests.support import assert_tables_equal, configured, get_physical_plan


def test_interpolation_is_unrolled_and_matches_zip_with_fallback(spark, monkeypatch):
    examples_df = spark.range(600).selectExpr(
        "id as rownumber", "array(sin(id), sqrt(id)) as inputs", "int(id < 4) as exited"
    )
    with configured(spark, {"spark.staygauge.broadcastRows": "0"}):
        unrolled_df = balancing.oversample(examples_df, 2)
    assert "zip_with" not in get_physical_plan(unrolled_df)
    monkeypatch.setattr(balancing, "_MOST_SPELLED_OUT", 0)
    assert_tables_equal(unrolled_df, balancing.oversample(examples_df, 2))
