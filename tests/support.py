"""Test helpers for comparing results with each other and with reference SQL."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staygauge.core.frames import create_local_df
from staygauge.sources.catalog import SCHEMAS, table_path
from staygauge.sources.tables import Table

# Thresholds low enough that a few hundred rows exercise the code paths for very large tables.
TINY_LIMITS = {
    "spark.staygauge.groupRows": "40",
    "spark.staygauge.broadcastRows": "0",
    "spark.staygauge.cellRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unreadable(folder: Path) -> Iterator[None]:
    """Temporarily overwrite the Parquet files in ``folder`` with zeros so that reads fail."""
    original_contents = {
        path: path.read_bytes() for path in folder.rglob("part-*.parquet")
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def create_input_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_local_df(spark, rows, SCHEMAS[table_name])


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of an output table."""
    return Table(spark, path).read()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def compute_auc(labels, scores) -> float:
    """Compute ROC AUC over rows labelled 0 or 1, using average ranks for ties."""
    pdf = pd.DataFrame({"actual": np.asarray(labels), "p": np.asarray(scores)})
    pdf = pdf[pdf.actual.isin([0, 1])]
    positive_ranks = pdf.p.rank()[pdf.actual == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(pdf) - len(positive_ranks)
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _order(value):
    if isinstance(value, tuple):
        return tuple(map(_order, value))
    return (f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value),)


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        map(_normalize_value, table.to_pylist()), key=lambda row: repr(_order(row))
    )


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = map(sorted_rows, tables)
    differences = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert not differences, f"{len(differences)} rows differ, first: {differences[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
