"""Shared fixtures: the Spark session and directories of input tables."""

import os
import shutil
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from staygauge.core.frames import create_local_df
from staygauge.models.bundle import Bundle
from staygauge.session import build_session
from staygauge.sources.catalog import SCHEMAS, table_path
from tests import odd_rows
from tests.support import TINY_LIMITS, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    config = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(spark, request) -> Iterator[None]:
    with configured(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _write_tables(
    spark, output_dir: Path, source_dir: str, tables: Mapping[str, list]
) -> str:
    for name, schema in SCHEMAS.items():
        path = table_path(str(output_dir), name)
        if name.startswith("saved_"):
            shutil.copyfile(table_path(source_dir, name), path)
        else:
            pq.write_table(
                create_local_df(spark, tables.get(name, []), schema).toArrow(), path
            )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory) -> str:
    return _write_tables(
        spark, tmp_path_factory.mktemp("odd"), small_dir, odd_rows.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    return _write_tables(spark, tmp_path_factory.mktemp("empty"), small_dir, {})


@pytest.fixture
def tables_of(spark, small_dir, tmp_path_factory):
    """Return a factory that writes the given tables to a temporary directory.

    The ``saved_*`` tables are copied from ``small_dir``. Other unspecified tables are empty.
    """
    return lambda **tables: _write_tables(
        spark, tmp_path_factory.mktemp("given"), small_dir, tables
    )


@pytest.fixture(scope="session")
def bundle(spark, small_dir) -> Bundle:
    return Bundle.load(spark, small_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")
