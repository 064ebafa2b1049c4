"""Helpers for creating small DataFrames and tuning query plans without changing their results."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so its plan needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_optimization_barrier(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so the columns are evaluated only at this point in the plan.

    Catalyst would otherwise inline an expensive expression into every downstream filter using it.
    The barrier also starts a new codegen method, keeping each method small enough to compile.
    """
    return df.selectExpr("inline(array(struct(*)))")


def ensure_min_partitions(df: DataFrame, *row_keys: str) -> DataFrame:
    """Repartition up to the default parallelism if needed, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *row_keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
