"""Input tables for the corpus queries.

- ``documents``: doc_id, text, lang, source, n_chars
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from staygauge.core.storage import get_size_bytes
from staygauge.sources.catalog import table_path

_MIN_BYTES_PER_TASK = 1 << 18
_SMALL_TABLE_BYTES = 64 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it for parallelism if it is small and has too few files."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    size_bytes = get_size_bytes(spark, path)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if size_bytes <= _SMALL_TABLE_BYTES and len(df.inputFiles()) < n_partitions:
        return df.repartition(n_partitions)
    return df
