"""Helpers for streaming queries that write micro-batches to idempotent sinks.

Spark replays the last batch on restart. Every sink here deduplicates by key, so replays, retries
and data that is months late are handled the same way, without a watermark or unbounded state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staygauge.sources.catalog import SCHEMAS

# Each micro-batch writes new files, so space out triggers to limit the file count.
_BATCH_INTERVAL = "30 seconds"


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, max_files: int = 1000
) -> DataFrame:
    """Stream Parquet files arriving in ``folder``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame], None],
    drain: bool,
) -> StreamingQuery:
    """Start or resume the query checkpointed under ``folder``.

    If ``drain`` is true, the query stops after processing all available data.
    """
    trigger = {"availableNow": True} if drain else {"processingTime": _BATCH_INTERVAL}
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: process_batch(batch)
    ).trigger(**trigger)
    return writer.option("checkpointLocation", f"{folder}/stream_checkpoint").start()
