"""Read directories of CSV or log files as numbered lines, the input format of all text jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staygauge.core.joins import join_lookup
from staygauge.core.storage import materialize
from staygauge.sources.csv_lines import LINE_KEY, stretch

_TIMESTAMP_PREFIX_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
        "file_id"
    )


def _with_file_metadata(text_df: DataFrame, time_column: str) -> DataFrame:
    return text_df.select(
        _file_id(),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias(time_column),
        F.col("value").alias("line"),
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` column. The input must come directly from a file scan.

    Spark splits a large file into blocks and reads each block in order. The line number is the
    position within the block plus the line count of all preceding blocks, which avoids
    processing a whole file in a single task.
    """
    block_keys = ["file_id", "block_start"]
    indexed_df = materialize(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    block_stats = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.max("position").alias("last")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (cumulative_count - F.col("last")).alias("shift")
    )
    return join_lookup(indexed_df, offsets, block_keys, piece=F.lit(0)).select(
        "file_id",
        (F.col("position") + F.col("shift")).alias("line_no"),
        *[name for name in text_df.columns if name not in block_keys],
    )


def read_lines(
    spark: SparkSession, path: str, time_column: str = "delivered_at"
) -> DataFrame:
    """Read the files at ``path`` as numbered lines. Raise an error if the path does not exist.

    ``time_column`` holds the file's modification time. ``file_id`` is a hash of the path and that
    time, so an overwritten file counts as a new delivery. For logs, see ``read_log_lines``.
    """
    return add_line_numbers(_with_file_metadata(spark.read.text(path), time_column))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as numbered lines, with IDs that are stable across appends and log rotation.

    ``file_id`` is a hash of the file's first timestamped line. Files without a timestamped line
    have no log entries yet and are skipped.
    """
    lines = read_lines(spark, path).select(*LINE_KEY, "line")
    first_entry_hash = F.xxhash64(F.min(F.struct("line_no", "line"))).alias("log_id")
    log_ids = (
        lines.filter(F.col("line").rlike(_TIMESTAMP_PREFIX_PATTERN))
        .groupBy("file_id")
        .agg(first_entry_hash)
    )
    joined_df = join_lookup(lines, log_ids, ["file_id"], stretch(lines))
    return joined_df.select(F.col("log_id").alias("file_id"), "line_no", "line")


def read_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return ``read_lines`` and ``list_files`` results keyed by a hash of file name and content.

    Dataset splits are assigned by ID, so this keeps them reproducible when the files are copied
    to another location.
    """
    lines = read_lines(spark, path)
    content_hash = F.bit_xor(F.xxhash64("line_no", "line")).alias("content")
    files = list_files(spark, path).join(
        lines.groupBy("file_id").agg(content_hash), "file_id", "left"
    )
    export_id = F.xxhash64(F.substring_index("file_path", "/", -1), "content")
    files = materialize(files.withColumn("export_id", export_id))
    joined_df = join_lookup(
        lines, files.select("file_id", "export_id"), ["file_id"], stretch(lines)
    )
    return (
        joined_df.withColumn("file_id", F.col("export_id")).select(lines.columns),
        files.select(F.col("export_id").alias("file_id"), "file_path"),
    )


def read_line_stream(
    spark: SparkSession, folder: str, time_column: str = "delivered_at"
) -> DataFrame:
    """Stream lines from files arriving in ``folder``. Apply ``add_line_numbers`` to each batch."""
    return _with_file_metadata(spark.readStream.text(folder), time_column)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id`` and ``file_path`` for each file at ``path``, for lineage tracking."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(_file_id(), "_metadata.file_path")
