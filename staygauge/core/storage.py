"""Shared cluster storage, checkpointing, and file utilities for any Hadoop file system."""

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()
# Paths of the checkpoints created in the innermost ``temporary_results`` block.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_results", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="staygauge-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/staygauge/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = new_temp_path(spark, purpose)
    file_system, path = _get_fs_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Track the checkpoints this thread materializes in the block and delete them on exit.

    Each materialization also cleans up its shuffle files. Write out any results needed later.
    """
    checkpoint_paths: list[str] = []
    token = _TEMPORARY.set(checkpoint_paths)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for checkpoint in checkpoint_paths:
            file_system, path = _get_fs_and_path(spark, checkpoint)
            file_system.delete(path, True)


def _checkpoint(df: DataFrame) -> DataFrame:
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_paths := _TEMPORARY.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    return (
        _checkpoint(df)
        if _TEMPORARY.get() is None
        else materialize_and_clean_shuffle(df)
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and have Spark delete its shuffle files on completion.

    This limits a multi-step job's peak scratch disk usage to that of its largest step.
    """
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # A query plan captures the setting at creation time.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return _checkpoint(cleanup_enabled_df)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily yield the file or directory names that match a glob, in descending order."""
    file_system, path = _get_fs_and_path(spark, pattern)
    for status in reversed(file_system.globStatus(path) or []):
        yield status.getPath().getName()


def write_note(spark: SparkSession, location: str, content: dict) -> None:
    """Atomically create a small JSON metadata file."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {location}")


def read_metadata(spark: SparkSession, location: str) -> dict | None:
    """Read a JSON file written by ``write_note``, or return ``None`` if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    if file_system.getUri().getScheme() == "file":
        # Bypass local checksum verification, which would reject manually edited files.
        file_system = file_system.getRawFileSystem()
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
