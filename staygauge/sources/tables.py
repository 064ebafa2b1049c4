"""Output tables whose writes are safe to retry.

A ``Table`` is replaced by writing a new version folder alongside the old one, so a failed job
leaves the previous version readable, and a table can be rebuilt from its own rows.
A ``LayeredTable`` is upserted by key at a cost proportional to the batch. A ``LogTable`` is
append-only and skips rows whose keys already exist. None of them deletes any files.
"""

import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staygauge import settings
from staygauge.core import storage
from staygauge.core.joins import latest_per_key
from staygauge.functions.times import utc_day, utc_month
from staygauge.session import run_concurrently

_VERSION_DIGITS = 8
_COMPLETION_MARKER = "_finished.json"
_SCHEMA_FILE = "_schema.json"
_LAYERS_PER_COMPACTION = 8
_MAX_PUSHDOWN_KEYS = 100
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "escape": '"'},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


class Version(NamedTuple):
    """A committed version folder and its metadata."""

    path: str
    notes: dict


@dataclass(frozen=True)
class VersionedFolder:
    """Version folders ``v00000001``, ``v00000002``, ...; the latest committed one is current."""

    spark: SparkSession
    path: str

    def _numbers_backwards(self) -> Iterator[int]:
        names = storage.iter_names_descending(
            self.spark, f"{self.path}/v" + "[0-9]" * _VERSION_DIGITS
        )
        return (int(name[1:]) for name in names)

    def _folder(self, version_no: int) -> str:
        return f"{self.path}/v{version_no:0{_VERSION_DIGITS}d}"

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for folder in map(self._folder, self._numbers_backwards()):
            metadata = storage.read_metadata(
                self.spark, f"{folder}/{_COMPLETION_MARKER}"
            )
            if metadata is not None:
                yield Version(folder, metadata)

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.finished(), None)

    def next_folder(self) -> str:
        """Return the folder that ``publish`` will yield."""
        return self._folder(next(self._numbers_backwards(), 0) + 1)

    @contextmanager
    def publish(self, **metadata: object) -> Iterator[str]:
        """Yield the next version folder, and commit it if the block succeeds."""
        folder = self.next_folder()
        yield folder
        storage.write_note(self.spark, f"{folder}/{_COMPLETION_MARKER}", metadata)


@dataclass(frozen=True)
class Table:
    """A versioned table in which each write creates a full snapshot."""

    spark: SparkSession
    path: str

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _current(self) -> Version:
        version = self._versions.current()
        if version is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return version

    @property
    def location(self) -> str:
        """The folder with the current data files, for use by other tools."""
        return self._current().path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.current() is not None

    def read(self) -> DataFrame:
        """Read the current version. Partition columns come last."""
        path, metadata = self._current()
        return self._reader(metadata).load(path)

    def _reader(self, metadata: dict) -> DataFrameReader:
        reader = self.spark.read.format(metadata["format"]).options(
            **_FORMAT_OPTIONS[metadata["format"]]
        )
        return reader.schema(StructType.fromJson(metadata["schema"]))

    def read_alike(self, pattern: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Recursively read folders matching a glob in one scan with this table's format and schema.

        Each row includes its ``file_path``. Partition columns are null; the path has their values.
        """
        metadata = self._current().notes
        schema = StructType.fromJson(metadata["schema"])
        # CSV is read by position, so partition columns, which are not in the files, must come last.
        file_schema = StructType(
            sorted(schema, key=lambda field: field.name in partition_by)
        )
        reader = (
            self._reader(metadata)
            .schema(file_schema)
            .option("recursiveFileLookup", "true")
        )
        return reader.load(pattern).select(*schema.names, "_metadata.file_path")

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> "Table":
        """Replace the table's contents with ``rows``, written as Parquet, CSV or JSON."""
        writer = rows.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
        with self._versions.publish(
            format=file_format, schema=rows.schema.jsonValue()
        ) as folder:
            writer.partitionBy(*partition_by).save(folder)
        return self

    def upsert(
        self, rows: DataFrame, keys: DataFrame, file_format: str = "parquet"
    ) -> "Table":
        """Replace all existing rows that match ``keys`` with ``rows``."""
        if self.exists():
            unmatched = self.read().join(keys.distinct(), keys.columns, "left_anti")
            rows = rows.unionByName(unmatched).hint("rebalance")
        return self.replace(
            rows.sortWithinPartitions(*keys.columns), file_format=file_format
        )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> Table:
    """Create or replace the table at ``path`` with ``rows``."""
    return Table(rows.sparkSession, path).replace(rows, partition_by, file_format)


def write_tables(output_dir: str, tables: Mapping[str, DataFrame]) -> dict[str, Table]:
    """Write several Parquet tables concurrently, each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def get_version_name(folder: str) -> str:
    """Return a version folder's base name. Names sort in version order."""
    return folder.rpartition("/")[2]


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys``, using pushdown and broadcast for small key sets."""
    keys, leading_key = storage.materialize(keys.distinct()), F.col(keys.columns[0])
    n_keys, min_key, max_key = keys.agg(
        F.count("*"), F.min(leading_key), F.max(leading_key)
    ).first()
    if n_keys <= _MAX_PUSHDOWN_KEYS:
        rows = rows.filter(leading_key.isin([key[0] for key in keys.collect()]))
    if n_keys <= settings.max_broadcast_rows(rows.sparkSession):
        keys = F.broadcast(keys)
    return rows.filter(leading_key.between(min_key, max_key)).join(
        keys, keys.columns, "left_semi"
    )


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table with one row per key, where each batch is written as a new layer.

    Reads keep the latest row per key, unless ``combine`` supplies another associative aggregation.
    Consecutive layers are compacted into one when none exceeds half of their total size, which
    avoids rewriting a large layer just to merge in small ones.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def notes(self) -> dict:
        """The metadata of the latest batch, or an empty dict if there is none."""
        version = VersionedFolder(self.spark, self.path).current()
        return version.notes if version else {}

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return bool(self.notes)

    def _stored(self, layers: Iterable[str], metadata: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(*(f"{self.path}/{layer}" for layer in layers))

    def _combined(self, rows: DataFrame) -> DataFrame:
        columns = rows.drop("_layer").columns
        if self.combine:
            return self.combine(rows.select(columns)).select(columns)
        return latest_per_key(rows, self.keys, ["_layer"]).select(columns)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose leading keys match ``among``."""
        if not (metadata := self.notes):
            raise FileNotFoundError(f"No finished table at {self.path}")
        rows = self._stored(metadata["layers"], metadata)
        if among is not None:
            rows = filter_by_keys(rows, among).select(rows.columns)
        return (
            self._combined(rows) if len(metadata["layers"]) > 1 else rows.drop("_layer")
        )

    def _first_to_fold(self, layers: Sequence[str]) -> int:
        sizes = [
            storage.get_size_bytes(self.spark, f"{self.path}/{layer}")
            for layer in layers
        ]
        starts = range(len(layers) - _LAYERS_PER_COMPACTION + 1)
        return next(
            (i for i in starts if 2 * max(sizes[i:]) <= sum(sizes[i:])), len(layers)
        )

    def add(self, rows: DataFrame, **metadata: object) -> None:
        """Atomically commit a batch with one row per key, along with its ``metadata``."""
        previous_metadata = self.notes
        layers = previous_metadata.get("layers", [])
        compact_from = self._first_to_fold(layers)
        versions = VersionedFolder(self.spark, self.path)
        layer_name = get_version_name(versions.next_folder())
        rows = rows.withColumn("_layer", F.lit(layer_name))
        if layers[compact_from:]:
            compacted = self._combined(
                rows.unionByName(self._stored(layers[compact_from:], previous_metadata))
            )
            rows = compacted.withColumn("_layer", F.lit(layer_name))
        schema = rows.schema.jsonValue()
        with versions.publish(
            layers=[*layers[:compact_from], layer_name], schema=schema, **metadata
        ) as folder:
            rows.sortWithinPartitions(*self.keys).write.parquet(folder)


@dataclass(frozen=True)
class LogTable:
    """An append-only Parquet table with one row per key, partitioned by day or month.

    Rows with the same key must have the same timestamp. New rows are then deduplicated only
    against existing rows from the same day, so appends do not slow down as the history grows.
    Within a monthly partition, Parquet statistics on the ``day`` column skip the other days.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    time_column: str
    period: Literal["day", "month"] = "month"

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been appended."""
        return storage.exists(self.spark, f"{self.path}/{_SCHEMA_FILE}")

    def extent(self, rows: DataFrame) -> tuple[int, list[date]]:
        """Return a batch's row count and distinct UTC dates."""
        return tuple(
            rows.agg(F.count("*"), F.collect_set(utc_day(self.time_column))).first()
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given ``days``."""
        schema = storage.read_metadata(self.spark, f"{self.path}/{_SCHEMA_FILE}")
        if schema is None:
            raise FileNotFoundError(f"No log table at {self.path}")
        rows = self.spark.read.schema(StructType.fromJson(schema)).parquet(self.path)
        if days is not None:
            months = {day.replace(day=1) for day in days}
            rows = rows.filter(_build_date_predicate("month", months)).filter(
                _build_date_predicate("day", days)
            )
        return rows.drop("month", "day")

    def _unseen(self, rows: DataFrame, n_rows: int, days: Sequence[date]) -> DataFrame:
        keys, existing = list(self.keys), self.read(days)
        if n_rows <= settings.max_broadcast_rows(self.spark):
            # Broadcast the keys of a small batch to avoid shuffling the existing rows.
            existing = existing.join(F.broadcast(rows.select(*keys)), keys, "left_semi")
        return rows.join(existing, keys, "left_anti").select(*rows.columns)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        return self._unseen(rows, *self.extent(rows)) if self.exists() else rows

    def append_new(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append the rows whose keys are not yet in the table. ``rows`` must have unique keys.

        The input is read more than once. Materialize it if it is expensive to compute, or defer
        the expensive columns to ``transform``, which is applied once, and only to the new rows.
        """
        (n_rows, days), is_first_write = self.extent(rows), not self.exists()
        day = utc_day(self.time_column)
        month = utc_month(self.time_column)
        # Range partitioning keeps each day in few files while still splitting very large days.
        new_rows = (
            (rows if is_first_write else self._unseen(rows, n_rows, days))
            .repartitionByRange(
                settings.task_count(self.spark, n_rows), day, *self.keys
            )
            .transform(transform)
            .withColumns({"month": month, "day": day})
            .sortWithinPartitions(self.period, "day", *self.keys)
        )
        if is_first_write:
            storage.write_note(
                self.spark, f"{self.path}/{_SCHEMA_FILE}", new_rows.schema.jsonValue()
            )
        if n_rows:
            # With the default attempt ID, Hadoop would also commit output left by a killed job.
            writer = new_rows.write.option(_ATTEMPT_OPTION, secrets.randbits(31))
            writer.mode("append").partitionBy(self.period).parquet(self.path)


def _build_date_predicate(column: str, dates: Collection[date]) -> str:
    literals = ", ".join(f"date '{day}'" for day in sorted(dates))
    return f"{column} in ({literals})" if dates else "false"
