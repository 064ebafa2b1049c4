"""Incrementally updated tables that store the latest record for each customer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.core.storage import materialize
from staygauge.functions.values import folded
from staygauge.models.scoring import Scorer, known_customer_requests
from staygauge.schema import CATEGORICAL_FEATURES, DECLARED_COLUMNS, DECLARED_TYPES
from staygauge.sources.catalog import deduplicate_requests
from staygauge.sources.csv_lines import LINE_KEY, read_records
from staygauge.sources.tables import LayeredTable, LogTable, Table, get_version_name

# Columns required to merge an export by customer, and the pattern of a valid customer ID.
MASTER_TYPES = {"customerid": "string", **DECLARED_TYPES}
_CUSTOMER_ID = r"\A[0-9]{1,18}\z"


@dataclass(frozen=True)
class LatestRecordTable:
    """A table of the latest record and the number of records seen for each ``customerid``.

    ``identity`` is the unique row key and breaks timestamp ties. Merges are idempotent, and the
    result does not depend on how rows are batched or on the order of the batches.
    """

    spark: SparkSession
    folder: str
    time_column: str
    identity: Sequence[str]
    count_column: str

    @property
    def _order(self) -> list[str]:
        return [self.time_column, *self.identity]

    @property
    def _latest(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.folder}/latest", ["customerid"], self._per_customer
        )

    def _per_customer(self, df: DataFrame) -> DataFrame:
        value_cols = df.drop("customerid", self.count_column).columns
        latest = df.groupBy("customerid").agg(
            F.max_by(F.struct(*value_cols), F.struct(*self._order)).alias("newest"),
            F.sum(self.count_column).alias(self.count_column),
        )
        return latest.select("customerid", "newest.*", self.count_column)

    def read(self) -> DataFrame:
        """Return the latest record for each customer."""
        return self._latest.read()

    def merge(self, batch: DataFrame) -> None:
        """Upsert customers from a batch of distinct rows.

        Only customers in the batch are written, and no existing customer records are read. Each
        layer references the keys of the rows it merged, so both become visible atomically. Those
        keys are added to the ledger at the start of the next merge, so an interruption at any point
        never causes a row to be counted twice.
        """
        ledger = LogTable(
            self.spark, f"{self.folder}/ledger", self.identity, self.time_column
        )
        merged_keys = Table(self.spark, f"{self.folder}/merged")
        if metadata := self._latest.notes:
            reader = self.spark.read.schema(batch.select(*self._order).schema)
            ledger.append_new(
                reader.parquet(f"{merged_keys.path}/{metadata['merged']}")
            )
            batch = ledger.unseen(materialize(batch))
        new_rows = materialize(batch)
        keys_version = get_version_name(
            merged_keys.replace(new_rows.select(*self._order)).location
        )
        with_count = new_rows.withColumn(self.count_column, F.lit(1))
        self._latest.add(self._per_customer(with_count), merged=keys_version)


def customer_master(spark: SparkSession, folder: str) -> LatestRecordTable:
    """Return the table of each customer's latest record; merge ``customer_records`` into it."""
    return LatestRecordTable(spark, folder, "delivered_at", LINE_KEY, "n_versions")


def has_customer_id() -> Column:
    """Check whether a parsed record has a numeric customer ID. The result is never null."""
    return F.coalesce(F.col("customerid").rlike(_CUSTOMER_ID), F.lit(False))


def to_master_rows(records: DataFrame) -> DataFrame:
    """Convert parsed records with a customer ID to the customer master schema."""
    return records.withColumns(
        {name: folded(name) for name in CATEGORICAL_FEATURES}
    ).select(
        F.col("customerid").try_cast("bigint"),
        *DECLARED_COLUMNS,
        *LINE_KEY,
        "delivered_at",
    )


def customer_records(lines: DataFrame) -> DataFrame:
    """Parse exports and return the records with valid types and a numeric customer ID."""
    records = read_records(lines, MASTER_TYPES)
    return to_master_rows(records.filter(F.col("well_typed") & has_customer_id()))


def latest_scores(spark: SparkSession, folder: str) -> LatestRecordTable:
    """Return the table of each customer's current churn risk; merge ``customer_scores`` into it."""
    return LatestRecordTable(spark, folder, "sent_at", ("request_id",), "n_requests")


def customer_scores(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Score the deduplicated, complete requests that have a customer ID."""
    return scorer.score(deduplicate_requests(known_customer_requests(requests))).select(
        "customerid",
        "request_id",
        "sent_at",
        "churn_probability",
        "prediction",
        "risk_tier",
    )


def backfill(
    table: LatestRecordTable, history: DataFrame, n_batches: int = 2
) -> DataFrame:
    """Merge historical rows in batches of equal time intervals, and return the updated table."""
    history = materialize(history)
    micros = F.unix_micros(table.time_column)
    min_ts, max_ts = history.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    interval = (max_ts - min_ts) // n_batches + 1
    for start in range(min_ts, min_ts + interval * n_batches, interval):
        table.merge(history.filter(micros.between(start, start + interval - 1)))
    return table.read()
