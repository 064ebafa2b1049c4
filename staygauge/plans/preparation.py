"""Resumable data preparation pipeline with three stages: ingest, validate and transform."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.operators.splits import EXACT_SPLIT, SplitRule
from staygauge.plans import ingestion, transformation, validation
from staygauge.plans.transformation import FeatureSets
from staygauge.schema import drop_identifiers
from staygauge.sources.csv_lines import LINE_KEY
from staygauge.sources.tables import Table, VersionedFolder, write_table

_log = logging.getLogger(__name__)

# Metadata columns for record lineage and split assignment.
_SPLIT_METADATA_COLUMNS = (*LINE_KEY, "bucket", "shuffle_no", "split")


class InvalidTrainingDataError(ValueError):
    """Raised when the data is not valid for training."""


@dataclass
class PreparationRun:
    """A single pipeline run that prepares CSV exports for training.

    Each stage writes to a new version folder, which is committed only after all its tables are
    written. With ``resume``, a stage is skipped if its committed version has the same input.
    For each stage reached, ``outcomes`` records its status (``ran``, ``reused`` or ``stopped``)
    and ``folders`` records its output path.

    ``by_customer`` uses each customer's latest record, even if it has missing values, instead of
    all complete records. ``schema_file`` contains the validation rules.
    """

    lines: DataFrame
    folder: str
    split: SplitRule = EXACT_SPLIT
    resume: bool = False
    by_customer: bool = False
    schema_file: str | None = None
    outcomes: dict[str, str] = field(default_factory=dict, init=False)
    folders: dict[str, str] = field(default_factory=dict, init=False)

    def _stage(
        self, name: str, fingerprint: str, build: Callable[[str], object]
    ) -> str:
        versions = VersionedFolder(self.lines.sparkSession, f"{self.folder}/{name}")
        committed = versions.current() if self.resume else None
        if committed and committed.notes["built_from"] == fingerprint:
            self.outcomes[name], self.folders[name] = "reused", committed.path
        else:
            with versions.publish(built_from=fingerprint) as path:
                self.outcomes[name], self.folders[name] = "stopped", path
                build(path)
            self.outcomes[name] = "ran"
        _log.info("Stage %s %s: %s", name, self.outcomes[name], self.folders[name])
        return self.folders[name]

    def _sets(self, ingest_path: str) -> list[DataFrame]:
        df = Table(self.lines.sparkSession, f"{ingest_path}/sets").read()
        return [
            df.filter(F.col("split") == split_name) for split_name in ("train", "test")
        ]

    def _ingest(self, path: str) -> None:
        if not self.by_customer:
            ingestion.ingest(self.lines, path, strict=True, split=self.split)
            return
        ingestion.ingest_customers(self.lines, path, self.split)
        train, test = self._sets(path)
        if not train.join(test, "customerid", "left_semi").isEmpty():
            raise InvalidTrainingDataError(
                "Some customers are in both the train and the test set."
            )

    def ingest(self) -> str:
        """Ingest the valid records, split them into train and test, and return the output path."""
        row_hash = F.hash(*LINE_KEY, "line", *["delivered_at"] * self.by_customer)
        n_lines, checksum = self.lines.agg(F.count("*"), F.sum(row_hash)).first()
        granularity = "customer" if self.by_customer else "record"
        fingerprint = (
            f"{n_lines} lines with checksum {checksum}, {self.split} by {granularity}"
        )
        return self._stage("ingest", fingerprint, self._ingest)

    def validate(self, ingest_path: str) -> str:
        """Validate the train and test sets, and return the output path.

        Invalid columns raise an error, as do missing values unless ``by_customer`` is set.
        Drift never raises.
        """
        spark = self.lines.sparkSession
        schema_file = self.schema_file
        rules = (
            validation.Rules.read(spark, schema_file)
            if schema_file
            else validation.Rules()
        )

        def build(path: str) -> None:
            train, test = (
                drop_identifiers(df).drop(*_SPLIT_METADATA_COLUMNS)
                for df in self._sets(ingest_path)
            )
            result = validation.validate(train, test, path, schema_file)
            if errors := result.column_defects if self.by_customer else result.defects:
                raise InvalidTrainingDataError(" ".join(errors))

        return self._stage("validate", f"{ingest_path}, {rules}", build)

    def transform(self, ingest_path: str) -> str:
        """Write the feature tables and the preprocessor, and return the output path."""
        build = partial(transformation.transform, *self._sets(ingest_path))
        return self._stage("transform", ingest_path, build)

    def run(self) -> FeatureSets:
        """Run all stages, write ``stage_report`` and return the feature sets."""
        spark = self.lines.sparkSession
        ingest_path = self.ingest()
        self.validate(ingest_path)
        transform_path = self.transform(ingest_path)
        rows = [
            (name, self.outcomes[name], path) for name, path in self.folders.items()
        ]
        report = create_local_df(
            spark, rows, "stage string, outcome string, folder string"
        )
        write_table(report, f"{self.folder}/stage_report")
        return FeatureSets.load(spark, transform_path)
