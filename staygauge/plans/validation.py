"""Validate the train and test sets and route both to the valid or invalid output."""

from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staygauge.core import storage
from staygauge.core.frames import create_local_df
from staygauge.operators.drift import SIGNIFICANCE, compare_tables
from staygauge.operators.quality import MAX_MISSING_RATIO, missing_ratios
from staygauge.schema import (
    DECLARED_COLUMNS,
    DECLARED_NUMERIC_COLUMNS,
    absent_columns,
    normalize_columns,
)
from staygauge.session import run_concurrently
from staygauge.sources.tables import Table, write_table, write_tables

_STATUS_SCHEMA = "dataset string, check_name string, ok boolean, offenders array<string>, message string"
_FAILURE_MESSAGES = {
    "column_count": "The {dataset} set does not have as many data columns as the schema.",
    "required_columns": "The {dataset} set lacks the columns {offenders}.",
    "missing_values": "The {dataset} set has missing values in {offenders}.",
    "drift": "The train and test sets differ in {offenders}.",
    "overall": "Validation failed.",
}


@dataclass(frozen=True)
class Rules:
    """Validation rules. A schema file is a JSON object with these fields."""

    columns: tuple[str, ...] = DECLARED_COLUMNS
    max_missing_ratio: float = MAX_MISSING_RATIO
    drift_level: float = SIGNIFICANCE

    def __post_init__(self) -> None:
        if not (0 <= self.max_missing_ratio <= 1 and 0 <= self.drift_level <= 1):
            raise ValueError(
                "max_missing_ratio and drift_level must lie between 0 and 1"
            )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Rules":
        """Read a schema file, which must list ``columns``. Raise if it is missing or invalid."""
        try:
            config = storage.read_metadata(spark, path)
            if config is None:
                raise FileNotFoundError(f"No schema file at {path}")
            if not isinstance(config["columns"], list):
                raise TypeError("columns must be a list")
            columns = tuple(name.strip().lower() for name in config["columns"])
            return cls(**config | {"columns": columns})
        except (AttributeError, KeyError, TypeError, ValueError) as error:
            raise ValueError(
                f"The schema file {path} cannot be used: {error!r}"
            ) from error

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the rules to an editable schema file."""
        storage.write_note(spark, path, asdict(self))


class Check(NamedTuple):
    """The result of one validation check, including the columns that failed it."""

    dataset: str
    check_name: str
    ok: bool
    offenders: tuple[str, ...] = ()

    @classmethod
    def of(cls, dataset: str, check_name: str, failed_columns: list[str]) -> "Check":
        """Create a check result that passes if ``failed_columns`` is empty."""
        return cls(
            dataset, check_name, not failed_columns, tuple(sorted(failed_columns))
        )

    @property
    def message(self) -> str | None:
        """The status message, or None for a passing check other than ``overall``."""
        if self.ok:
            return "Validation passed." if self.check_name == "overall" else None
        failed_columns = ", ".join(self.offenders)
        return _FAILURE_MESSAGES[self.check_name].format(
            dataset=self.dataset, offenders=failed_columns
        )


@dataclass(frozen=True)
class Validation:
    """The check results and status table for a train/test pair."""

    checks: tuple[Check, ...]
    status: DataFrame

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return all(check.ok for check in self.checks)

    @property
    def defects(self) -> list[str]:
        """Messages for failures that make the datasets unusable for training. Excludes drift."""
        return [
            check.message
            for check in self.checks
            if not check.ok and check.dataset != "both"
        ]

    @property
    def column_defects(self) -> list[str]:
        """Messages for schema failures, which imputing missing values cannot fix."""
        failed = (
            check for check in self.checks if not check.ok and check.dataset != "both"
        )
        return [
            check.message for check in failed if check.check_name != "missing_values"
        ]


def _run_dataset_checks(
    dataset: str, customers: DataFrame, rules: Rules
) -> list[Check]:
    data_columns = [name for name in customers.columns if name != "rownumber"]
    declared = [name for name in DECLARED_COLUMNS if name in data_columns]
    ratios = (
        declared
        and missing_ratios(customers, declared, rules.max_missing_ratio).collect()
    )
    return [
        Check(dataset, "column_count", len(data_columns) == len(rules.columns)),
        Check.of(dataset, "required_columns", absent_columns(customers, rules.columns)),
        Check.of(
            dataset, "missing_values", [row.column_name for row in ratios if not row.ok]
        ),
    ]


def _run_drift_checks(
    train: DataFrame, test: DataFrame, level: float, path: str
) -> list[Check]:
    """Test for drift and write the report. Missing numeric columns are null-filled and skipped."""
    baseline, current = (
        df.selectExpr(
            "*",
            *[f"null {name}" for name in absent_columns(df, DECLARED_NUMERIC_COLUMNS)],
        )
        for df in (train, test)
    )
    report = compare_tables(baseline, current, significance=level)
    drifted = write_table(report, path).read().filter("drifted")
    return [Check.of("both", "drift", [row.column_name for row in drifted.collect()])]


def _route_datasets(
    datasets: dict[str, DataFrame], passed: bool, folder: str
) -> dict[str, DataFrame]:
    """Map the datasets to output paths under ``valid`` or ``invalid``.

    Stale tables under the opposite route are mapped to empty DataFrames to clear them on write.
    """
    route, stale_route = ("valid", "invalid") if passed else ("invalid", "valid")
    tables = {
        f"{route}/{dataset}": customers for dataset, customers in datasets.items()
    }
    for dataset, customers in datasets.items():
        if Table(customers.sparkSession, f"{folder}/{stale_route}/{dataset}").exists():
            tables[f"{stale_route}/{dataset}"] = customers.limit(0)
    return tables


def validate(
    train: DataFrame, test: DataFrame, folder: str, schema_file: str | None = None
) -> Validation:
    """Check columns, missing values and drift against ``schema_file`` or the default ``Rules``.

    Writes ``status`` and ``drift_report``, and both full datasets under ``valid`` or ``invalid``.
    """
    spark = train.sparkSession
    rules = Rules.read(spark, schema_file) if schema_file else Rules()
    datasets = {"train": normalize_columns(train), "test": normalize_columns(test)}
    tasks = [
        partial(_run_dataset_checks, dataset, customers, rules)
        for dataset, customers in datasets.items()
    ]
    tasks.append(
        partial(
            _run_drift_checks,
            *datasets.values(),
            rules.drift_level,
            f"{folder}/drift_report",
        )
    )
    checks = [
        check for task_checks in run_concurrently(spark, tasks) for check in task_checks
    ]
    passed = all(check.ok for check in checks)
    checks.append(Check("both", "overall", passed))

    status = create_local_df(
        spark, [(*check, check.message) for check in checks], _STATUS_SCHEMA
    )
    tables = write_tables(
        folder, {"status": status, **_route_datasets(datasets, passed, folder)}
    )
    return Validation(tuple(checks), tables["status"].read())
