"""Imputation, one-hot encoding and scaling, fitted once and then applied as a projection.

Spark ML's stages are not used because their results differ from what the models here expect:
its Imputer approximates the median, and its StandardScaler uses the sample standard deviation.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.core.ordering import running_totals
from staygauge.core.storage import materialize
from staygauge.functions.values import (
    category_of_code,
    constant_array,
    decoded,
    finite_or_null,
    folded,
    normalize_value,
)
from staygauge.operators.drift import unpivot_numeric
from staygauge.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    require_columns,
)
from staygauge.session import run_concurrently
from staygauge.sources.catalog import SCHEMAS, load

# Up to this many inputs are stored as separate columns; wider tables use a single array column.
MAX_NAMED_COLUMNS = 1_000

# Approximate quantiles have a rank error of at most 0.001, so these two bound the median.
_MEDIAN_BRACKET = (0.495, 0.505)
_BRACKET_ACCURACY = 1_000


class Slot(NamedTuple):
    """Preprocessing parameters for one model input. ``category`` is empty for numeric inputs."""

    feature: str
    source_column: str
    category: str
    fill_value: float
    center: float = 0.0
    spread: float = 1.0

    def scaled(self, value: Column | float) -> Column | float:
        """Standardize a value using this slot's center and spread."""
        return (
            value
            if (self.center, self.spread) == (0, 1)
            else (value - self.center) / self.spread
        )


def _one_hot_encode(slots: Sequence[Slot], category: Column) -> Column:
    """One-hot encode a column. The expression size does not depend on the number of categories."""
    off, on = (
        constant_array(slot.scaled(value) for slot in slots) for value in (0.0, 1.0)
    )
    imputed = constant_array(slot.scaled(slot.fill_value) for slot in slots)
    categories = constant_array((slot.category for slot in slots), "string")
    pos = F.array_position(categories, category).cast("int")
    encoded = F.concat(
        F.slice(off, 1, pos - 1), F.slice(on, pos, 1), F.slice(off, pos + 1, len(slots))
    )
    return F.when(F.isnull(category), imputed).when(pos > 0, encoded).otherwise(off)


def _category_counts(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``category`` per column, indexed by ``column_no``."""
    values = F.array(*map(folded, columns)).cast("array<string>")
    exploded = train.select(
        F.posexplode(values).alias("column_no", "category")
    ).dropna()
    return exploded.groupBy("column_no", "category").count()


def _modes(counts: DataFrame, n_columns: int) -> list[str | None]:
    """Return the mode of each column, breaking ties by the smallest category."""
    mode = F.min(F.struct(-F.col("count"), "category"))["category"]
    mode_by_column = dict(counts.groupBy("column_no").agg(mode).collect())
    return [mode_by_column.get(column_no) for column_no in range(n_columns)]


def _category_parameters(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of parameters per category, with ``position`` increasing in slot order."""
    sorted_counts = _category_counts(train, columns).orderBy("column_no", "category")
    counts = materialize(
        sorted_counts.withColumn("position", F.monotonically_increasing_id())
    )
    column, mode = (
        F.get(constant_array(values, "string"), "column_no")
        for values in (columns, _modes(counts, len(columns)))
    )
    return counts.select(
        F.concat(F.lit("cat__"), column, F.lit("_"), "category").alias("feature"),
        column.alias("source_column"),
        "category",
        (F.col("category") == mode).cast("double").alias("fill_value"),
        F.lit(0.0).alias("center"),
        F.lit(1.0).alias("spread"),
        "position",
    )


def _summaries(train: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute counts, moments and guaranteed median bounds for each column that has values."""
    summaries = (
        unpivot_numeric(train, columns)
        .groupBy("column_name")
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr("count(value) as n_present"),
            F.expr("min(value) = max(value) as is_constant"),
            F.expr("avg(value) as mean"),
            F.expr("var_pop(value) as variance"),
            F.percentile_approx("value", _MEDIAN_BRACKET, _BRACKET_ACCURACY).alias(
                "bracket"
            ),
        )
    )
    return {row.column_name: row for row in summaries.filter("n_present > 0").collect()}


def _exact_medians(train: DataFrame, summaries: dict[str, Row]) -> dict[str, float]:
    """Compute exact medians. Clamping to the bounds preserves them and leaves few values to sort."""
    bounds = {name: map(F.lit, summary.bracket) for name, summary in summaries.items()}
    clamped = train.withColumns(
        {
            name: F.when(
                F.isnotnull(finite_or_null(name)), F.least(F.greatest(name, low), high)
            )
            for name, (low, high) in bounds.items()
        }
    )
    values = unpivot_numeric(clamped, list(bounds)).dropna()
    counts = values.groupBy("column_name", "value").count()
    middle_values = (
        running_totals(counts, ["column_name"], "value", ["count"])
        .groupBy("column_name")
        .agg(
            F.expr("min(if(2 * count_upto >= count_all, value, null))"),
            F.expr("min(if(2 * count_upto > count_all, value, null))"),
        )
    )
    return {
        name: lower / 2 + upper / 2 for name, lower, upper in middle_values.collect()
    }


def _numeric_slot(name: str, summary: Row, median: float) -> Slot:
    """Build a numeric slot, deriving post-imputation moments from the summary to save a scan."""
    if summary.is_constant:
        return Slot(f"num__{name}", name, "", median, median)
    present_ratio = summary.n_present / summary.n_rows
    delta = median - summary.mean
    center = summary.mean + (1 - present_ratio) * delta
    variance = present_ratio * (summary.variance + (1 - present_ratio) * delta * delta)
    return Slot(f"num__{name}", name, "", median, center, math.sqrt(variance) or 1.0)


def _numeric_slots(train: DataFrame, columns: Sequence[str]) -> list[Slot]:
    summaries = _summaries(train, columns) if columns else {}
    medians = _exact_medians(train, summaries) if summaries else {}
    return [
        _numeric_slot(name, summaries[name], medians[name])
        for name in columns
        if name in medians
    ]


def _fit_parameters(
    train: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> tuple[DataFrame, list[Slot]]:
    require_columns(train, [*categorical_cols, *numeric_cols])
    tasks = [
        lambda: _category_parameters(train, categorical_cols),
        lambda: _numeric_slots(train, numeric_cols),
    ]
    return tuple(run_concurrently(train.sparkSession, tasks))


def parameter_table(
    train: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Build the ``Preprocessor.fit`` parameter table without collecting all categories."""
    category_params, numeric_slots = _fit_parameters(
        train, categorical_cols, numeric_cols
    )
    ranked = running_totals(
        category_params.withColumn("one", F.lit(1)), ["one"], "position", ["one"]
    )
    offset = category_params.count()
    rows = [
        {"slot": index, **slot._asdict()}
        for index, slot in enumerate(numeric_slots, offset)
    ]
    numeric_params = create_local_df(
        train.sparkSession, rows, SCHEMAS["saved_features"]
    )
    indexed = ranked.withColumn("slot", F.expr("int(one_upto - 1)"))
    return indexed.select(*numeric_params.columns).union(numeric_params)


def impute(customers: DataFrame, train: DataFrame) -> DataFrame:
    """Impute the ten features with ``train`` modes and medians, and add an ``n_missing`` count."""
    modes, numeric_slots = run_concurrently(
        train.sparkSession,
        [
            lambda: _modes(
                _category_counts(train, CATEGORICAL_FEATURES), len(CATEGORICAL_FEATURES)
            ),
            lambda: _numeric_slots(train, NUMERIC_FEATURES),
        ],
    )
    fill_values = dict(zip(CATEGORICAL_FEATURES, modes)) | {
        slot.source_column: slot.fill_value for slot in numeric_slots
    }
    n_missing = " + ".join(f"int({name} is null)" for name in FEATURES)
    return (
        customers.withColumns({name: normalize_value(name) for name in FEATURES})
        .withColumn("n_missing", F.expr(n_missing))
        .withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in fill_values.items()
            }
        )
    )


@dataclass(frozen=True)
class Preprocessor:
    """Fitted parameters that transform customer columns into an ordered array of model inputs."""

    slots: tuple[Slot, ...]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    ) -> "Preprocessor":
        """Fit categories, modes, exact medians, means and population standard deviations.

        Ties for the mode resolve to the smallest category. Columns with no values are skipped.
        For other tables, use ``schema.split_columns_by_type`` to select the columns by data type.
        """
        category_params, numeric_slots = _fit_parameters(
            train, categorical_cols, numeric_cols
        )
        categorical = cls.from_table(
            category_params.withColumnRenamed("position", "slot")
        )
        return cls((*categorical.slots, *numeric_slots))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Preprocessor":
        """Load a preprocessor from the output of ``to_table``, collecting one row per input."""
        rows = sorted(df.select("slot", *Slot._fields).collect())
        return cls(tuple(Slot(*row[1:]) for row in rows))

    @classmethod
    def saved(cls, spark: SparkSession, folder: str) -> "Preprocessor":
        """Load a preprocessor from the ``saved_features`` table in ``folder``."""
        return cls.from_table(load(spark, folder, "saved_features"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row of parameters per input."""
        rows = [
            {"slot": index, **slot._asdict()} for index, slot in enumerate(self.slots)
        ]
        return create_local_df(spark, rows, SCHEMAS["saved_features"])

    @property
    def features(self) -> list[str]:
        """The names of the model inputs."""
        return [slot.feature for slot in self.slots]

    @property
    def width(self) -> int:
        """The number of model inputs."""
        return len(self.slots)

    def _with_array(
        self, df: DataFrame, output_col: str, text_codes: bool
    ) -> DataFrame:
        is_categorical = {
            slot.source_column: bool(slot.category) for slot in self.slots
        }
        require_columns(df, is_categorical)
        dtypes = {column.lower(): dtype for column, dtype in df.dtypes}

        def normalize_column(column: str) -> Column:
            if not is_categorical[column]:
                return finite_or_null(column)
            if dtypes[column] != "string":
                return category_of_code(column)
            return (
                F.coalesce(decoded(column), folded(column))
                if text_codes
                else folded(column)
            )

        def impute_and_scale(slot: Slot) -> Column:
            return slot.scaled(
                F.coalesce(f"_{slot.source_column}", F.lit(slot.fill_value))
            )

        temp_cols = {
            f"_{column}": normalize_column(column) for column in is_categorical
        }
        parts = [
            (
                _one_hot_encode(list(slots), F.col(f"_{column}"))
                if column
                else F.array(*map(impute_and_scale, slots))
            )
            for column, slots in groupby(
                self.slots, lambda slot: slot.category and slot.source_column
            )
        ]
        array = F.concat(*parts) if parts else F.array().cast("array<double>")
        return df.withColumns(temp_cols).withColumn(output_col, array).drop(*temp_cols)

    def encode(self, df: DataFrame, text_codes: bool = False) -> DataFrame:
        """Add the ``inputs`` array column. Unknown categories and codes are encoded as zeros.

        Categorical columns with a numeric type are read as category codes. With ``text_codes``,
        digit strings are read as codes too.
        """
        return self._with_array(df, "inputs", text_codes)

    def with_raw_inputs(self, df: DataFrame) -> DataFrame:
        """Add the ``raw_inputs`` array column, containing the imputed but unscaled inputs."""
        unscaled = Preprocessor(
            tuple(slot._replace(center=0, spread=1) for slot in self.slots)
        )
        return unscaled._with_array(df, "raw_inputs", text_codes=False)

    def named_inputs(self, array_col: str = "inputs") -> list[Column]:
        """Expand an array into one named column per input, unless over ``MAX_NAMED_COLUMNS``."""
        if self.width > MAX_NAMED_COLUMNS:
            return [F.col(array_col)]
        return [
            F.expr(f"{array_col}[{index}]").alias(name)
            for index, name in enumerate(self.features)
        ]

    def gather_inputs(self, df: DataFrame) -> DataFrame:
        """Reassemble the columns from ``named_inputs`` into the ``inputs`` array."""
        if self.width > MAX_NAMED_COLUMNS:
            return df
        quoted = ["`" + name.replace("`", "``") + "`" for name in self.features]
        inputs = F.array(*quoted).cast("array<double>")
        return df.withColumn("inputs", inputs).drop(*self.features)
