"""Data quality checks for typed customer tables and scoring requests. Each scans its input once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygauge.functions.values import (
    finite_or_null,
    folded,
    matching_names,
    normalize_value,
)
from staygauge.schema import (
    ALLOWED_VALUES,
    CATEGORICAL_FEATURES,
    DECLARED_COLUMNS,
    FORM_RANGES,
    LABEL,
)
from staygauge.sources.catalog import deduplicate_requests

# Maximum fraction of missing values allowed per column in training data.
MAX_MISSING_RATIO = 0.0


def missing_ratios(
    customers: DataFrame,
    columns: Sequence[str] = DECLARED_COLUMNS,
    max_ratio: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Count null and missing values per column and check the missing ratio against the limit."""

    def count_missing(name: str) -> Column:
        n_null = F.count_if(F.isnull(name))
        n_missing = F.count_if(F.isnull(normalize_value(name)))
        return F.struct(F.lit(name), F.count("*"), n_null, n_missing)

    column_counts = (
        customers.agg(F.array(*map(count_missing, columns)).alias("counts"))
        .select(F.inline("counts"))
        .toDF("column_name", "n_rows", "n_null", "n_missing")
    )
    return column_counts.withColumns(
        {
            "ratio": F.try_divide("n_missing", "n_rows"),
            "ok": F.zeroifnull(F.try_divide("n_missing", "n_rows")) <= max_ratio,
        }
    )


def find_disallowed_values(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's disallowed non-missing values with their count and first row number."""
    disallowed = {}
    for name, allowed in ALLOWED_VALUES.items():
        value = folded(name) if name in CATEGORICAL_FEATURES else F.col(name)
        disallowed[name] = F.when(~value.isin(*allowed), value.cast("string"))
    return (
        customers.withColumns(disallowed)
        .unpivot([*by, "rownumber"], list(disallowed), "column_name", "bad_value")
        .filter(F.isnotnull("bad_value"))
        .groupBy(*by, "column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"), F.min("rownumber").alias("first_rownumber"))
    )


def class_shares(customers: DataFrame) -> DataFrame:
    """Return the row count, percentage and rows needed for balancing for both classes."""
    counts = F.array(*[F.count_if(F.col(LABEL) == label) for label in (0, 1)])
    class_counts = customers.agg(counts.alias("counts")).select(
        "counts", F.posexplode("counts").alias(LABEL, "n_rows")
    )
    return class_counts.selectExpr(
        LABEL,
        "n_rows",
        "try_divide(100 * n_rows, counts[0] + counts[1]) as share_percent",
        "array_max(counts) - n_rows as shortfall",
    )


def out_of_range_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests with a feature that is missing or outside ``FORM_RANGES``."""
    ranges = sorted(FORM_RANGES.items())
    in_range = " and ".join(
        f"{name} >= {low} and {name} <= {high}" for name, (low, high) in ranges
    )
    # Deduplicate retries after filtering, so only the few invalid requests are shuffled.
    invalid_requests = deduplicate_requests(
        requests.filter(f"({in_range}) is not true")
    )
    return invalid_requests.select(
        "request_id",
        matching_names(
            {name: F.isnull(finite_or_null(name)) for name, _ in ranges}
        ).alias("missing_fields"),
        matching_names(
            {name: finite_or_null(name) < low for name, (low, _) in ranges}
        ).alias("too_low"),
        matching_names(
            {name: finite_or_null(name) > high for name, (_, high) in ranges}
        ).alias("too_high"),
    )
