"""Drift detection using the exact two-sample Kolmogorov-Smirnov (KS) statistic and category shares.

Samples are long-format tables with grouping columns and a ``value``. Null values are excluded from
the statistics, but their group still appears in the report.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.joins import hash_salt, join_lookup
from staygauge.core.ordering import running_totals, running_totals_single_window
from staygauge.core.storage import materialize
from staygauge.functions.values import category_of_code, finite_or_null, folded
from staygauge.schema import CATEGORICAL_FEATURES, DECLARED_NUMERIC_COLUMNS

# A column is flagged as drifted if its p-value is below this level.
SIGNIFICANCE = 0.05

_SERIES_TERMS = 100
# Below this scaled statistic the series converges too slowly, and its value is 1 anyway.
_SERIES_START = 0.2

# Approximate bin width relative to the value, so the bin count depends on a column's range rather
# than its row count. The width only affects performance, never the result.
_BIN_WIDTH = 1 / 4096
_BIN_KEY = ("column_name", "bin")
# Tolerance for comparing CDF gaps, well above their floating-point error.
_GAP_MARGIN = 1e-12


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` rows, so that each pass covers all the columns."""
    cleaned = df.withColumns({name: finite_or_null(name) for name in columns})
    return cleaned.unpivot(list(by), list(columns), "column_name", "value")


def build_placeholder_rows(groups: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a null-valued row per group and column, so that empty groups are still reported."""
    exploded = groups.withColumn("column_name", F.explode(F.lit(list(columns))))
    return exploded.withColumn("value", F.lit(None).cast("double"))


def unpivot_with_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``unpivot_numeric``, ensuring that every column appears even if ``df`` is empty."""
    single_row = df.sparkSession.range(1, numPartitions=1).select()
    return unpivot_numeric(df, columns).unionByName(
        build_placeholder_rows(single_row, columns)
    )


def kolmogorov_pvalue(scaled_stat: Column) -> Column:
    """Return the asymptotic p-value for a KS statistic scaled by ``sqrt(nm / (n + m))``."""

    def add_term(acc: Column, j: Column) -> Column:
        return acc + F.pow(-1, j - 1) * F.exp(-2 * F.pow(j * scaled_stat, 2))

    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)), F.lit(0.0), add_term
    )
    return F.when(scaled_stat < _SERIES_START, 1.0).otherwise(2 * series)


def cdf_gap_at_value() -> Column:
    """Return the absolute CDF difference, computed from running totals of ``base`` and ``cur``."""
    return F.expr(
        "abs(try_divide(base_upto, base_all) - try_divide(cur_upto, cur_all))"
    )


def _build_drift_report(
    stats: DataFrame, keys: Sequence[str], significance: float
) -> DataFrame:
    """Build each group's report row from its sample sizes, distinct counts and maximum CDF gap."""
    skip_reason = F.expr(
        "case when n_base = 0 or n_cur = 0 then 'Skipped - Empty column' "
        "when base_values = 1 and cur_values = 1 then 'Skipped - Constant column' end"
    )
    results = stats.withColumn(
        "d_stat", F.when(F.isnull(skip_reason), F.col("gap"))
    ).withColumn(
        "p",
        kolmogorov_pvalue(
            F.expr("d_stat * sqrt(try_divide(n_base, n_base + n_cur) * n_cur)")
        ),
    )
    drifted = F.col("p") < significance
    remarks = F.coalesce(
        skip_reason, F.when(drifted, "Drift Detected").otherwise("No Drift")
    )
    return results.select(
        *keys,
        "n_base",
        "n_cur",
        "d_stat",
        F.round("p", 6).alias("pvalue"),
        drifted.alias("drifted"),
        remarks.alias("remarks"),
    )


def compare_samples(
    baseline: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a two-sample KS test between the baseline and current values of each group."""
    counts = (
        baseline.selectExpr(
            *keys, "value", "int(value is not null) as base", "0 as cur"
        )
        .union(current.selectExpr(*keys, "value", "0", "int(value is not null)"))
        .groupBy(*keys, "value")
        .agg(F.sum("base").alias("base"), F.sum("cur").alias("cur"))
    )
    stats = (
        running_totals(counts, keys, "value", ["base", "cur"])
        .groupBy(*keys)
        .agg(
            F.expr("sum(base) as n_base"),
            F.expr("sum(cur) as n_cur"),
            F.expr("count_if(base > 0) as base_values"),
            F.expr("count_if(cur > 0) as cur_values"),
            F.max(cdf_gap_at_value()).alias("gap"),
        )
    )
    return _build_drift_report(stats, keys, significance)


def compare_tables(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str] = DECLARED_NUMERIC_COLUMNS,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test each numeric column for drift between two tables."""
    samples = unpivot_with_placeholders(baseline, columns), unpivot_numeric(
        current, columns
    )
    return compare_samples(*samples, ["column_name"], significance)


def _compute_sample_totals(
    counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return running totals of ``cur`` for samples that fit a single window, and for larger ones.

    Range-bucketing a small sample would produce nearly one offset row per value.
    """
    sizes = counts.groupBy(*keys).agg(F.count("*").alias("n_values"))
    large_groups = sizes.filter(
        F.col("n_values") > settings.max_group_rows(counts.sparkSession)
    )
    with_sizes = join_lookup(counts, large_groups, keys, hash_salt("value"), "left")
    small = with_sizes.filter(F.isnull("n_values")).drop("n_values")
    large = with_sizes.filter(F.isnotnull("n_values")).drop("n_values")
    return (
        running_totals_single_window(small, keys, "value", ["cur"]),
        running_totals(large, keys, "value", ["cur"]),
    )


def _max_cdf_gap_around_value() -> Column:
    """Return the larger of the CDF gaps at a value and just before it."""
    gap_before_value = F.expr(
        "abs(try_divide(base_upto - base, base_all) - try_divide(cur_upto - cur, cur_all))"
    )
    return F.greatest(cdf_gap_at_value(), gap_before_value)


def _with_bin(sample: DataFrame) -> DataFrame:
    """Add a log-scale ``bin`` index that is monotonic in ``value``."""
    signed_log = F.signum("value") * F.log1p(F.abs("value"))
    return sample.withColumn("bin", F.floor(signed_log / _BIN_WIDTH))


def _aggregate_baseline_by_bin(baseline: DataFrame, counts: DataFrame) -> DataFrame:
    """Build a cumulative histogram of the baseline over the bins present in either input.

    A bin with one distinct value has ``only_value`` set and ``occurs`` = 1. For other bins,
    ``occurs`` is the row count, so ``occurs_all`` is 1 if and only if the baseline is constant.
    """
    bins = (
        _with_bin(baseline)
        .select(*_BIN_KEY, "value")
        .union(_with_bin(counts).selectExpr(*_BIN_KEY, "null"))
        .groupBy(*_BIN_KEY)
        .agg(
            F.expr("count(value) as base"),
            F.expr("if(min(value) = max(value), min(value), null) as only_value"),
        )
        .withColumn("occurs", F.expr("if(only_value is null, base, 1)"))
    )
    return running_totals(bins, ["column_name"], "bin", ["base", "occurs"]).select(
        *_BIN_KEY, "base", "base_upto", "base_all", "occurs_all", "only_value"
    )


def _find_max_gap_candidates(
    counts: DataFrame, bins: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the values where each sample's maximum CDF gap may occur, with their running totals.

    A gap estimated from a baseline bin is off by at most that bin's share of the baseline. A value
    is pruned if its upper bound is below another value's lower bound.
    """
    keys = [*by, "column_name"]

    def with_bounds(totals: DataFrame) -> DataFrame:
        binned = join_lookup(_with_bin(totals), bins, _BIN_KEY, hash_salt(*by))
        gap = _max_cdf_gap_around_value()
        error = F.expr("if(value = only_value, 0, try_divide(base, base_all))")
        return binned.withColumns({"least": gap - error, "most": gap + error})

    small, large = _compute_sample_totals(counts, keys)
    small = with_bounds(small)
    large = with_bounds(materialize(large))
    small = small.withColumn("reached", F.max("least").over(Window.partitionBy(*keys)))
    max_lower_bounds = large.groupBy(*keys).agg(F.max("least").alias("reached"))
    large = join_lookup(large, max_lower_bounds, keys, hash_salt("value"))
    # The bounds are null if either side is empty, but those samples must still be reported.
    return small.unionByName(large).filter(
        f"reached is null or most >= reached - {_GAP_MARGIN}"
    )


def _count_baseline_within_bins(
    baseline: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the baseline count and within-bin cumulative count at each candidate value."""
    bins = candidates.select(*_BIN_KEY).distinct()
    value_counts = (
        join_lookup(_with_bin(baseline), bins, _BIN_KEY, hash_salt("value"))
        .selectExpr(*_BIN_KEY, "value", "1 as base", "false as wanted")
        .union(candidates.selectExpr(*_BIN_KEY, "value", "0", "true"))
        .groupBy(*_BIN_KEY, "value")
        .agg(F.sum("base").alias("base"), F.bool_or("wanted").alias("wanted"))
    )
    totals = running_totals(value_counts, _BIN_KEY, "value", ["base"]).filter("wanted")
    return totals.selectExpr("column_name", "value", "base", "base_upto as upto_in_bin")


def compare_with_baseline(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Test multiple current samples, grouped by ``by``, against a shared baseline per column.

    The baseline is not replicated per sample. A sample's empirical CDF is constant between its own
    values, so the maximum gap occurs at or just before one of them, and the baseline CDF only needs
    to be evaluated there. A baseline histogram prunes most of these values first, so only baseline
    values that share a bin with a remaining candidate are shuffled. The result is exact.
    """
    keys = [*by, "column_name"]
    baseline = baseline.filter(F.isnotnull("value"))
    counts = current.groupBy(*keys, "value").agg(F.count("value").alias("cur"))
    counts = materialize(counts.fillna(-math.inf, "value"))
    candidates = _find_max_gap_candidates(
        counts, materialize(_aggregate_baseline_by_bin(baseline, counts)), by
    )
    total_cols = ["cur", "cur_upto", "cur_all", "base_all", "occurs_all"]
    candidates = materialize(
        candidates.selectExpr(
            *keys, "bin", "value", *total_cols, "base_upto - base below"
        )
    )
    # Frequent values appear in nearly every sample, so salt the join by sample to avoid skew.
    joined = join_lookup(
        candidates,
        _count_baseline_within_bins(baseline, candidates),
        ["column_name", "value"],
        hash_salt(*by),
    ).withColumn("base_upto", F.expr("below + upto_in_bin"))
    stats = joined.groupBy(*keys).agg(
        F.expr("max(base_all) as n_base"),
        F.expr("max(cur_all) as n_cur"),
        # The report only checks whether each side is constant, so exact counts are not needed.
        F.expr("max(occurs_all) as base_values"),
        F.expr("if(max(cur) = max(cur_all), 1, 2) as cur_values"),
        F.max(_max_cdf_gap_around_value()).alias("gap"),
    )
    return _build_drift_report(stats, keys, significance)


def category_shares(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare category frequencies between the training data and the encoded requests."""
    train_categories = train.select(F.lit(True), *map(folded, CATEGORICAL_FEATURES))
    request_categories = requests.select(
        F.lit(False), *map(category_of_code, CATEGORICAL_FEATURES)
    )
    counts = (
        train_categories.union(request_categories)
        .toDF("in_train", *CATEGORICAL_FEATURES)
        .unpivot("in_train", list(CATEGORICAL_FEATURES), "column_name", "category")
        .filter(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(
            F.expr("count_if(in_train) n_train"),
            F.expr("count_if(not in_train) n_requests"),
        )
    )
    # Safe to broadcast: one row per categorical column, regardless of cardinality.
    totals = counts.groupBy("column_name").agg(
        F.sum("n_train").alias("all_train"), F.sum("n_requests").alias("all_requests")
    )
    return counts.join(F.broadcast(totals), "column_name").selectExpr(
        *counts.columns,
        "try_divide(n_train, all_train) as train_share",
        "try_divide(n_requests, all_requests) as request_share",
        "n_train = 0 as unseen",
    )
