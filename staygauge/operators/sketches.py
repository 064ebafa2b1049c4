"""Bounded-error statistics from mergeable sketches, for monitoring very large tables.

These shuffle one sketch per partition instead of one row per distinct value. The error bounds
apply to ranks, so ties, outliers and tightly clustered values do not widen them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.core.joins import hash_salt, join_lookup
from staygauge.core.ordering import running_totals_single_window
from staygauge.operators.deciles import N_BINS
from staygauge.operators.drift import (
    cdf_gap_at_value,
    unpivot_numeric,
    unpivot_with_placeholders,
)
from staygauge.operators.evaluation import BY_MODEL, auc_from_totals

# Approximate quantiles have a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 4_000
# Number of evenly spaced quantiles used to approximate a sample. Including the sketch error,
# their CDF is within 0.00075 of the sample's.
_N_QUANTILES = 1_000


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's exact count and its approximate median and distinct count."""
    # Adding zero gives 0.0 and -0.0 the same hash.
    hash_expr = "if(value is null, null, xxhash64(value + 0.0d))"
    return (
        unpivot_with_placeholders(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("count(value) as n_present"),
            F.expr(f"percentile_approx(value, 0.5, {_ACCURACY}) as approx_median"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, 14)) as approx_distinct"
            ),
            F.expr("min(value) <=> max(value) as is_constant"),
        )
    )


def _compute_quantile_totals(
    values: DataFrame, group_cols: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Compute running totals over two samples' quantiles, with exact sample sizes in ``n_<side>``.

    ``values`` must contain the grouping columns, ``side`` and ``value``.
    """
    probabilities = ", ".join(
        f"{(index + 0.5) / _N_QUANTILES}d" for index in range(_N_QUANTILES)
    )
    quantiles = values.groupBy(*group_cols, "side").agg(
        F.expr("count(value) as n"),
        F.expr(
            f"percentile_approx(value, array({probabilities}), {_ACCURACY}) as stand_ins"
        ),
    )
    counts = (
        quantiles.select(
            *group_cols, "side", "n", F.explode_outer("stand_ins").alias("value")
        )
        .repartition(*group_cols)
        .groupBy(*group_cols, "value")
        .agg(
            *[
                F.expr(f"count_if(side = '{side}' and n > 0) as {side}")
                for side in sides
            ],
            *[F.expr(f"max(if(side = '{side}', n, 0)) as n_{side}") for side in sides],
        )
    )
    return running_totals_single_window(counts, group_cols, "value", sides)


def drift_statistic(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic of each numeric column to within 0.0015."""
    values = (
        unpivot_with_placeholders(baseline, columns)
        .withColumn("side", F.lit("base"))
        .unionByName(unpivot_numeric(current, columns).withColumn("side", F.lit("cur")))
    )
    return (
        _compute_quantile_totals(values, ["column_name"], ["base", "cur"])
        .groupBy("column_name")
        .agg(
            F.max("n_base").alias("n_base"),
            F.max("n_cur").alias("n_cur"),
            F.max(cdf_gap_at_value()).alias("d_stat"),
        )
    )


def roc_auc(scores: DataFrame, group_cols: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute exact class counts and ROC AUC to within 0.0015 for each group of valid scores."""
    values = scores.selectExpr(
        *group_cols, "if(actual = 1, 'churners', 'stayers') side", "p as value"
    )
    return (
        _compute_quantile_totals(values, group_cols, ["churners", "stayers"])
        .groupBy(*group_cols)
        .agg(
            F.max("n_churners").alias("n_churners"),
            F.max("n_stayers").alias("n_stayers"),
            auc_from_totals().alias("roc_auc"),
        )
    )


def lift_above_deciles(
    scores: DataFrame, group_cols: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute exact gain and lift above nine approximate deciles for each group of valid scores."""
    decile_levels = {f"cut_{decile}": decile / N_BINS for decile in range(1, N_BINS)}
    cutoffs = (
        scores.groupBy(*group_cols)
        .agg(
            F.percentile_approx("p", list(decile_levels.values()), _ACCURACY).alias(
                "cuts"
            )
        )
        .selectExpr(
            *group_cols,
            *[f"cuts[{index}] as {name}" for index, name in enumerate(decile_levels)],
        )
    )
    bin_counts = (
        join_lookup(scores, cutoffs, group_cols, hash_salt("rownumber"))
        .withColumn(
            "cuts_below",
            F.expr(" + ".join(f"int(p > {name})" for name in decile_levels)),
        )
        .groupBy(*group_cols, "cuts_below", *decile_levels)
        .agg(F.count("*").alias("n"), F.sum("actual").alias("events"))
    )
    counts_above = (
        bin_counts.select(
            "*", F.posexplode(F.array(*decile_levels)).alias("position", "cut_score")
        )
        .groupBy(*group_cols, "position", "cut_score")
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("sum(events) as n_churners"),
            F.expr("sum(if(cuts_below > position, n, 0)) as n_above"),
            F.expr("sum(if(cuts_below > position, events, 0)) as events_above"),
        )
    )
    return counts_above.withColumn(
        "gain", F.try_divide("events_above", "n_churners")
    ).selectExpr(
        *group_cols,
        "position + 1 as cut_no",
        "n_rows",
        "cut_score",
        "n_above",
        "events_above",
        "gain",
        "try_divide(gain, n_above / n_rows) as lift",
    )
