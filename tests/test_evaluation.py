"""Test metrics against known values and brute force, and check sketch error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staygauge.operators import drift, evaluation, sketches
from tests.support import compute_auc

# Confusion counts (tp, fp, fn, tn) with their accuracy, precision, recall and F1.
KNOWN_RESULTS = [
    ((272, 198, 141, 1389), (0.8305, 0.5787234, 0.6585956, 0.6160815)),
    ((267, 253, 146, 1334), (0.8005, 0.5134615, 0.6464891, 0.5723473)),
    ((284, 427, 129, 1160), (0.7220, 0.3994374, 0.6876513, 0.5053381)),
    ((246, 133, 167, 1454), (0.8500, 0.6490765, 0.5956416, 0.6212121)),
]


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Return continuous, heavily tied and tightly clustered scores, one model for each."""
    rng = np.random.default_rng(2)
    p = rng.beta(1, 4, 30_004)
    scores_by_model = {"smooth": p, "tied": p.round(1), "crowded": 0.3 + p * 1e-6}
    columns = {
        "rownumber": np.arange(len(p)),
        "actual": (rng.random(len(p)) < p).astype("int32"),
    }
    return pd.concat(
        pd.DataFrame({"model": name, "p": p, **columns})
        for name, p in scores_by_model.items()
    )


@pytest.mark.parametrize(("counts", "expected"), KNOWN_RESULTS)
def test_metrics_of_known_confusion_counts(spark, counts, expected):
    scores_pdf = pd.DataFrame(
        {
            "actual": np.repeat([1, 0, 1, 0], counts),
            "p": np.repeat([0.9, 0.9, 0.5, 0.5], counts),
        }
    )
    ranked_df = evaluation.rank_scores(
        spark.createDataFrame(scores_pdf.assign(model="m"))
    )
    report = evaluation.model_report(ranked_df).select(
        "accuracy", "precision_pos", "recall_pos", "f1"
    )
    assert tuple(report.first()) == pytest.approx(expected, abs=1e-7)


def test_kolmogorov_pvalue_matches_known_critical_values(spark):
    pvalues = [
        drift.kolmogorov_pvalue(F.lit(statistic))
        for statistic in (0.0, 1.2238, 1.3581, 1.6276)
    ]
    actual = spark.range(1).select(F.array(*pvalues)).first()[0]
    assert actual == pytest.approx([1, 0.1, 0.05, 0.01], abs=1e-4)


def test_approx_auc_is_within_error_bound(spark, scores):
    single_class_pdf = scores[:50].assign(model="one class", actual=np.int32(0))
    scores_df = spark.createDataFrame(
        pd.concat([scores, single_class_pdf])
    ).repartition(5)
    results = {row.model: row[1:] for row in sketches.roc_auc(scores_df).collect()}
    assert results["one class"] == (0, 50, None)
    for model, pdf in scores.groupby("model"):
        expected = (
            pdf.actual.sum(),
            (1 - pdf.actual).sum(),
            compute_auc(pdf.actual, pdf.p),
        )
        assert results[model] == pytest.approx(expected, abs=0.0015)


def test_lift_is_exact_above_approx_decile_thresholds(spark, scores):
    deciles = sketches.lift_above_deciles(
        spark.createDataFrame(scores).repartition(5)
    ).collect()
    assert len(deciles) == 27
    for decile in deciles:
        pdf = scores[scores.model == decile.model]
        above_pdf = pdf[pdf.p > decile.cut_score]
        assert (pdf.p < decile.cut_score).mean() <= decile.cut_no / 10 + 0.001
        assert (pdf.p <= decile.cut_score).mean() >= decile.cut_no / 10 - 0.001
        assert (decile.n_rows, decile.n_above) == (len(pdf), len(above_pdf))
        assert decile.gain == pytest.approx(above_pdf.actual.sum() / pdf.actual.sum())
        assert decile.lift == pytest.approx(above_pdf.actual.mean() / pdf.actual.mean())


def _make_sample(seed: int, shift: float) -> pd.DataFrame:
    values = np.random.default_rng(seed).normal(shift, size=40_000)
    with_extremes = np.r_[values[3:], 1e300, np.inf, np.nan]
    return pd.DataFrame(
        {"tied": values.clip(0), "wild": with_extremes, "flat": 4.0, "void": np.nan}
    )


def test_approx_drift_statistic_is_within_error_bound(spark):
    samples = _make_sample(3, 0.0), _make_sample(4, 0.1)
    sample_dfs = [spark.createDataFrame(sample).repartition(5) for sample in samples]
    results = sketches.drift_statistic(*sample_dfs, list(samples[0])).collect()
    assert len(results) == 4
    for name, n_base, n_cur, d_stat in results:
        baseline, current = (
            np.sort(sample[name][np.isfinite(sample[name])]) for sample in samples
        )
        assert (n_base, n_cur) == (len(baseline), len(current))
        if name == "void":
            assert d_stat is None
            continue
        grid = np.r_[baseline, current]
        cdfs = [
            sample.searchsorted(grid, "right") / len(sample)
            for sample in (baseline, current)
        ]
        assert d_stat == pytest.approx(np.abs(cdfs[0] - cdfs[1]).max(), abs=0.0015)


def test_column_profile_is_within_error_bounds(spark):
    sample = _make_sample(5, 0.3)
    profile_df = sketches.column_profile(
        spark.createDataFrame(sample).repartition(5), list(sample)
    )
    results = {row.column_name: row for row in profile_df.collect()}
    assert results["flat"][1:] == (len(sample), 4.0, 1, True)
    assert results["void"][1:] == (0, None, 0, True)
    for name in ("tied", "wild"):
        values, row = sample[name][np.isfinite(sample[name])], results[name]
        assert (row.n_present, row.is_constant) == (len(values), False)
        assert (
            max(
                (values < row.approx_median).mean(), (values > row.approx_median).mean()
            )
            < 0.501
        )
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)
