"""Test that multi-sample drift detection is exact while sorting few baseline values."""

from collections import Counter

import numpy as np
import pytest

from staygauge.core.frames import create_local_df
from staygauge.operators import drift

BASE_SCHEMA = "column_name string, value double"
SAMPLE_SCHEMA = f"sample int, {BASE_SCHEMA}"


def brute_force_ks_statistic(baseline: list, current: list) -> tuple:
    """Return both non-null counts and the KS statistic, which is None if the test is skipped."""
    samples = [
        np.sort([value for value in sample if value is not None])
        for sample in (baseline, current)
    ]
    sizes = tuple(map(len, samples))
    values = np.concatenate(samples)
    if 0 in sizes or all(sample[0] == sample[-1] for sample in samples):
        return *sizes, None
    baseline_cdf, current_cdf = (
        np.searchsorted(sample, values, "right") / len(sample) for sample in samples
    )
    return *sizes, np.abs(baseline_cdf - current_cdf).max()


def test_ks_statistics_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(5)
    generators = {
        "spread": lambda n: rng.normal(0, 1e4, n),
        "in_few_bins": lambda n: rng.normal(1e5, 100, n),
        "in_one_bin": lambda n: 1e9 + rng.random(n),
        "ties": lambda n: rng.integers(-3, 4, n) * 1.0,
        "hot_value": lambda n: 5e4 + rng.normal(size=n) * (rng.random(n) < 0.6),
        "extremes": lambda n: rng.choice(
            [-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.7e308], n
        ),
        "constant": lambda n: np.full(n, 7.0),
    }
    baselines = {
        name: [None, *generate(300).tolist()] for name, generate in generators.items()
    }
    samples = {
        (key, name): [None, *generate(size).tolist()]
        for key, size in {None: 30, 0: 0, 1: 1, 2: 2, 3: 25, 4: 400}.items()
        for name, generate in generators.items()
    }
    samples |= {(5, name): values * 2 for name, values in baselines.items()}
    samples |= {(6, name): [-2e9, -2e9] for name in baselines}
    baselines |= {"only_nulls": [None], "absent": []}
    samples |= {(7, name): [2e9, 3e9] for name in baselines}

    baseline_rows = [
        (name, value) for name, values in baselines.items() for value in values
    ]
    sample_rows = [(*key, value) for key, values in samples.items() for value in values]
    baseline_df = create_local_df(spark, baseline_rows, BASE_SCHEMA)
    current_df = create_local_df(spark, sample_rows, SAMPLE_SCHEMA)
    report = drift.compare_with_baseline(baseline_df, current_df, ["sample"]).collect()
    assert len(report) == len(samples)
    actual = {row[:2]: (row.n_base, row.n_cur, row.d_stat) for row in report}
    assert actual == {
        key: brute_force_ks_statistic(baselines[key[1]], values)
        for key, values in samples.items()
    }


@pytest.fixture
def totalled(monkeypatch):
    """Count the values passed to ``running_totals``, keyed by the first count column."""
    n_values = Counter()
    original = drift.running_totals

    def spy_running_totals(df, group, order, counts):
        if order == "value":
            n_values[counts[0]] += df.count()
        return original(df, group, order, counts)

    monkeypatch.setattr(drift, "running_totals", spy_running_totals)
    return n_values


def create_balances_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "'balance' as column_name", "double(id) as value"
    )


def test_only_large_samples_are_split_into_ranges(spark, totalled, tiny_limits):
    baseline_df = create_balances_df(spark, 300)
    current_df = baseline_df.selectExpr(
        "if(value < 100, 0, int(value / 10)) as sample", "*"
    )
    report = drift.compare_with_baseline(baseline_df, current_df, ["sample"])
    assert Counter(row.n_cur for row in report.collect()) == {100: 1, 10: 20}
    assert totalled["cur"] == 100


def test_most_baseline_values_are_never_sorted(spark, totalled):
    baseline_df = create_balances_df(spark, 100_000)
    current_df = baseline_df.filter("value < 50000 and value % 10 = 9").selectExpr(
        "1 as sample", "*"
    )
    (row,) = drift.compare_with_baseline(baseline_df, current_df, ["sample"]).collect()
    assert (row.n_base, row.n_cur, row.d_stat) == (100_000, 5_000, 0.5)
    assert 0 < totalled["base"] < 1_000
