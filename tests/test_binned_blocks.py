"""Test the blocks of binned rows used to train trees."""

from functools import partial
from unittest.mock import Mock

import numpy as np

from staygauge.models import boosting
from staygauge.models.training_sets import TrainingSets, with_folds
from staygauge.queries.inputs import load_encoded_examples
from staygauge.session import run_concurrently


def test_binning_before_shuffle_preserves_rows_and_set_membership(
    spark, small_dir, any_limits
):
    with TrainingSets.build(
        with_folds(load_encoded_examples(spark, small_dir)[0]), 13, (0, 1)
    ) as sets:
        binning = boosting.binning_of(sets, (0, 1))
        pdf = sets.rows.toPandas()
        blocks = (
            boosting.build_binned_blocks(sets, (0, 1), binning, 1).map(tuple).collect()
        )
    keys = pdf.row_key.astype("u4")
    bins = binning.apply(np.stack(pdf.inputs))
    expected = np.column_stack([pdf.set_no, keys, pdf.exited, bins.T]).tolist()
    actual = [
        [set_no, *row]
        for set_no, bins, labels, keys, _ in blocks
        for row in np.column_stack([keys, labels, bins.T]).tolist()
    ]
    assert sorted(actual) == sorted(expected)


def test_concurrent_fits_compute_bins_once_per_set(spark, small_dir, monkeypatch):
    monkeypatch.setattr(boosting, "bin_cuts", Mock(wraps=boosting.bin_cuts))
    with TrainingSets.build(
        with_folds(load_encoded_examples(spark, small_dir)[0]), 13, (0, 1)
    ) as sets:
        tasks = [
            partial(boosting.binning_of, sets, [set_no]) for set_no in (0, 1, 0, 0)
        ]
        first, second, *repeats = run_concurrently(spark, tasks)
    assert boosting.bin_cuts.call_count == 2 and repeats == [first, first]
    assert first.upper_edges.tolist() != second.upper_edges.tolist()
