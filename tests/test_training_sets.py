"""Tests for the temporary storage used by training sets."""

from pathlib import Path
from urllib.parse import urlparse

from staygauge.models import training_sets
from staygauge.models.training_sets import TrainingSets, with_folds
from staygauge.queries.inputs import load_encoded_examples
from tests.support import assert_tables_equal


def test_batched_balancing_matches_single_pass_and_checkpoints_are_removed(
    spark, small_dir, monkeypatch
):
    examples_df = with_folds(load_encoded_examples(spark, small_dir)[0])
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    with TrainingSets.build(examples_df, 13, (0, 3), balanced=True) as single_pass_sets:
        assert set(checkpoint_dir.glob("rdd-*")) <= initial_checkpoints
        monkeypatch.setattr(training_sets, "_ROWS_BALANCED_AT_ONCE", 1)
        with TrainingSets.build(examples_df, 13, (0, 3), balanced=True) as batched_sets:
            assert batched_sets.class_sizes == single_pass_sets.class_sizes
            assert_tables_equal(batched_sets.rows, single_pass_sets.rows)
