"""Model selection: fit candidates and compare them by cross-validated F1.

Spark ML's ``CrossValidator`` does not support steps such as class balancing, which must apply to
the training folds but not to the held-out fold.
"""

import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge.functions.decisions import DEFAULT_CUT
from staygauge.models.boosting import fit_boosted
from staygauge.models.candidates import Boosted, Candidate, Forest
from staygauge.models.columns import with_probabilities
from staygauge.models.deep_trees import fit_deep_trees, find_source_candidate
from staygauge.models.forests import fit_forests
from staygauge.models.model import Model
from staygauge.models.spark_ml import fit_with_spark_ml
from staygauge.models.stored_trees import AnyModel
from staygauge.models.training_sets import (
    FOLDS,
    FULL_SET_NO,
    FittedModels,
    TrainingSets,
)
from staygauge.schema import LABEL
from staygauge.session import run_concurrently

# Above this row count, Spark ML's per-row, per-tree state makes forest training slow.
_MOST_SPARK_ML_FOREST_ROWS = 500_000
# Above this row count, deep trees have too many nodes for Spark ML, which holds them in one JVM.
_MOST_SPARK_ML_DEEP_ROWS = 20_000


def _select_fit_function(
    candidate: Candidate, candidates: Sequence[Candidate], n_rows: int
) -> Callable:
    """Choose the fit function for a candidate, given the size of the training set."""
    if isinstance(candidate, Boosted):
        return fit_boosted
    if n_rows > _MOST_SPARK_ML_DEEP_ROWS and find_source_candidate(
        candidate, candidates
    ):
        return fit_deep_trees
    if n_rows > _MOST_SPARK_ML_FOREST_ROWS and isinstance(candidate, Forest):
        return fit_forests
    return fit_with_spark_ml


def fit_all(
    sets: TrainingSets,
    candidates: Sequence[Candidate],
    set_nos: Sequence[int] | None = None,
) -> FittedModels:
    """Fit every candidate on the given training sets, or on all sets by default.

    A set that is missing a class produces constant models.
    """
    set_nos = set_nos or sets.set_nos
    trainable_set_nos = list(filter(sets.can_learn, set_nos))
    fitted_models = {
        (candidate, set_no): Model.constant(
            candidate.family, sets.width, *sets.classes(set_no)
        )
        for candidate in candidates
        for set_no in set(set_nos) - set(trainable_set_nos)
    }
    fit_groups = defaultdict(list)
    for set_no in trainable_set_nos:
        fit_fns = {
            c: _select_fit_function(c, candidates, sum(sets.classes(set_no)))
            for c in candidates
        }
        for fit_fn in dict.fromkeys(fit_fns.values()):
            fit_groups[
                fit_fn, tuple(c for c in fit_fns if fit_fns[c] is fit_fn)
            ].append(set_no)
    jobs = [
        partial(fit_fn, sets, group_set_nos, group)
        for (fit_fn, group), group_set_nos in fit_groups.items()
    ]
    for group_models in run_concurrently(sets.rows.sparkSession, jobs):
        fitted_models.update(group_models)
    return fitted_models


def fit_models(
    examples_df: DataFrame,
    width: int,
    candidates: Sequence[Candidate],
    balanced: bool = False,
) -> list[AnyModel]:
    """Fit each candidate on all labelled examples."""
    with TrainingSets.build(examples_df, width, balanced=balanced) as sets:
        fitted_models = fit_all(sets, candidates)
    return [fitted_models[candidate, FULL_SET_NO] for candidate in candidates]


def predict_out_of_fold(
    examples_df: DataFrame, fitted_models: FittedModels, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return the out-of-fold probability ``p`` for each example and ``candidate_no``."""

    def score_fold(fold: int) -> DataFrame:
        models = [fitted_models[candidate, fold] for candidate in candidates]
        return with_probabilities(
            examples_df.filter(F.col("fold") == fold), models, "scores"
        ).select(
            "rownumber",
            "fold",
            F.col(LABEL).alias("actual"),
            F.posexplode("scores").alias("candidate_no", "p"),
        )

    return reduce(DataFrame.union, map(score_fold, FOLDS))


class FoldResult(NamedTuple):
    """Evaluation counts for one model on its held-out fold."""

    n_rows: int = 0
    n_churners: int = 0
    tp: int = 0
    fp: int = 0

    @property
    def f1(self) -> float:
        """F1 score of the churn class."""
        return 2 * self.tp / max(self.tp + self.fp + self.n_churners, 1)


@dataclass(frozen=True)
class CrossValidation:
    """Per-fold cross-validation results for each candidate."""

    folds: Mapping[Candidate, Sequence[FoldResult]]

    @classmethod
    def of(
        cls, scores_df: DataFrame, candidates: Sequence[Candidate]
    ) -> "CrossValidation":
        """Aggregate the scores from ``predict_out_of_fold`` at the default decision threshold."""
        is_flagged = F.col("p") > DEFAULT_CUT
        is_churner = F.col("actual") == 1
        counts_df = scores_df.groupBy("candidate_no", "fold").agg(
            F.count("*"),
            F.count_if(is_churner),
            F.count_if(is_flagged & is_churner),
            F.count_if(is_flagged & ~is_churner),
        )
        folds = {candidate: [FoldResult()] * len(FOLDS) for candidate in candidates}
        for candidate_no, fold, *counts in counts_df.collect():
            folds[candidates[candidate_no]][fold] = FoldResult(*counts)
        return cls(folds)

    def f1_scores(self, candidate: Candidate) -> list[float]:
        """Return the candidate's F1 score on each fold."""
        return [result.f1 for result in self.folds[candidate]]

    def mean_f1(self, candidate: Candidate) -> float:
        """Return the mean of the candidate's F1 scores."""
        return statistics.fmean(self.f1_scores(candidate))

    def std_f1(self, candidate: Candidate) -> float:
        """Return the population standard deviation of the candidate's F1 scores."""
        return statistics.pstdev(self.f1_scores(candidate))

    def best(self, candidates: Iterable[Candidate]) -> Candidate:
        """Return the candidate with the highest mean F1, choosing the first on ties."""
        return max(candidates, key=self.mean_f1)
