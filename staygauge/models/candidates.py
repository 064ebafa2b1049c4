"""Hyperparameters, defaults and search grids for each classifier family."""

import itertools
import json
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

SEED = 42
N_DRAWS = 10
# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30
# Capped because boosting stores sums for every possible node of a tree.
MAX_BOOSTED_DEPTH = 10


@dataclass(frozen=True)
class Candidate:
    """A classifier family with one hyperparameter configuration."""

    family: ClassVar[str]

    def to_json(self) -> str:
        """Serialise the hyperparameters as a JSON object."""
        return json.dumps(asdict(self))


@dataclass(frozen=True)
class Forest(Candidate):
    """Random forest with bootstrap sampling and a random feature subset per split."""

    family: ClassVar[str] = "forest"
    n_estimators: int = 100
    max_depth: int = MAX_TREE_DEPTH


@dataclass(frozen=True)
class Tree(Candidate):
    """Single decision tree using Gini impurity."""

    family: ClassVar[str] = "tree"
    n_estimators: ClassVar[int] = 1
    max_depth: int = MAX_TREE_DEPTH


@dataclass(frozen=True)
class Logistic(Candidate):
    """L2-regularised logistic regression, minimising ``0.5 * ||w||^2 + C * sum(log_loss)``."""

    family: ClassVar[str] = "logistic"
    C: float = 1


@dataclass(frozen=True)
class Boosted(Candidate):
    """Gradient-boosted trees fitted with Newton steps on the log loss.

    ``subsample`` and ``colsample_bytree`` are the fractions of rows and features sampled per tree.
    A split requires a gain above ``gamma`` and a hessian sum of at least ``min_child_weight`` in
    each child. ``reg_alpha`` and ``reg_lambda`` are L1 and L2 penalties on leaf values.
    """

    family: ClassVar[str] = "boosted"
    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    gamma: float = 0
    min_child_weight: float = 1
    reg_alpha: float = 0
    reg_lambda: float = 1

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_BOOSTED_DEPTH:
            raise ValueError(
                f"The depth of boosted trees must be from 1 to {MAX_BOOSTED_DEPTH}"
            )


# Hyperparameter search space for each classifier family.
PARAM_GRIDS = {
    Forest: {"n_estimators": (50, 100), "max_depth": (5, 10)},
    Tree: {"max_depth": (3, 5, 10)},
    Logistic: {"C": (0.01, 0.1, 1, 10)},
    Boosted: {
        "n_estimators": (100, 200, 300),
        "max_depth": (3, 4, 5, 6),
        "learning_rate": (0.01, 0.05),
        "subsample": (0.8, 1.0),
        "colsample_bytree": (0.7, 0.8),
        "gamma": (0, 0.1, 0.3),
        "min_child_weight": (1, 3),
        "reg_alpha": (0, 0.1),
        "reg_lambda": (1, 2),
    },
}

# Hyperparameters of the boosted model used for serving.
SERVED_BOOSTED = Boosted(n_estimators=100, max_depth=4, learning_rate=0.05)


def sample_candidates(
    candidate_cls: type[Candidate],
    grid: Mapping[str, Sequence] | None = None,
    n_draws: int = N_DRAWS,
    seed: int = SEED,
) -> list[Candidate]:
    """Sample ``n_draws`` candidates without replacement, or return all if the grid is no larger."""
    grid = PARAM_GRIDS[candidate_cls] if grid is None else grid
    combinations = list(itertools.product(*grid.values()))
    if len(combinations) > n_draws:
        combinations = random.Random(seed).sample(combinations, n_draws)
    return [candidate_cls(**dict(zip(grid, values))) for values in combinations]


def baseline_candidates() -> list[Candidate]:
    """Return one candidate per classifier family, with default hyperparameters."""
    return [cls() for cls in PARAM_GRIDS]


def tuning_candidates() -> list[Candidate]:
    """Return the hyperparameter tuning candidates for all classifier families."""
    return [candidate for cls in PARAM_GRIDS for candidate in sample_candidates(cls)]
