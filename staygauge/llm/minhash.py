"""Jaccard similarity of documents: shingling, bottom-k MinHash sketches and threshold checks."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from staygauge.llm.shingles import shingle_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate matching.

    ``miss_chance`` bounds the sketches' false-negative probability for a pair exactly at the
    threshold; the probability drops steeply above it. Pairs below the threshold never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    k: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.k < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be at least 1, and the threshold must lie in (0, 1]"
            )

    @property
    def least_estimate(self) -> float:
        """Jaccard estimate cutoff: the ``miss_chance`` quantile for a pair at the threshold."""
        t, k = self.threshold, self.k
        pmf = (math.comb(k, n) * t**n * (1 - t) ** (k - n) for n in range(k + 1))
        return max(sum(tail <= self.miss_chance for tail in accumulate(pmf)), 1) / k

    def reaches(self, n_shared: Column, n_total: Column) -> Column:
        """Check whether ``n_shared / n_total`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            n_shared.cast("bigint") * ratio.denominator
            >= n_total.cast("bigint") * ratio.numerator
        )

    def is_likely(self, left: Column, right: Column) -> Column:
        """Check whether the Jaccard estimate from two sketches is at least ``least_estimate``."""
        union_sketch = F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)
        intersection = F.array_intersect(union_sketch, F.array_intersect(left, right))
        return F.size(intersection) >= F.size(union_sketch) * self.least_estimate - 1e-9

    def _words(self, text: str) -> tuple[list[bytes], int]:
        words = text.encode().lower().split()
        return words, min(self.shingle_words, len(words)) or 1

    def hashes(self, text: str) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        hashes = np.sort(shingle_hashes(*self._words(text)))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def sketch(self, text: str) -> tuple[int, np.ndarray]:
        """Return the number of distinct shingles and their ``k`` smallest hashes."""
        hashes = self.hashes(text)
        return len(hashes), hashes[: self.k]

    def overlap(self, *texts: str) -> tuple[int, int]:
        """Return the intersection and union sizes of two texts' unhashed shingle sets."""
        left, right = (
            set(zip(*(words[offset:] for offset in range(shingle_size))))
            for words, shingle_size in map(self._words, texts)
        )
        n_shared = len(left & right)
        return n_shared, len(left) + len(right) - n_shared
