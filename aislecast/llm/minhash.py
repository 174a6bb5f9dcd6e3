"""MinHash signatures, and tuning of match thresholds and LSH bands for a target false negative rate."""

import math
from itertools import accumulate

import numpy as np

from aislecast.llm.arrays import mix, random_odd_multipliers

NUM_PERMUTATIONS = 128


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_perm: int = NUM_PERMUTATIONS
) -> np.ndarray:
    """Compute one MinHash signature row per set of shingle hashes. Every set must be non-empty.

    Each value encodes both a coordinate and its minimum hash. The probability that two sets match in a coordinate
    equals their Jaccard similarity.
    """
    min_hashes = np.empty((num_perm, len(bounds) - 1), np.uint64)
    # Force hashes to be odd: multiplication permutes odd numbers, but zero would be the minimum of every permutation.
    odd_hashes = shingles | np.uint64(1)
    permuted = np.empty_like(shingles)
    for multiplier, row in zip(random_odd_multipliers(num_perm, seed=1), min_hashes):
        np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), bounds[:-1], out=row
        )
    return np.ascontiguousarray(mix(min_hashes).T)


def match_threshold(
    similarity: float, miss_rate: float, num_perm: int = NUM_PERMUTATIONS
) -> int:
    """Return how many coordinates must match, keeping the false negative rate at ``similarity`` within ``miss_rate``."""
    binomial_pmf = (
        math.comb(num_perm, k) * similarity**k * (1 - similarity) ** (num_perm - k)
        for k in range(num_perm)
    )
    return max(sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)), 1)


def tune_bands(
    similarity: float, miss_rate: float, num_perm: int = NUM_PERMUTATIONS
) -> tuple[int, int]:
    """Return LSH ``(bands, rows)`` with a false negative rate of at most ``miss_rate`` at ``similarity``.

    Prefers the most rows per band, then the fewest bands.
    """
    for rows_per_band in range(num_perm, 0, -1):
        for num_bands in range(1, num_perm // rows_per_band + 1):
            if (1 - similarity**rows_per_band) ** num_bands <= miss_rate:
                return num_bands, rows_per_band
    raise ValueError(
        f"{num_perm} coordinates cannot find pairs at {similarity} that reliably"
    )
