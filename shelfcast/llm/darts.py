"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds a Poisson process of points ("darts") in the (weight, rank) plane. A dart
hits a weighted set if its weight is below that element's weight in the set. Darts are hashed to
signature coordinates, and each coordinate keeps the dart with the minimum rank. Two signatures
match at a coordinate with probability equal to the weighted Jaccard similarity of their sets.

Only low-rank darts are generated, so a signature of length k for a set of n elements takes about
k log k + n steps, rather than their product.
"""

import math
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    group_sums,
    mix64,
    sizes_to_group_ids,
    batch_slices,
    concat_ranges,
)

# Generate darts in batches that fit in the CPU cache.
DARTS_PER_BATCH = 2**15
POISSON_BITS = 16


class WeightedSets(NamedTuple):
    """Set i holds the hashed `elements[bounds[i]:bounds[i + 1]]` and positive integer `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return group_sums(self.weights, self.bounds)

    def take(self, indices: np.ndarray) -> "WeightedSets":
        """Return the sets at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        element_idx = concat_ranges(self.bounds[indices], sizes)
        return WeightedSets(
            self.elements[element_idx],
            self.weights[element_idx],
            sizes_to_bounds(sizes),
        )


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table from `POISSON_BITS` random bits to the dart count of a unit area."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
    levels = (np.arange(2**POISSON_BITS) + 0.5) / 2**POISSON_BITS
    return np.searchsorted(cdf, levels).astype(np.uint8)


def _min_dart_ranks(
    sets: WeightedSets, rank_limits: np.ndarray, size: int, poisson: np.ndarray
) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate, over areas below the set's rank limit.

    Region r of an element covers weights from 2^r - 1 to 2^(r+1) - 1 and is split along the rank
    axis into unit areas. An area's darts depend only on the element, region and area index.
    """
    n_regions = np.frexp(sets.weights)[1]
    element_idx = sizes_to_group_ids(n_regions)
    widths = 1 << concat_ranges(0, n_regions)
    set_idx = sizes_to_group_ids(np.diff(sets.bounds))[element_idx]
    coverage = (sets.weights[element_idx] - widths + 1) / widths
    region_seeds = mix64(
        sets.elements[element_idx] + widths.view(np.uint64) * GOLDEN_GAMMA
    )

    n_areas = np.ceil(rank_limits[set_idx] * widths).astype(np.int64)
    regions = sizes_to_group_ids(n_areas)
    areas = concat_ranges(0, n_areas)
    area_seeds = mix64(region_seeds[regions] + areas.view(np.uint64))

    n_darts = poisson[(area_seeds >> 64 - POISSON_BITS).view(np.int64)].astype(np.int64)
    area_idx = sizes_to_group_ids(n_darts)
    darts = mix64(area_seeds[area_idx] + concat_ranges(0, n_darts).view(np.uint64))
    regions = regions[area_idx]
    ranks = (areas[area_idx] + (darts >> 32).view(np.int64) / 2**32) / widths[regions]
    darts = darts.view(np.int64)
    ranks[(darts & 0xFFFF) / 2**16 >= coverage[regions]] = np.inf
    coordinates = (darts >> 16 & 0xFFFF) * size >> 16

    min_ranks = np.full(len(rank_limits) * size, np.inf)
    np.minimum.at(min_ranks, set_idx[regions] * size + coordinates, ranks)
    return min_ranks.reshape(-1, size)


def dart_minhash_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of `size` values per non-empty set, using dart ranks as fingerprints."""
    poisson = _poisson_quantiles()
    totals = sets.totals()
    signatures = np.full((len(totals), size), np.inf)
    pending = np.flatnonzero(totals)
    n_darts = math.ceil(size * (math.log(size) + 3))
    while len(pending):
        limits = n_darts / totals[pending]
        for batch in batch_slices(
            np.diff(sets.bounds)[pending] + n_darts, DARTS_PER_BATCH
        ):
            indices = pending[batch]
            signatures[indices] = _min_dart_ranks(
                sets.take(indices), limits[batch], size, poisson
            )
        # A signature is final only if all ranks are below the limit; retry others with more darts.
        pending = pending[signatures[pending].max(axis=1) >= limits]
        n_darts = 2 * n_darts
    return signatures.view(np.uint64)
