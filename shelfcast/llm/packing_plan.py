"""Plan sequence packing from a length histogram using non-negative least squares.

Follows Krell et al. (2021). The size of a plan depends on the context window, not on the corpus.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many size bins, which costs half a bin of padding per piece.
N_SIZES = 256
# A combination has up to three pieces, or up to this many pieces of each of two sizes.
MAX_REPEATS = 8
# Minimum sequence fill ratio for packing residual pieces whole; below it they are split to fit.
MIN_FILL = 0.99


class Placement(NamedTuple):
    """Placement of `n_pieces` pieces of the same `length`, with ranks starting at `first_rank`.

    The pieces go into consecutive sequences, `side_by_side` adjacent pieces per sequence.
    `position` is the token offset of the first piece from the start of sequence 0.
    """

    length: int
    first_rank: int
    n_pieces: int
    side_by_side: int
    position: int


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes `||matrix @ x - target||` (Lawson-Hanson algorithm)."""
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, dtype=int)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(10 * len(target) if len(solution) else 0):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                break
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[active] = np.maximum(
                0, current + step_sizes.min() * (unconstrained - current)
            )
            solution[active[infeasible[step_sizes.argmin()]]] = 0
            active = active[solution[active] > 0]
        solution[active] = unconstrained
    return solution


def find_exact_fit_combinations(
    sizes: Sequence[int], capacity: int
) -> list[tuple[int, ...]]:
    """Return combinations of `sizes` that sum to `capacity` (see `MAX_REPEATS` for the limits)."""
    available = set(sizes)
    combinations = {(capacity,)} if capacity in available else set()
    for first, second in combinations_with_replacement(sizes, 2):
        if capacity - first - second in available:
            combinations.add(tuple(sorted((first, second, capacity - first - second))))
    for size in sizes:
        for count, other_count in combinations_with_replacement(
            range(1, MAX_REPEATS + 1), 2
        ):
            other_size, remainder = divmod(capacity - count * size, other_count)
            if other_size in available and not remainder:
                combinations.add(
                    tuple(sorted([size] * count + [other_size] * other_count))
                )
    return sorted(combinations)


class _Planner:
    """Assigns a histogram's pieces to sequences; `left` counts the unplaced pieces per length."""

    def __init__(self, histogram: np.ndarray):
        self.histogram = histogram
        self.left = histogram.copy()
        self.window = len(histogram) - 1
        self.placements: list[Placement] = []
        self.n_sequences = 0

    def pack_by_least_squares(self) -> None:
        """Pack exact-fit combinations, with repeat counts fitted to approximate the histogram."""
        bin_width = -(-self.window // N_SIZES)
        capacity = self.window // bin_width
        sizes = np.minimum(-(-np.arange(self.window + 1) // bin_width), capacity)
        counts = np.bincount(sizes, self.left).astype(np.int64)
        combinations = find_exact_fit_combinations(
            np.flatnonzero(counts).tolist(), capacity
        )
        usage = np.array([np.bincount(c, minlength=capacity + 1) for c in combinations])
        usage = usage.reshape(-1, capacity + 1)
        repeats = np.rint(
            non_negative_least_squares(usage.T.astype(float), counts.astype(float))
        )
        max_length_by_size = (
            np.searchsorted(sizes, np.arange(capacity + 1), side="right") - 1
        )
        for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            piece_sizes = list(combinations[index])
            n_to_pack = int(
                min(repeats[index], *(counts[piece_sizes] // usage[index, piece_sizes]))
            )
            counts -= n_to_pack * usage[index]
            while n_to_pack:
                lengths = Counter()
                for size in piece_sizes:
                    lengths[self._longest(max_length_by_size[size], lengths)] += 1
                n_to_pack -= self._repeat(lengths, n_to_pack)

    def pack_residuals(self) -> None:
        """Pack the remaining pieces greedily, longest first; concatenate those that fit poorly."""
        deferred = np.zeros_like(self.left)
        while self.left.any():
            lengths, free_tokens = Counter(), self.window
            while length := self._longest(free_tokens, lengths):
                lengths[length] = min(int(self.left[length]), free_tokens // length)
                free_tokens -= lengths[length] * length
            if free_tokens <= (1 - MIN_FILL) * self.window:
                self._repeat(lengths, int(self.left.max()))
            else:
                longest = max(lengths)
                deferred[longest], self.left[longest] = self.left[longest], 0
        self.left, position = deferred, self.n_sequences * self.window
        for length in np.flatnonzero(deferred)[::-1].tolist():
            position = self._place(length, int(deferred[length]), 1, position)

    def _longest(self, max_length: int, reserved: Counter) -> int:
        """Return the longest unplaced length <= `max_length`, excluding `reserved` pieces, or 0."""
        lengths = np.flatnonzero(self.left[: max_length + 1])[::-1]
        return next((int(n) for n in lengths if self.left[n] > reserved[n]), 0)

    def _repeat(self, lengths: Counter, max_sequences: int) -> int:
        """Add up to `max_sequences` sequences with these piece lengths; return the number added."""
        n_sequences = min(
            max_sequences,
            *(int(self.left[length]) // n for length, n in lengths.items()),
        )
        position = self.n_sequences * self.window
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            position = self._place(length, per_sequence, n_sequences, position)
        self.n_sequences += n_sequences
        return n_sequences

    def _place(
        self, length: int, per_sequence: int, n_sequences: int, position: int
    ) -> int:
        first_rank = int(self.histogram[length] - self.left[length])
        n_pieces = per_sequence * n_sequences
        self.placements.append(
            Placement(length, first_rank, n_pieces, per_sequence, position)
        )
        self.left[length] -= n_pieces
        return position + per_sequence * length


def plan_placements(histogram: np.ndarray) -> list[Placement]:
    """Return placements for all pieces, given the count of each length from 0 to the window."""
    planner = _Planner(histogram)
    planner.pack_by_least_squares()
    planner.pack_residuals()
    return planner.placements
