"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one shard's text.

For any two positions there is a shift below `PERIOD` that moves both onto the cover. Once the
suffixes on the cover are ranked, two suffixes that share their first `PERIOD` bytes can be ordered
with a single rank comparison, regardless of the length of their common prefix. Each bucket of
suffixes can therefore be sorted independently, without holding the full suffix array in memory.
"""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import is_new, find_runs

# A difference cover modulo 64: every residue is the difference of two of these values.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 2**16
KEY_BYTES = 8


def prefixes(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of the first `length` bytes of each suffix at least that long."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))


class _IncrementalSort:
    """Sorts items by successive tie-breaking keys. `tied` holds the indices of unresolved ties."""

    def __init__(self, items: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        self.items = items[order]
        self.is_first = is_new(keys[order])
        self.tied = np.flatnonzero(~(self.is_first & np.roll(self.is_first, -1)))

    def undecided(self) -> np.ndarray:
        """Return the items that are still tied with an adjacent item."""
        return self.items[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each run of tied items by `keys`, which has one key per item in `undecided()`."""
        is_first = self.is_first[self.tied]
        key_changed = is_new(keys) & ~is_first
        if not key_changed.any():
            return
        group_ids = np.cumsum(is_first) - 1
        needs_split = np.zeros(group_ids[-1] + 1, dtype=bool)
        needs_split[group_ids[key_changed]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        key_order = to_sort[np.argsort(keys[to_sort])]
        order = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(key_order))) & 0xFFFFFFFF
        ]
        self.items[self.tied[to_sort]] = self.items[self.tied[order]]
        is_first[to_sort] |= is_new(keys[order])
        self.is_first[self.tied[to_sort]] = is_first[to_sort]
        self.tied = self.tied[~(is_first & np.roll(is_first, -1))]


class SuffixSorter:
    """Sorts selected suffixes of a text, storing ranks only for the difference cover sample."""

    def __init__(self, text: bytes):
        size = (len(text) // PERIOD + 2) * PERIOD
        padded = text.ljust(size + PERIOD + KEY_BYTES, b"\0")
        self._keys = prefixes(padded, KEY_BYTES)
        on_cover = np.isin(
            np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD,
            DIFFERENCE_COVER,
        )
        self._shifts = (on_cover[:, None] & on_cover[None]).argmax(axis=2)
        self._slots = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
        )

    def sorted_buckets(
        self, positions: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions`, one bucket at a time.

        Suffixes with the same first `KEY_BYTES` bytes are always in the same bucket.
        """
        prefix_keys = self._key(positions)
        stride = max(1, bucket_suffixes // 64)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[:: bucket_suffixes // stride]
        )[1:]
        bucket_ids = np.searchsorted(splitters, prefix_keys, side="right")
        bucket_ids = bucket_ids.astype(np.min_scalar_type(len(splitters)))
        for bucket_id in range(len(splitters) + 1):
            sorter = self._by_period(positions[bucket_ids == bucket_id])
            self._settle_by_ranks(sorter)
            yield sorter.items

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self._keys[positions].view(">u8").astype(np.uint64)

    def _slot(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._slots[positions & PERIOD - 1]
        )

    def _by_period(self, positions: np.ndarray) -> _IncrementalSort:
        """Sort suffixes by their first `PERIOD` bytes."""
        sorter = _IncrementalSort(positions, self._key(positions))
        for offset in range(KEY_BYTES, PERIOD, KEY_BYTES):
            sorter.refine(self._key(sorter.undecided() + offset))
        return sorter

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the cover's suffixes by prefix doubling; shifts by `PERIOD` stay on the cover."""
        sorter = self._by_period(sample)
        sorter.items = self._slot(sorter.items)
        ranks = np.empty(len(sample), np.int32)
        step = len(DIFFERENCE_COVER)
        while True:
            ranks[sorter.items] = np.cumsum(sorter.is_first, dtype=np.int32)
            if not len(sorter.tied):
                return ranks
            lookahead = sorter.undecided() + step
            # When the lookahead is out of bounds, the shorter suffix sorts first.
            sorter.refine(
                np.where(
                    lookahead < len(ranks),
                    ranks.take(lookahead, mode="clip"),
                    -lookahead,
                )
            )
            step *= 2

    def _settle_by_ranks(self, sorter: _IncrementalSort) -> None:
        """Quicksort all runs of tied suffixes at once, comparing ranks on the cover."""
        rng = np.random.default_rng(0)
        while len(sorter.tied):
            suffixes = sorter.undecided()
            starts, sizes = find_runs(sorter.is_first[sorter.tied])
            pivots = np.repeat(
                suffixes[starts + (rng.random() * sizes).astype(int)], sizes
            )
            shifts = self._shifts[suffixes & PERIOD - 1, pivots & PERIOD - 1]
            suffix_ranks, pivot_ranks = (
                self._ranks[self._slot(pos + shifts)] for pos in (suffixes, pivots)
            )
            sorter.refine(np.sign(suffix_ranks - pivot_ranks))
