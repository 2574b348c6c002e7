"""Find duplicate text windows without shuffling every window.

A window is a fixed-length sequence of symbols (bytes or words). Its *anchor* is the minimum hash of
the shorter n-grams it contains (winnowing: Schleimer et al., 2003), so identical windows share an
anchor, and adjacent windows usually do. Consecutive windows with the same anchor form an *excerpt*.

1. Count anchors per block, then sum the counts per shard. An anchor that occurs only once in the
   corpus cannot belong to a duplicate window, so most text is pruned at this stage.
2. Shuffle excerpts with a shared anchor to that anchor's shard and compare their content.

Hashes are only used to route windows, so a collision adds work but cannot change the result.
Identical excerpts are deduplicated on both sides of the shuffle. To limit skew, windows with a hot
anchor are partitioned by their content hash instead.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    sizes_to_bounds,
    is_new,
    mix64,
    rolling_hash,
    find_runs,
    sliding_extreme,
)
from shelfcast.llm.blocks import (
    Blocks,
    unpack_records,
    pack_messages,
    record_senders,
    with_sender,
)
from shelfcast.llm.text import binary_array, raw_bytes

# Anchors above this count are hot keys that would overload a single shard.
MAX_ANCHOR_COUNT = 8192
# Hash windows in chunks that fit in the CPU cache.
WINDOWS_PER_CHUNK = 2**15
MAX_EXCERPT_WINDOWS = 512
MAX_ID = np.iinfo(np.int64).max

ANCHOR_COUNTS_SCHEMA = "address int, anchor array<long>, count array<long>"
REPEATS_SCHEMA = (
    "address int, start array<long>, n_windows array<int>, is_copy array<boolean>"
)
EXCERPTS_SCHEMA = (
    "address int, doc_id array<long>, start array<long>, n_windows array<int>, "
    "n_bytes array<int>, content binary, sender int"
)


class SymbolSequence(NamedTuple):
    """A block's texts concatenated into a single sequence of symbols.

    Text i is `values[bounds[i]:bounds[i + 1]]`. Symbol j is encoded as `values[j]` and starts at
    byte `offsets[j]` of `data`. If `offsets` is None, each byte of `data` is one symbol.
    """

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray | None = None


class Excerpts(NamedTuple):
    """The distinct excerpts of one shard: excerpt i is `data[bounds[i]:bounds[i + 1]]`.

    Excerpts are stored in corpus order, and their windows are indexed consecutively.
    """

    data: bytes
    bounds: np.ndarray
    n_windows: np.ndarray


def mark_duplicate_windows(windows: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Given window indices grouped by content, flag all but the lowest index in each group."""
    starts, sizes = find_runs(is_first)
    return windows > np.repeat(np.minimum.reduceat(windows, starts), sizes)


def _iter_anchor_chunks(
    symbols: SymbolSequence, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (start offset, n-gram hashes, window anchors) for each chunk."""
    ngram_size = -(-width // 3)
    for offset in range(0, len(symbols.values) - width + 1, WINDOWS_PER_CHUNK):
        values = symbols.values[offset : offset + WINDOWS_PER_CHUNK + width - 1]
        hashes = rolling_hash(mix64(values), ngram_size).view(np.int64)
        yield offset, hashes, sliding_extreme(
            np.minimum, hashes, width - ngram_size + 1
        )


def _count_anchors(
    symbols: SymbolSequence, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct anchors and the number of positions where each is selected."""
    selected = [np.empty(0, np.int64)]
    for _, hashes, anchors in _iter_anchor_chunks(symbols, width):
        padding = len(hashes) - len(anchors)
        max_anchors = sliding_extreme(
            np.maximum, np.pad(anchors, padding, mode="edge"), padding + 1
        )
        selected.append(hashes[hashes == max_anchors])
    return np.unique(np.concatenate(selected), return_counts=True)


def _find_shared_anchors(received: pa.Table) -> pa.Table:
    """Build a message per block listing its non-unique anchors and their corpus-wide counts."""
    anchors = unpack_records(received, "anchor")
    codes, _ = pd.factorize(anchors)
    totals = np.bincount(codes, unpack_records(received, "count")).astype(np.int64)[
        codes
    ]
    is_shared = totals > 1
    senders = record_senders(received, "anchor")
    return pack_messages(
        senders[is_shared], anchor=anchors[is_shared], count=totals[is_shared]
    )


def _iter_shared_excerpts(
    symbols: SymbolSequence, width: int, shared: pa.Table
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, window count, anchor, anchor count) for each excerpt with a shared anchor."""
    index = pd.Index(unpack_records(shared, "anchor"))
    counts = unpack_records(shared, "count")
    bounds = symbols.bounds
    for offset, _, anchors in _iter_anchor_chunks(symbols, width):
        is_first = is_new(anchors)
        text_starts = bounds[
            slice(*np.searchsorted(bounds, [offset, offset + len(anchors)]))
        ]
        is_first[text_starts - offset] = True
        starts, sizes = find_runs(is_first)
        anchors, starts = anchors[starts], starts + offset
        text_ends = bounds[np.searchsorted(bounds, starts, side="right")]
        sizes = np.minimum(sizes, text_ends - width + 1 - starts)
        anchor_idx = index.get_indexer(anchors)
        mask = (anchor_idx >= 0) & (sizes > 0)
        columns = starts[mask], sizes[mask], anchors[mask], counts[anchor_idx[mask]]
        for start, size, anchor, count in zip(
            *(c.tolist() for c in columns), strict=True
        ):
            for run_offset in range(0, size, MAX_EXCERPT_WINDOWS):
                yield start + run_offset, min(
                    size - run_offset, MAX_EXCERPT_WINDOWS
                ), anchor, count


class RepeatedWindowFinder(NamedTuple):
    """Find windows of `width` symbols that duplicate an earlier window in the corpus.

    `read` converts a block's texts to symbols. `mark` takes a shard's excerpts and flags each
    window that duplicates an earlier one. If `list_all_copies` is False, only the second occurrence
    of an excerpt repeated within a block is reported, and the caller must find the rest.
    """

    width: int
    read: Callable[[pa.Array], SymbolSequence]
    mark: Callable[[Excerpts, int], np.ndarray]
    max_anchor_count: int = MAX_ANCHOR_COUNT
    list_all_copies: bool = True

    def repeats(self, blocks: Blocks) -> DataFrame:
        """Return messages listing each block's duplicate window runs as `start` and `n_windows`.

        `is_copy` flags an entire excerpt that duplicates an earlier one in the same block.
        """
        n_shards = blocks.count
        counts = blocks.map(
            lambda block: self._count(block, n_shards),
            f"{ANCHOR_COUNTS_SCHEMA}, sender int",
        )
        shared = counts.groupBy("address").applyInArrow(
            _find_shared_anchors, ANCHOR_COUNTS_SCHEMA
        )
        excerpts = blocks.receive(
            shared,
            lambda block, received: self._ship(block, received, n_shards),
            EXCERPTS_SCHEMA,
        )
        return excerpts.groupBy("address").applyInArrow(
            lambda shard: self._answer(shard), REPEATS_SCHEMA
        )

    def _count(self, block: pa.Table, n_shards: int) -> pa.Table:
        anchors, counts = _count_anchors(
            self.read(block["text"].combine_chunks()), self.width
        )
        outgoing = pack_messages(
            mix64(anchors) % n_shards, anchor=anchors, count=counts
        )
        return with_sender(outgoing, block["address"][0].as_py())

    def _outgoing(
        self, symbols: SymbolSequence, shared: pa.Table
    ) -> list[tuple[int, int, int, bytes]]:
        """Return (shard key, start, window count, content) per excerpt; copies have no content."""
        data = symbols.data.tobytes()
        offsets = (
            range(len(data) + 1)
            if symbols.offsets is None
            else memoryview(symbols.offsets)
        )
        seen_counts: dict[bytes, int] = {}
        outgoing = []

        def emit(start: int, n_windows: int, key: int, is_hot_key: bool) -> None:
            content = data[offsets[start] : offsets[start + n_windows + self.width - 1]]
            seen_counts[content] = n_seen = seen_counts.get(content, 0) + 1
            if n_seen > 1:
                if n_seen == 2 or self.list_all_copies:
                    outgoing.append((start, start, n_windows, b""))
            elif not is_hot_key:
                outgoing.append((key, start, n_windows, content))
            elif n_windows == 1:
                outgoing.append(
                    (xxhash.xxh3_64_intdigest(content) >> 1, start, 1, content)
                )
            else:
                for position in range(start, start + n_windows):
                    emit(position, 1, key, is_hot_key)

        for start, n_windows, anchor, count in _iter_shared_excerpts(
            symbols, self.width, shared
        ):
            emit(start, n_windows, anchor, count > self.max_anchor_count)
        return outgoing

    def _ship(self, block: pa.Table, shared: pa.Table, n_shards: int) -> pa.Table:
        symbols = self.read(block["text"].combine_chunks())
        excerpts = self._outgoing(symbols, shared)
        keys, starts, n_windows = (
            np.array([e[:3] for e in excerpts], np.int64).reshape(-1, 3).T
        )
        texts = [excerpt[3] for excerpt in excerpts]
        doc_ids = block["doc_id"].fill_null(MAX_ID).to_numpy()
        outgoing = pack_messages(
            mix64(keys) % n_shards,
            doc_id=doc_ids[np.searchsorted(symbols.bounds, starts, side="right") - 1],
            start=starts,
            n_windows=n_windows.astype(np.int32),
            n_bytes=np.fromiter(map(len, texts), np.int32, len(texts)),
            content=pa.array(texts, pa.binary()),
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(b"".join(parts)) for parts in outgoing["content"].to_numpy()
        ]
        outgoing = outgoing.drop_columns("content")
        outgoing = outgoing.append_column("content", pa.array(compressed, pa.binary()))
        return with_sender(outgoing, block["address"][0].as_py())

    def _repeated_runs(
        self, excerpts: Excerpts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the excerpt index, offset in the excerpt and size of each duplicate window run."""
        is_duplicate = (
            self.mark(excerpts, self.width) if excerpts.data else np.empty(0, bool)
        )
        bounds = sizes_to_bounds(excerpts.n_windows)
        is_first = is_new(is_duplicate)
        is_first[bounds[:-1]] = True
        starts, sizes = find_runs(is_first)
        starts, sizes = starts[is_duplicate[starts]], sizes[is_duplicate[starts]]
        excerpt_idx = np.searchsorted(bounds, starts, side="right") - 1
        return excerpt_idx, starts - bounds[excerpt_idx], sizes

    def _answer(self, shard: pa.Table) -> pa.Table:
        doc_ids, starts, n_windows, n_bytes = (
            unpack_records(shard, name)
            for name in ("doc_id", "start", "n_windows", "n_bytes")
        )
        senders = record_senders(shard, "start")
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, shard["content"].to_pylist())
        )
        order = np.lexsort((starts, senders, doc_ids))
        order = order[n_bytes[order] > 0]
        encoded = (
            binary_array(data, sizes_to_bounds(n_bytes)).take(order).dictionary_encode()
        )
        distinct_idx = order[
            np.unique(encoded.indices.to_numpy(), return_index=True)[1]
        ]
        duplicate_idx = np.delete(np.arange(len(starts)), distinct_idx)
        data, bounds = raw_bytes(encoded.dictionary)
        excerpt_idx, offsets, sizes = self._repeated_runs(
            Excerpts(data.tobytes(), bounds, n_windows[distinct_idx])
        )
        output_idx = np.append(distinct_idx[excerpt_idx], duplicate_idx)
        return pack_messages(
            senders[output_idx],
            start=starts[output_idx] + np.pad(offsets, (0, len(duplicate_idx))),
            n_windows=np.append(sizes, n_windows[duplicate_idx]).astype(np.int32),
            is_copy=n_bytes[output_idx] == 0,
        )
