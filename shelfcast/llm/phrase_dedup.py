"""Word-level deduplication of repeated passages using sharded Aho-Corasick automata."""

from collections.abc import Iterator, Sequence
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.anchors import (
    MAX_ANCHOR_COUNT,
    Excerpts,
    SymbolSequence,
    RepeatedWindowFinder,
    mark_duplicate_windows,
)
from shelfcast.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    is_new,
    merge_spans,
    outside_spans_mask,
    batch_slices,
    concat_ranges,
)
from shelfcast.llm.blocks import (
    BLOCK_BYTES,
    SPANS_TYPE,
    Blocks,
    unpack_records,
    split_spans_by_text,
)
from shelfcast.llm.text import binary_array, raw_bytes, split_words

RESULT_SCHEMA = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept string"

# Allowed phrase lengths, in windows. At most one match per length ends at any word, even in text
# that repeats a single word.
PHRASE_WINDOWS = 2 ** np.arange(10)
MATCHES_PER_BATCH = 2**17
# A trie uses about 50 bytes per phrase byte, so phrases beyond this size go to another automaton.
AUTOMATON_BYTES = 2 * 2**20


def _as_symbols(texts: pa.Array) -> SymbolSequence:
    """Split texts into words, normalizing whitespace to a single space after each word."""
    words = split_words(texts)
    spaced = pc.binary_join_element_wise(words.vocabulary.cast(pa.string()), "", " ")
    return SymbolSequence(
        words.hashes(), words.bounds, *raw_bytes(spaced.take(words.ids))
    )


def _assign_window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to each window of `width` ids; windows share an id iff they are identical."""
    window_ids = ids.astype(np.int64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_ids, _ = pd.factorize(window_ids[:-step] * len(ids) + window_ids[step:])
        current_width += step
    return window_ids


def _confirm_repeats(excerpts: Excerpts, width: int) -> np.ndarray:
    """Return a mask of the windows whose words also occur at an earlier position."""
    words = split_words(binary_array(excerpts.data, excerpts.bounds).view(pa.string()))
    window_ids = _assign_window_ids(words.ids, width)[
        concat_ranges(words.bounds[:-1], excerpts.n_windows)
    ]
    order = np.argsort(window_ids)
    is_repeat = np.empty(len(window_ids), dtype=bool)
    is_repeat[order] = mark_duplicate_windows(order, is_new(window_ids[order]))
    return is_repeat


def _split_to_standard_lengths(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each run of windows into `PHRASE_WINDOWS`-sized spans; the last one may overlap."""
    sizes = PHRASE_WINDOWS[
        np.searchsorted(PHRASE_WINDOWS, ends - starts, side="right") - 1
    ]
    n_full, remainders = np.divmod(ends - starts, sizes)
    sizes = np.repeat(sizes, n_full)
    full_starts = np.repeat(starts, n_full) + sizes * concat_ranges(0, n_full)
    tail_ends = ends[remainders > 0]
    tail_sizes = PHRASE_WINDOWS[
        np.searchsorted(PHRASE_WINDOWS, remainders[remainders > 0])
    ]
    starts = np.append(full_starts, tail_ends - tail_sizes)
    return starts, np.append(full_starts + sizes, tail_ends)


def _select_phrase_spans(
    repeats: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word span of one repeated occurrence of each search phrase, sorted by start.

    Consecutive confirmed windows are merged into one phrase. An excerpt that recurs within the
    block remains a separate phrase, since its other occurrences have different surrounding text.
    """
    starts = unpack_records(repeats, "start")
    is_copy = unpack_records(repeats, "is_copy")
    ends = starts + unpack_records(repeats, "n_windows")
    merged_starts, merged_ends = merge_spans(starts[~is_copy], ends[~is_copy])
    starts, ends = _split_to_standard_lengths(
        np.append(merged_starts, starts[is_copy]), np.append(merged_ends, ends[is_copy])
    )
    order = np.argsort(starts)
    return starts[order], ends[order] + width - 1


def _iter_matches(
    text: str, first_bytes: np.ndarray, last_bytes: np.ndarray
) -> Iterator[np.ndarray]:
    """Search `text` for all occurrences of its substrings `first_bytes` to `last_bytes` inclusive.

    Yields batches of inclusive end offsets and pattern ids. Equal patterns share the lowest id.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id in reversed(range(len(first_bytes))):
        automaton.add_word(
            text[first_bytes[pattern_id] : last_bytes[pattern_id] + 1], pattern_id
        )
    automaton.make_automaton()
    matches = automaton.iter(text)
    while len(
        batch := np.fromiter(
            islice(matches, MATCHES_PER_BATCH), np.dtype((np.int64, 2))
        )
    ):
        yield batch.T


def _find_repeat_occurrences(
    words: SymbolSequence, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans of all occurrences of each phrase, from its first repeat onward."""
    # Latin-1 gives one character per byte. Surrounding spaces restrict matches to whole words.
    text = " " + words.data.tobytes().decode("latin-1")
    first_bytes = words.offsets[starts]
    last_bytes = words.offsets[ends]
    spans = [np.empty((2, 0), np.int64)]
    for shard in batch_slices(last_bytes - first_bytes, AUTOMATON_BYTES):
        for end_offsets, pattern_ids in _iter_matches(
            text, first_bytes[shard], last_bytes[shard]
        ):
            phrase_ids = shard.start + pattern_ids
            match_ends = np.searchsorted(words.offsets, end_offsets)
            match_starts = match_ends - (ends[phrase_ids] - starts[phrase_ids])
            text_ends = words.bounds[
                np.searchsorted(words.bounds, match_starts, side="right")
            ]
            is_valid = (match_starts >= starts[phrase_ids]) & (match_ends <= text_ends)
            spans.append(
                np.stack(merge_spans(match_starts[is_valid], match_ends[is_valid]))
            )
    return merge_spans(*np.hstack(spans))


def remove_repeated_phrases(
    documents: DataFrame,
    min_words: int = 20,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
    max_anchor_count: int = MAX_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier.

    Words are delimited by ASCII whitespace and compared exactly. An occurrence is earlier if it is
    in a document with a smaller `doc_id`, or starts earlier in the same document. Windows never
    cross document boundaries and are evaluated against the original input.

    Shards first verify, word by word, which passages repeat (see `anchors`). Each block of
    documents then compiles its relevant passages into automata and scans all of its documents to
    locate every occurrence. As a result, no automaton grows with the corpus or is broadcast.
    `block_bytes` and `max_anchor_count` do not affect the result.

    Returns one row per input row: `doc_id`, the columns in `carry`, `n_words`, `n_removed`,
    `removed_spans` (maximal, half-open word ranges) and `kept` (the remaining words, joined by one
    space). A null or blank text has no words. Rows that share an id are treated as separate
    documents, ordered by text; null ids sort last. Other columns are ignored, and a result column
    replaces any `carry` column with the same name.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def remove_repeats(texts: pa.Array, repeats: pa.Table) -> dict:
        words = _as_symbols(texts)
        starts, ends = _find_repeat_occurrences(
            words, *_select_phrase_spans(repeats, min_words)
        )
        is_word_kept = outside_spans_mask(len(words.values), starts, ends)
        is_byte_kept = outside_spans_mask(
            len(words.data), words.offsets[starts], words.offsets[ends]
        )
        kept_bytes = group_sums(np.diff(words.offsets) * is_word_kept, words.bounds)
        kept_texts = binary_array(
            words.data[is_byte_kept], sizes_to_bounds(kept_bytes)
        ).view(pa.string())
        return {
            "n_words": np.diff(words.bounds),
            "n_removed": group_sums(~is_word_kept, words.bounds),
            "removed_spans": split_spans_by_text(starts, ends, words.bounds),
            "kept": pc.ascii_rtrim(kept_texts, " "),
        }

    blocks = Blocks.of(documents, carry, block_bytes)
    finder = RepeatedWindowFinder(
        min_words,
        _as_symbols,
        _confirm_repeats,
        max_anchor_count,
        list_all_copies=False,
    )
    return blocks.finish(finder.repeats(blocks), remove_repeats, RESULT_SCHEMA)
