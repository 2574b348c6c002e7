"""Exact substring deduplication with suffix arrays, as in Lee et al. (2022)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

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
    concat_ranges,
)
from shelfcast.llm.blocks import (
    BLOCK_BYTES,
    SPANS_TYPE,
    Blocks,
    unpack_records,
    split_spans_by_text,
)
from shelfcast.llm.suffix_array import SuffixSorter, prefixes
from shelfcast.llm.text import binary_array, raw_bytes

RESULT_SCHEMA = f"n_bytes long, removed_spans {SPANS_TYPE}, kept binary"
MAX_CONTINUATION_BYTES = 3


def _as_symbols(texts: pa.Array) -> SymbolSequence:
    data, bounds = raw_bytes(texts)
    return SymbolSequence(data, bounds, data)


def _mark_repeated_suffixes(excerpts: Excerpts, length: int) -> np.ndarray:
    """Flag suffixes whose first `length` bytes also occur at an earlier position.

    Suffixes that share a prefix of this length are adjacent in the suffix array.
    """
    positions = concat_ranges(excerpts.bounds[:-1], excerpts.n_windows)
    position_to_window = np.empty(len(excerpts.data), np.int32)
    position_to_window[positions] = np.arange(len(positions))
    is_duplicate = np.zeros(len(positions), dtype=bool)
    substrings = prefixes(excerpts.data, length)
    for suffixes in SuffixSorter(excerpts.data).sorted_buckets(positions):
        windows = position_to_window[suffixes]
        is_duplicate[windows] = mark_duplicate_windows(
            windows, is_new(substrings[suffixes])
        )
    return is_duplicate


def _align_to_utf8_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move positions in the direction of `step` until they are on a UTF-8 character boundary."""
    for _ in range(MAX_CONTINUATION_BYTES):
        is_continuation = (positions < len(data)) & (
            data.take(positions, mode="clip") >> 6 == 0b10
        )
        positions = positions + step * is_continuation
    return positions


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
    max_anchor_count: int = MAX_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document.
    Substrings never span documents, may overlap their earlier occurrence, and are matched against
    the original input. With `whole_characters`, partially covered characters are also removed, so
    `kept` is valid UTF-8.

    Suffixes with a long common prefix are assigned to the same shard (see `anchors`), and each
    shard builds its suffix array one bucket at a time (see `suffix_array`). `block_bytes` and
    `max_anchor_count` limit memory usage per task and do not affect the result.

    Returns one row per input row: `doc_id`, the columns in `carry`, `n_bytes`, `removed_spans`
    (maximal, half-open byte ranges) and `kept` (the remaining bytes). Null text is treated as
    empty, and text shorter than `min_bytes` is unchanged. Rows with the same id are treated as
    separate documents ordered by text, so the second of two identical rows is a duplicate. Null
    ids sort last. Other columns are ignored, and a result column replaces any `carry` column with
    the same name.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")

    def remove_spans(texts: pa.Array, repeats: pa.Table) -> dict:
        data, bounds = raw_bytes(texts)
        starts = unpack_records(repeats, "start")
        ends = starts + unpack_records(repeats, "n_windows") + min_bytes - 1
        if whole_characters:
            starts = _align_to_utf8_boundaries(data, starts, -1)
            ends = _align_to_utf8_boundaries(data, ends, 1)
        starts, ends = merge_spans(starts, ends)
        keep_mask = outside_spans_mask(len(data), starts, ends)
        return {
            "n_bytes": np.diff(bounds),
            "removed_spans": split_spans_by_text(starts, ends, bounds),
            "kept": binary_array(
                data[keep_mask], sizes_to_bounds(group_sums(keep_mask, bounds))
            ),
        }

    blocks = Blocks.of(documents, carry, block_bytes)
    finder = RepeatedWindowFinder(
        min_bytes, _as_symbols, _mark_repeated_suffixes, max_anchor_count
    )
    return blocks.finish(finder.repeats(blocks), remove_spans, RESULT_SCHEMA)


def without_repeated_bytes(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeated substrings from `text` at character boundaries, preserving other columns."""
    other_columns = expr("struct(* EXCEPT (text)) AS others")
    input_df = documents.select("doc_id", "text", other_columns)
    deduped_df = remove_repeated_bytes(
        input_df, min_bytes, whole_characters=True, carry=["others"]
    )
    return deduped_df.selectExpr("others.*", "string(kept) AS text").to(
        documents.schema.toNullable()
    )
