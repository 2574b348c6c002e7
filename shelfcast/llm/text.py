"""Vectorized text utilities that operate on Arrow buffers instead of Python strings."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    mix64,
    sizes_to_group_ids,
    batch_slices,
    concat_ranges,
)

# Approximate amount of text a task processes at a time, regardless of the Arrow batch size.
TEXT_BATCH_BYTES = 2 * 2**20
# Larger batches amortize work that is done once per distinct word.
VOCABULARY_BATCH_BYTES = 6 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Measure = Callable[[pa.Array], tuple]


class Words(NamedTuple):
    """Dictionary-encoded words: text i is `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_group_ids(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that depends only on its content."""
        return hash_strings(self.vocabulary)[self.ids]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def is_in_byte_set(data: np.ndarray, wanted: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `wanted`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(n in wanted for n in range(256))), bool
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, bounds = raw_bytes(strings)
    return mix64(
        group_sums(mix64(concat_ranges(0, np.diff(bounds)) << 8 | data), bounds)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of ASCII whitespace, without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    bounds = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        bounds = bounds - np.searchsorted(np.flatnonzero(~is_word), bounds)
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), bounds.astype(np.int64)
    )


def text_batch_slices(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices that group whole texts into batches of about `max_bytes`."""
    return batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_words_batched(texts: pa.Array) -> Words:
    """Run `split_words` in batches, for inputs that do not fit in the CPU cache."""
    batches = [
        split_words(texts[batch_slice]) for batch_slice in text_batch_slices(texts)
    ]
    if len(batches) < 2:
        return batches[0] if batches else split_words(texts)
    merged = pa.concat_arrays(
        [batch.vocabulary for batch in batches]
    ).dictionary_encode()
    id_maps = np.split(
        merged.indices.to_numpy(), np.cumsum([len(b.vocabulary) for b in batches])
    )
    ids = np.concatenate(
        [
            id_map.take(batch.ids)
            for id_map, batch in zip(id_maps, batches, strict=False)
        ]
    )
    return Words(
        merged.dictionary,
        ids,
        sizes_to_bounds(np.concatenate([batch.sizes for batch in batches])),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of documents can reach 64 MB, with several copies held in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, VOCABULARY_BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS.

    Otherwise Arrow and NumPy each retain their peak allocation for the lifetime of the worker.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_measures(
    df: DataFrame, measure_fn: Measure, schema: str, batch_bytes: int = TEXT_BATCH_BYTES
) -> Column:
    """Apply `measure_fn` to batches of `text` and return a struct column matching `schema`.

    Only the text is sent to the Python workers, and no shuffle is required.
    """
    limit_arrow_batches(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def measure_batch(texts: pa.Array) -> pa.Array:
        columns = zip(measure_fn(texts), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        release_memory()
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(return_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        slices = text_batch_slices(texts, batch_bytes)
        return pa.concat_arrays(
            [measure_batch(texts[batch_slice]) for batch_slice in slices]
        )

    # Spark inlines a deterministic UDF into every filter on its result, evaluating it twice.
    return measure_texts.asNondeterministic()(sanitize_text("text"))


def with_text_measures(
    df: DataFrame, measure_fn: Measure, schema: str, batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Add the fields of `text_measures` as columns, replacing any with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    measures_df = df.withColumn(
        temp_col, text_measures(df, measure_fn, schema, batch_bytes)
    )
    names = measures_df.schema[temp_col].dataType.names
    return measures_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )
