"""Pack tokenized documents into training sequences with little padding."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from shelfcast.llm.arrays import sizes_to_group_ids, concat_ranges
from shelfcast.llm.packing_plan import plan_placements
from shelfcast.llm.text import (
    VOCABULARY_BATCH_BYTES,
    binary_array,
    limit_arrow_batches,
    sanitize_text,
    release_memory,
    text_batch_slices,
)
from shelfcast.llm.tokenizing import (
    ID_BYTES,
    ID_TYPE,
    CachingEncoder,
    resolve_tokenizer_path,
)
from shelfcast.operators.distribution import with_join_hint, repartition_if_few_files
from shelfcast.runtime import materialize, create_small_df

CONTEXT_WINDOW = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_PER_SALT = 128
PLACEMENTS_SCHEMA = (
    "length long, first_rank long, n_pieces long, side_by_side long, position long"
)


def _tokenize_and_split(
    documents: DataFrame, tokenizer_json: str, window: int, eos_id: int
) -> DataFrame:
    """Tokenize each document and split its token ids into full windows plus a remainder."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json, eos_id)
            for chunk in text_batch_slices(batch["text"], VOCABULARY_BATCH_BYTES):
                release_memory()
                data, bounds = encoder.encode(batch["text"][chunk])
                n_tokens = np.diff(bounds) // ID_BYTES
                n_pieces = -(-n_tokens // window)
                doc_indices = sizes_to_group_ids(n_pieces)
                starts = window * concat_ranges(0, n_pieces)
                piece_bounds = np.append(
                    bounds[doc_indices] + ID_BYTES * starts, len(data)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_bounds) // ID_BYTES,
                        "doc_tokens": n_tokens[doc_indices],
                        "ids": binary_array(data, piece_bounds),
                    }
                )
        del encoder
        release_memory()

    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return repartition_if_few_files(texts, "doc_id").mapInArrow(tokenize, schema)


def _rank_within_length(
    pieces: DataFrame, histogram: np.ndarray, pieces_per_salt: int
) -> DataFrame:
    """Assign each piece a zero-based rank within its length, using salting and per-salt offsets."""
    salt_counts = [
        (length, int(n) // pieces_per_salt + 1)
        for length, n in enumerate(histogram)
        if n
    ]
    salt_counts_df = create_small_df(
        pieces.sparkSession, salt_counts, "length long, n_salts long"
    )
    salted = pieces.join(
        with_join_hint(salt_counts_df, len(salt_counts)), "length"
    ).withColumn("salt", expr("pmod(xxhash64(doc_id, start, doc_tokens), n_salts)"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "salt").count().withColumn("n_before", rank_offset)
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    return (
        salted.withColumn("number", row_number().over(salt_window))
        .join(offsets.hint("merge"), ["length", "salt"])
        .select(*pieces.columns, expr("n_before + number - 1 AS rank"))
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = CONTEXT_WINDOW,
    eos_id: int = EOS_TOKEN_ID,
    pieces_per_salt: int = PIECES_PER_SALT,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into `window`-token sequences.

    Only the histogram of piece lengths is collected to the driver. Length combinations that fill
    a window are fitted to it with non-negative least squares (see `packing_plan`), and each piece
    is matched to a slot in that plan by its rank among pieces of the same length. A document is
    split only if it exceeds the window, or is a residual that would otherwise leave a sequence
    underfilled.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `ids`
    (little-endian 32-bit), `doc_tokens`, `sequence_id` and `offset` (contiguous from 0). A null or
    empty text produces only `eos_id`. Every row is packed, even if its id is null or duplicated,
    and other columns are ignored. The result does not depend on how the input is partitioned.
    """
    tokenizer_json = Path(
        tokenizer_path or resolve_tokenizer_path(TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    pieces = materialize(
        _tokenize_and_split(documents, tokenizer_json, window, eos_id),
        compression="zstd",
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    placements = plan_placements(histogram)
    plan = with_join_hint(
        create_small_df(pieces.sparkSession, placements, PLACEMENTS_SCHEMA),
        len(placements),
    )
    position_expr = (
        f"position + (nth div side_by_side) * {window} + (nth % side_by_side) * length"
    )
    return (
        _rank_within_length(pieces, histogram, pieces_per_salt)
        .join(plan, "length")
        .withColumn("nth", expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .withColumn("position", expr(position_expr))
        .withColumn("fitting", expr(f"least(length, {window} - position % {window})"))
        .selectExpr(
            "*", "stack(2, 0L, fitting, fitting, length - fitting) AS (skipped, taken)"
        )
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(taken) * {ID_BYTES}) AS ids",
            "doc_tokens",
            f"(position + skipped) div {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with `ids`, `doc_ids` and piece `lengths`.

    Each sequence is padded to `window` tokens unless its `n_tokens` is a power of two.
    """
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    n_padding = f"IF(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            ),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"""concat(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)),
                unhex(repeat('{pad_hex}', {n_padding}))) AS ids""",
        )
    )
