"""Shared training utilities for the classifiers: bounded sampling and the Adam optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from shelfcast.llm.text import sanitize_text
from shelfcast.operators.distribution import with_join_hint
from shelfcast.runtime import materialize, create_small_df

Parameters = dict[str, np.ndarray]


def sample_by_lowest_hash(
    df: DataFrame, sample_size: int, n_rows: int | None = None
) -> DataFrame:
    """Return the first `sample_size` rows ordered by `lot`, a column of distinct 64-bit hashes.

    A hash threshold filters out nearly all other rows first, so the final task stays small
    regardless of the partition count. If `n_rows` is omitted, `df` is materialized and counted.
    """
    if n_rows is None:
        df = materialize(df)
        n_rows = df.count()
    fraction = (2 * sample_size + 50) / max(1, n_rows)
    return (
        df.filter(col("lot") < (fraction - 0.5) * 2**64)
        .orderBy("lot")
        .limit(sample_size)
    )


def sample_texts(df: DataFrame, max_texts: int, max_bytes: int) -> pa.Array:
    """Sample up to `max_texts` distinct, untruncated texts totalling at most `max_bytes`.

    Sampling is hash-based, so duplicates and partitioning do not affect the result.
    """
    texts = df.select(sanitize_text("text").alias("text")).withColumn(
        "lot", xxhash64("text")
    )
    sizes = texts.groupBy("lot").agg(F.max(octet_length("text")).alias("size"))
    selected_hashes = []
    for text_hash, size in sample_by_lowest_hash(sizes, max_texts).collect():
        if size <= max_bytes:
            selected_hashes.append((text_hash,))
            max_bytes -= size
    hashes_df = with_join_hint(
        create_small_df(df.sparkSession, selected_hashes, "lot long"),
        len(selected_hashes),
    )
    sample = texts.join(hashes_df, "lot", "left_semi").distinct().toArrow()
    return sample.sort_by("lot")["text"].combine_chunks()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates `parameters` in place."""

    def __init__(self, parameters: Parameters, rate: float, decay: float = 0.0):
        self.parameters = parameters
        self.rate = rate
        self.decay = decay
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._n_steps = 0

    def step(self, gradients: Parameters) -> None:
        """Apply one optimisation step using the gradients of the loss."""
        self._n_steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._n_steps)
            scale = np.sqrt(self._squares[name] / (1 - 0.99**self._n_steps)) + 1e-5
            self.parameters[name] -= self.rate * (
                mean / scale + self.decay * self.parameters[name]
            )
