"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.runtime import create_small_df

SYLLABLES = {
    "aa": ["the", "ing", "wh", "ly", "sh", "ou", "ed", "st", "an", "or", "ble", "th"],
    "bb": ["sch", "ung", "keit", "ü", "ver", "ach", "tz", "ein", "ß", "pf", "ge", "ä"],
    "cc": ["ción", "ado", "ñ", "ll", "ez", "que", "ja", "í", "os", "ga", "rr", "bo"],
}

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = [
    "address",
    "carried",
    "kept",
    "score",
    "node",
    "root",
    "count",
    "position",
    "words",
    "start",
    "length",
    "ids",
    "rank",
    "salt",
    "block",
    "size",
    "weight",
    "lang_pred",
    "class_id",
    "n_bytes",
    "toxic",
    "item_id",
    "part",
    "participant",
    "held_out",
    "label",
    "cell",
    "digest",
]


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    return ["".join(rng.choices(syllables, k=count)) for count in syllable_counts]


def make_text(seed: int, n_words: int, language: str = "aa") -> str:
    return " ".join(words(random.Random(seed), n_words, language))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in rows.columns]
    return rows.withColumns({name: lit("unrelated") for name in extra_columns})


def connected_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
