"""Detect benchmark contamination in documents using sliding-window SimHash in Spark SQL.

Texts are split into word shingles, weighted by inverse document frequency (IDF) over the benchmark
items. A window's fingerprint is the SimHash (Charikar, 2002) of its shingles, ignoring those absent
from the benchmark. Candidates are generated by multi-index hashing (Norouzi et al., 2012) and
verified by exact weighted Jaccard similarity. A window truncated by the end of its text may have a
larger Hamming distance to the item, so it is joined on its first shingle instead.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    lower,
    split,
    struct,
    xxhash64,
)

from shelfcast.operators.distribution import with_join_hint, repartition_if_few_files
from shelfcast.runtime import materialize

FINGERPRINT_BITS = 64
WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
# Tolerance for size comparisons, so rounding errors cannot drop a window exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching document windows to benchmark items.

    Every window within Hamming distance `radius` of an item's fingerprint is verified. When such
    fingerprints are split into `n_blocks`, some block differs in at most `radius // n_blocks` bits.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    n_blocks: int = 5

    @property
    def block_bits(self) -> int:
        """Number of bits per block. The last block may have fewer."""
        return math.ceil(FINGERPRINT_BITS / self.n_blocks)

    def is_enough(self, value: str, total: str | int) -> str:
        """Return a SQL predicate checking that `value` is at least `min_similarity * total`."""
        return f"{value} >= {self.min_similarity} * {total} - {FLOAT_TOLERANCE}"

    def flips(self) -> list[int]:
        """Return all XOR masks that flip at most `radius // n_blocks` bits of a block."""
        distances = range(self.radius // self.n_blocks + 1)
        bit_sets = (
            bits for n in distances for bits in combinations(range(self.block_bits), n)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_sets]

    def blocks(self) -> str:
        """Return SQL that explodes `fingerprint` into one (`block`, `bits`) row per block."""
        shifts = range(0, FINGERPRINT_BITS, self.block_bits)
        mask = f"shiftrightunsigned(-1L, {FINGERPRINT_BITS - self.block_bits})"
        values = ", ".join(
            f"shiftrightunsigned(fingerprint, {n}) & {mask}" for n in shifts
        )
        return f"posexplode(array({values})) AS (block, bits)"


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode `text` into one row per `position`, with the hash of the `shingle` starting there.

    `n_left` is the number of shingles remaining in the text, including the current one.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    words = array_remove(split(lower("text"), WORD_SEPARATOR), "")
    shingle_sql = ", ".join(f"words[position + {n}]" for n in range(width))
    # Filtering on the words instead would make Spark split each text a second time.
    positions_sql = (
        f"IF(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    )
    return (
        texts.select(*other_cols, words.alias("words"))
        .selectExpr("*", f"explode({positions_sql}) AS position")
        .withColumn("n_left", F.size("words") - (width - 1) - col("position"))
        .selectExpr(
            *other_cols, "position", "n_left", f"xxhash64({shingle_sql}) AS shingle"
        )
    )


def _bit_votes_sql(over_clause: str = "") -> str:
    """Return SQL for an array of the weighted SimHash vote totals, one per bit."""
    votes = (
        f"sum((bit_get(shingle, {bit}) * 2 - 1) * weight) {over_clause}"
        for bit in range(FINGERPRINT_BITS)
    )
    return f"array({', '.join(votes)})"


def _fingerprint_sql(votes_col: str) -> str:
    """Return SQL that builds a fingerprint by setting each bit with a positive vote total."""
    merge_sql = "(bits, tally) -> shiftleft(bits, 1) | IF(tally > 0, 1L, 0L)"
    return f"aggregate(reverse({votes_col}), 0L, {merge_sql}) AS fingerprint"


@dataclass(frozen=True)
class _Benchmark:
    """An indexed benchmark: shingle weights and fingerprinted items.

    `lightest` maps each item size, in shingles, to the minimum weight among items of that size.
    """

    weights: DataFrame
    items: DataFrame
    n_items: int
    lightest: dict[int, int]

    @property
    def rarest_weight(self) -> int:
        """Maximum IDF weight, assigned to shingles that occur in at most one item."""
        return self.n_items.bit_length()

    @classmethod
    def of(cls, benchmark: DataFrame, settings: MatchSettings) -> "_Benchmark":
        texts = benchmark.selectExpr(
            "item_id", "xxhash64(item_id, text) AS item", "text"
        )
        shingles = _explode_shingles(texts.distinct(), settings.shingle_words)
        shingle_counts = materialize(
            shingles.groupBy("item_id", "item", "shingle").count()
        )
        # Safe to collect: there are fewer than sqrt(2 * benchmark word count) distinct sizes.
        sizes = (
            shingle_counts.groupBy("item")
            .agg(F.sum("count").alias("size"))
            .groupBy("size")
            .count()
        )
        histogram = dict(sizes.collect())
        n_items = sum(histogram.values())
        n_shingles = sum(s * n for s, n in histogram.items())
        idf = expr(f"length(bin({n_items} div count(*))) AS weight")
        weights = with_join_hint(
            materialize(shingle_counts.groupBy("shingle").agg(idf)), n_shingles
        )
        items = (
            shingle_counts.join(weights, "shingle")
            .withColumn("weight", expr("weight * count"))
            .groupBy("item_id", "item")
            .agg(
                F.sum("count").alias("size"),
                F.sum("weight").alias("item_weight"),
                collect_list(struct("shingle", "weight")).alias("members"),
                expr(f"{_bit_votes_sql()} AS tallies"),
            )
            .selectExpr("* EXCEPT (tallies)", _fingerprint_sql("tallies"))
        )
        items = materialize(items)
        min_weight_by_size = dict(
            sorted(items.groupBy("size").min("item_weight").collect())
        )
        return cls(weights, items, n_items, min_weight_by_size)


def _collect_lookahead_shingles(
    documents: DataFrame, benchmark: _Benchmark, settings: MatchSettings
) -> DataFrame:
    """Build a lookahead span at each document shingle that also occurs in the benchmark.

    A span covers `n_left` positions, capped at the longest item's size. `ahead` lists its benchmark
    shingles and `stretch` is its hash. Other start positions can be skipped, since advancing a
    window to the next benchmark shingle never lowers its similarity. Spans with too few benchmark
    shingles cannot meet the similarity threshold, so they are filtered out early.
    """
    texts = documents.selectExpr("doc_id", "xxhash64(text) AS digest", "text")
    shingles = _explode_shingles(
        repartition_if_few_files(texts, "doc_id"), settings.shingle_words
    )
    weighted_shingles = shingles.join(benchmark.weights, "shingle").distinct()
    min_size = min(benchmark.lightest, default=1)
    max_size = max(benchmark.lightest, default=1)
    window_spec = (
        Window.partitionBy("doc_id", "digest")
        .orderBy("position")
        .rangeBetween(0, max_size - 1)
    )
    lookahead = collect_list(struct("position", "shingle", "weight"))
    offsets_sql = "transform(ahead, s -> struct(s.position - position AS offset, s.shingle, s.weight))"
    known_weight_sql = "aggregate(ahead, 0L, (total, s) -> total + s.weight)"
    return (
        weighted_shingles.withColumn("ahead", lookahead.over(window_spec))
        .filter(settings.is_enough("size(ahead)", f"least(n_left, {min_size})"))
        .filter(
            settings.is_enough(
                known_weight_sql, min(benchmark.lightest.values(), default=0)
            )
        )
        .withColumn("n_left", least("n_left", lit(max_size)))
        .selectExpr("doc_id", "position", "n_left", f"{offsets_sql} AS ahead")
        .withColumn("stretch", xxhash64("ahead", "n_left"))
    )


def _fingerprint_windows(
    span_shingles: DataFrame,
    min_weight_by_size: dict[int, int],
    settings: MatchSettings,
) -> DataFrame:
    """Fingerprint the first `size` shingles of each span, for every distinct item size.

    Cumulative vote totals cover all sizes in a single pass. A window truncated by the end of the
    text has a `length` less than its `size`.
    """
    window_spec = "PARTITION BY stretch ORDER BY offset"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    size_weights_sql = ", ".join(
        f"struct({size}L, {weight}L)" for size, weight in min_weight_by_size.items()
    )
    eligible_sizes_sql = f"""filter(CAST(array({size_weights_sql}) AS array<struct<size: long, weight: long>>),
        kind -> kind.size > offset AND kind.size <= coalesce(next_offset, kind.size)
            AND {settings.is_enough("n_weighted", "least(kind.size, n_left)")}
            AND {settings.is_enough("known_weight", "kind.weight")})"""
    return (
        span_shingles.selectExpr(
            "stretch",
            "offset",
            "n_left",
            f"lead(offset) OVER ({window_spec}) AS next_offset",
            f"first(shingle) {cumulative_window} AS first_shingle",
            f"count(*) {cumulative_window} AS n_weighted",
            f"sum(weight) {cumulative_window} AS known_weight",
            f"{_bit_votes_sql(cumulative_window)} AS tallies",
        )
        .selectExpr("*", f"explode({eligible_sizes_sql}.size) AS size")
        .selectExpr(
            "stretch",
            "size",
            "least(size, n_left) AS length",
            "first_shingle",
            "n_weighted",
            "known_weight",
            _fingerprint_sql("tallies"),
        )
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, n_items: int, settings: MatchSettings
) -> DataFrame:
    """Join windows to items of the same `size` whose `fingerprint` is within the Hamming radius."""
    flip_masks = settings.flips()
    index = (
        items.selectExpr("item", "size", "fingerprint AS wanted", settings.blocks())
        .selectExpr("*", f"explode(array({', '.join(map(str, flip_masks))})) AS flip")
        .selectExpr("item", "size", "wanted", "block", "bits ^ flip AS bits")
    )
    n_entries = n_items * settings.n_blocks * len(flip_masks)
    return (
        windows.selectExpr("*", settings.blocks())
        .join(with_join_hint(index, n_entries), ["size", "block", "bits"])
        .filter(f"bit_count(fingerprint ^ wanted) <= {settings.radius}")
        .select(*windows.columns, "item")
        .distinct()
    )


def _join_truncated_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Join truncated windows to items of the same `size` that contain their first shingle.

    No match is missed: any other item is more similar to the window starting one shingle later.
    """
    item_shingles = items.selectExpr(
        "item", "size", "explode(members.shingle) AS first_shingle"
    )
    truncated = windows.filter("length < size")
    return truncated.join(item_shingles, ["size", "first_shingle"]).select(
        *windows.columns, "item"
    )


def _compute_weighted_jaccard(
    candidates: DataFrame, span_shingles: DataFrame, benchmark: _Benchmark
) -> DataFrame:
    """Compute the exact weighted Jaccard similarity of each candidate (window, item) pair."""
    pair_keys = ["stretch", "item", "length", "window_weight"]
    unknown_weight = (col("length") - col("n_weighted")) * benchmark.rarest_weight
    window_shingles = (
        candidates.withColumn("window_weight", col("known_weight") + unknown_weight)
        .join(span_shingles, "stretch")
        .filter("offset < length")
        .groupBy(*pair_keys, "shingle")
        .agg(F.sum("weight").alias("held"))
    )
    item_shingles = benchmark.items.selectExpr(
        "item_id", "item", "item_weight", "inline(members)"
    )
    return (
        window_shingles.join(item_shingles, ["item", "shingle"])
        .groupBy(*pair_keys, "item_id", "item_weight")
        .agg(F.sum(least("held", "weight")).alias("common"))
        .withColumn(
            "similarity", expr("common / (window_weight + item_weight - common)")
        )
        .select("stretch", "item_id", "length", "similarity")
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Find occurrences of benchmark items (`item_id`, `text`) in documents (`doc_id`, `text`).

    Words are lowercased runs of letters and digits. Every text position is considered for every
    item size. Identical spans are deduplicated across documents before fingerprinting. Verbatim
    matches are always found, and matches below `min_similarity` are never reported. Windows are
    truncated at the end of the text, so a text may match an item longer than itself.

    Returns one row per matching `doc_id` and `item_id`, with the highest `similarity` and the
    `first_word` and `n_words` of the earliest window with that score. Texts and items that are null
    or shorter than a shingle never match. Matches are merged across rows with the same id,
    including null ids. Other columns are ignored.
    """
    index = _Benchmark.of(benchmark, settings)
    spans = materialize(_collect_lookahead_shingles(documents, index, settings))
    span_shingles = spans.select("stretch", "n_left", "ahead").distinct()
    span_shingles = span_shingles.selectExpr("stretch", "n_left", "inline(ahead)")
    span_shingles = materialize(
        span_shingles.toDF("stretch", "n_left", "offset", "shingle", "weight")
    )
    windows = materialize(_fingerprint_windows(span_shingles, index.lightest, settings))
    simhash_candidates = join_within_hamming_radius(
        windows.filter("length = size"), index.items, index.n_items, settings
    )
    candidates = simhash_candidates.unionByName(
        _join_truncated_windows(windows, index.items)
    )
    scored = _compute_weighted_jaccard(candidates, span_shingles, index)
    verified = materialize(scored.filter(col("similarity") >= settings.min_similarity))
    return (
        spans.join(verified, "stretch")
        .groupBy("doc_id", "item_id")
        .agg(expr("max(struct(similarity, -position AS earliness, length)) AS best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "best.similarity",
            "bigint(-best.earliness) AS first_word",
            f"best.length + {settings.shingle_words - 1} AS n_words",
        )
    )


def flag_contaminated_documents(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the `contaminated` flag, matched item count and max similarity per document row."""
    match_stats = matches.groupBy(col("doc_id").alias("matched_id")).agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        documents.select("doc_id")
        .join(match_stats, expr("doc_id <=> matched_id"), "left")
        .fillna(0, ["n_items", "similarity"])
        .selectExpr("doc_id", "n_items > 0 AS contaminated", "n_items", "similarity")
    )
