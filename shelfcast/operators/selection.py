"""Select series, or date ranges within them, from a large table without a full shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit

from shelfcast.functions.dates import date_block
from shelfcast.operators.distribution import (
    fits_broadcast,
    repartition_by_keys,
    with_join_hint,
)
from shelfcast.schema import DATE, SERIES_KEY

# Maximum number of sites in the scan's IN filter. Above this, a range filter is used.
MAX_LISTED_SITES = 1000

# The Bloom filter uses 8 bits per key, so capping the key count limits it to 128 MB.
# Each row packs several words, because a broadcast table row has about five words of overhead.
MAX_FILTER_KEYS = 2**27
WORDS_PER_FILTER_ROW = 16
KEYS_PER_FILTER_ROW = 8 * WORDS_PER_FILTER_ROW

BLOCK_KEY = [*SERIES_KEY, "block"]


@dataclass(frozen=True)
class Selection:
    """Selected `series` keys, their `count`, and a pushdown `condition` covering all their rows."""

    series: DataFrame
    count: int
    condition: Column

    @classmethod
    def of(cls, wanted: DataFrame, keys: Sequence[str] = SERIES_KEY) -> "Selection":
        """Build a selection from the distinct `keys` in `wanted`: a site and a SKU or code."""
        site_key, item_key = keys
        series = wanted.select(*keys).dropna().distinct()
        per_site = series.groupBy(site_key).agg(
            F.count("*"), F.min(item_key), F.max(item_key)
        )
        site_stats = per_site.take(MAX_LISTED_SITES + 1)
        if not site_stats:
            return cls(series, 0, lit(False))
        if len(site_stats) > MAX_LISTED_SITES:
            bounds = (array(F.min(key), F.max(key)) for key in keys)
            count, sites, items = series.agg(F.count("*"), *bounds).first()
            return cls(
                series,
                count,
                col(site_key).between(*sites) & col(item_key).between(*items),
            )
        sites, counts, min_items, max_items = zip(*site_stats, strict=True)
        condition = col(site_key).isin(*sites) & col(item_key).between(
            min(min_items), max(max_items)
        )
        return cls(series, sum(counts), condition)

    def pick(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the selected series."""
        keys = with_join_hint(self.series, self.count)
        return rows.filter(self.condition).join(keys, self.series.columns, "left_semi")


def _probe_bloom_filter(
    rows: DataFrame, members: DataFrame, n_members: int
) -> DataFrame:
    """Add `may_be_member`: true if the row's block key is in `members`, with rare false positives."""
    hash_sql = f"xxhash64({', '.join(BLOCK_KEY)})"
    bit_masks = (
        f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (46, 52, 58)
    )
    hash_columns = {
        "filter_row": expr(f"pmod({hash_sql}, {n_members // KEYS_PER_FILTER_ROW + 1})"),
        "word": expr(f"int(pmod({hash_sql} >> 40, {WORDS_PER_FILTER_ROW}))"),
        "bits": expr(" | ".join(bit_masks)),
    }
    words = (
        expr(f"bit_or(IF(word = {n}, bits, 0))") for n in range(WORDS_PER_FILTER_ROW)
    )
    bloom_filter = (
        members.withColumns(hash_columns)
        .groupBy("filter_row")
        .agg(array(*words).alias("words"))
    )
    probed = rows.withColumns(hash_columns).join(
        broadcast(bloom_filter), "filter_row", "left"
    )
    return probed.select(
        *rows.columns, expr("words[word] & bits = bits AS may_be_member")
    )


def _prefilter_by_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Drop most rows outside the requested blocks map-side, before the shuffle.

    Most series request the same few date blocks. Those can be filtered by date range alone, so a
    Bloom filter of bounded size is enough for the series that request other dates.
    """
    # Safe to collect: there is only one row per calendar block.
    per_block = blocks.groupBy("block").agg(
        F.count("*"), F.min("first_date"), F.max("last_date")
    )
    block_stats = sorted(per_block.collect(), key=lambda row: row[1])
    if not block_stats:
        return rows.limit(0)
    n_keys = 0
    range_filtered_blocks = []
    predicate = col("may_be_member")
    for block, n_series, first_date, last_date in block_stats:
        if n_keys + n_series <= MAX_FILTER_KEYS:
            n_keys += n_series
        else:
            range_filtered_blocks.append(block)
            predicate |= col(DATE).between(first_date, last_date)
    rows_in_range = rows.filter(
        col(DATE).between(
            min(b[2] for b in block_stats), max(b[3] for b in block_stats)
        )
    )
    probed = _probe_bloom_filter(
        rows_in_range, blocks.filter(~col("block").isin(range_filtered_blocks)), n_keys
    )
    return probed.filter(predicate).drop("may_be_member")


def select_rows_in_blocks(
    collection: DataFrame,
    blocks: DataFrame,
    block_days: int,
    max_blocks: int,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the rows in each series' requested `blocks`, joined with the blocks' other columns.

    `blocks` has at most `max_blocks` rows, each with a series, a `block` of `block_days` days, and
    the requested `first_date` and `last_date`; it should be cheap to recompute. Joining on blocks
    lets Spark split the skewed partition of a frequently reloaded series. If the blocks can be
    broadcast, the collection is not shuffled; otherwise only slightly more than the result is.

    If the blocks are not skewed, pass the result's row count as `n_rows` to size that shuffle.
    """
    rows = collection.withColumn("block", date_block(DATE, block_days))
    if not fits_broadcast(max_blocks):
        rows = _prefilter_by_blocks(rows, blocks)
        if n_rows is not None:
            rows, blocks = (
                repartition_by_keys(df, BLOCK_KEY, n_rows) for df in (rows, blocks)
            )
    return (
        rows.join(with_join_hint(blocks, max_blocks), BLOCK_KEY)
        .filter(f"{DATE} BETWEEN first_date AND last_date")
        .drop("block", "first_date", "last_date")
    )
