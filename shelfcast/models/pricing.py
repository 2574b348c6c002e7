"""Beam search for the daily prices that maximize forecast revenue.

A day's price also affects later days' rolling means and, through predicted sales, their lag
features, so days cannot be priced independently. Beam search keeps the best partial paths instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.models.arrays import numpy_to_lists, lists_to_numpy
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.schema import COVARIATES, PRICE, ROLLING_PRICE_WINDOWS, SERIES_KEY

# Number of candidate paths a task evaluates at once, across series. Bounds task memory usage.
CANDIDATES_PER_BATCH = 25_000


@dataclass(frozen=True)
class PriceSearch:
    """Search settings: the allowed prices, as percentages of the current price, and beam width."""

    percents: tuple[int, ...] = (80, 90, 100, 110, 120)
    beam_width: int = 16


def _reprice_covariates(
    planned: np.ndarray, prices: np.ndarray, price_options: np.ndarray
) -> list[np.ndarray]:
    """Compute a day's covariates for each combination of earlier price path and price option."""
    covariates = dict(zip(COVARIATES, planned, strict=True)) | {PRICE: price_options}
    for name, window_size in ROLLING_PRICE_WINDOWS.items():
        trailing = prices[1 - window_size :, :, None]
        covariates[name] = (np.nansum(trailing, 0) + price_options) / (
            np.isfinite(trailing).sum(0) + 1
        )
    return list(covariates.values())


def _prune_beam(
    revenue: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (path, option, series) indices of the flat-price paths, then the top `width` others."""
    n_paths, n_options, n_series = revenue.shape
    option_ids = np.arange(n_options)
    flat_price_ids = np.minimum(option_ids, n_paths - 1) * n_options + option_ids
    other_ids = np.setdiff1d(np.arange(n_paths * n_options), flat_price_ids)
    ranking = np.argsort(
        -revenue.reshape(-1, n_series)[other_ids], axis=0, kind="stable"
    )
    selected = np.concatenate(
        [np.tile(flat_price_ids[:, None], n_series), other_ids[ranking[:width]]]
    )
    return *np.divmod(selected, n_options), np.arange(n_series)


def search_price_paths(
    model: TreeEnsemble,
    search: PriceSearch,
    history: np.ndarray,
    recent_prices: np.ndarray,
    covariates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best percents, their predictions and current-price predictions, by day and series.

    Every flat-price path stays in the beam, so the result never earns less than any constant price.
    Ties favor prices closer to the current one. Path arrays have shape (day, path, series).
    """
    percents = np.array(
        sorted({100, *search.percents}, key=lambda p: (abs(p - 100), p))
    )
    price_options = covariates[1, COVARIATES.index(PRICE)] * (percents[:, None] / 100)
    sales = history[:, None]
    prices = recent_prices[:, None]
    previous = covariates[0][:, None]
    revenue = np.zeros_like(sales[0])
    path_percents = np.empty((0, *revenue.shape), np.int32)
    for planned in covariates[1:]:
        current = _reprice_covariates(planned, prices, price_options)
        predicted = model.predict_next(sales[:, :, None], previous[:, :, None], current)
        candidate_revenue = (
            revenue[:, None] + np.maximum(np.rint(predicted), 0) * price_options
        )
        beam = path, option, series = _prune_beam(candidate_revenue, search.beam_width)
        revenue = candidate_revenue[beam]
        previous = np.stack(
            [np.broadcast_to(value, candidate_revenue.shape)[beam] for value in current]
        )
        sales = np.concatenate([sales[:, path, series], [predicted[beam]]])
        prices = np.concatenate(
            [prices[1:, path, series], [price_options[option, series]]]
        )
        path_percents = np.concatenate(
            [path_percents[:, path, series], [percents[option]]], dtype=np.int32
        )
    best = revenue.argmax(axis=0)
    series = np.arange(history.shape[-1])
    predictions = sales[len(history) :]
    return (
        path_percents[:, best, series],
        predictions[:, best, series],
        predictions[:, 0],
    )


def with_best_prices(
    windows: DataFrame, model: TreeEnsemble, search: PriceSearch
) -> DataFrame:
    """Add the best `percents`, their `predictions` and `flat_predictions` at the current price.

    `windows` must have `recent_prices` arrays of equal length, oldest first, null where unknown.
    """
    fields = ["percents", "predictions", "flat_predictions"]
    n_options = len(search.percents) + 1
    chunk_size = max(
        1, CANDIDATES_PER_BATCH // ((search.beam_width + n_options) * n_options)
    )

    @arrow_udf(
        "percents array<int>, predictions array<double>, flat_predictions array<double>"
    )
    def find_best_path(
        history: pa.Array, recent_prices: pa.Array, covariates: pa.Array
    ) -> pa.Array:
        arrays = [
            lists_to_numpy(column) for column in (history, recent_prices, covariates)
        ]
        results = [
            search_price_paths(
                model,
                search,
                *(array[..., start : start + chunk_size] for array in arrays),
            )
            for start in range(0, len(history), chunk_size)
        ]
        lists = [
            numpy_to_lists(np.hstack(chunks), like=history) for chunks in zip(*results)
        ]
        return pa.StructArray.from_arrays(lists, fields)

    paths = windows.withColumn(
        "path", find_best_path("history", "recent_prices", "covariates")
    )
    return paths.select(*SERIES_KEY, "origin_date", PRICE, "path.*")
