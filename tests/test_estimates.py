"""Test approximate aggregates and clustering against exact computations in plain Python."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.analysis.seasonality import cluster_seasonal_profiles
from shelfcast.frequency import FREQUENCIES
from shelfcast.plans.insights import approx_active_series, cluster_seasonal_shapes
from shelfcast.plans.inspection import approx_feature_quantiles
from shelfcast.runtime import create_small_df
from shelfcast.schema import (
    CODE,
    DATE,
    FREQUENCY,
    PRICE,
    ROLLING_PRICE_WINDOWS,
    SALES,
    SITE,
    SKU,
)
from tests.comparing import group_records, to_records, run_reference_query


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    quantiles = group_records(
        approx_feature_quantiles(spark, tables).sort("cut_no"), FREQUENCY, "feature"
    )
    assert len(quantiles) == 10
    for frequency in FREQUENCIES:
        feature_table = pq.read_table(f"{tables}/{frequency.table}.parquet")
        for feature in (SALES, PRICE, *ROLLING_PRICE_WINDOWS):
            values = feature_table[feature].to_numpy()
            values, rows = (
                values[np.isfinite(values)],
                quantiles[frequency.code, feature],
            )
            assert [row["cut_no"] for row in rows] == list(range(1, 32))
            assert (np.diff([row["cut_value"] for row in rows]) >= 0).all()
            for row in rows:
                assert row["n_values"] == len(values) and row["cut_value"] in values
                assert (values < row["cut_value"]).mean() <= row["cut_no"] / 32 + 0.001
                assert (values <= row["cut_value"]).mean() >= row["cut_no"] / 32 - 0.001


def test_approx_active_series_counts_are_within_five_percent(spark, tables):
    active_by_week = defaultdict(set)
    for line in to_records(run_reference_query("counted_lines", tables)):
        if line["quantity"] > 0:
            active_by_week[line[DATE] + timedelta(6 - line[DATE].weekday())].add(
                (line[SITE], line[SKU])
            )
    estimates = {
        row.week_end: row[1:] for row in approx_active_series(spark, tables).collect()
    }
    assert estimates.keys() == active_by_week.keys()
    for week, estimate in estimates.items():
        trailing_active = set().union(
            *(active_by_week[week - timedelta(weeks=n)] for n in range(4))
        )
        exact_counts = (
            len({sku for _, sku in active_by_week[week]}),
            len(active_by_week[week]),
            len(trailing_active),
        )
        assert estimate == pytest.approx(exact_counts, rel=0.05)


def test_seasonal_profiles_are_assigned_to_nearest_centroid(spark, tables):
    expected = {}
    for key, daily_rows in group_records(
        run_reference_query("current_days", tables), SITE, CODE
    ).items():
        sales_rows = [row for row in daily_rows if row["has_sales"]]
        sales_by_month = [
            [row[SALES] for row in sales_rows if row[DATE].month == m]
            for m in range(1, 13)
        ]
        if (
            all(sales_by_month)
            and (means := np.array([np.mean(sales) for sales in sales_by_month])).mean()
            > 0
        ):
            expected[key] = means / means.mean()

    rows = cluster_seasonal_shapes(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    profiles = np.array([row.shape for row in rows])
    cluster_ids = np.array([r.cluster_id for r in rows])
    np.testing.assert_allclose(profiles, [expected[row[:2]] for row in rows])
    assert set(cluster_ids) == set(range(4))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-12
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "levels", [[1.0] * 3, [1.0, 1.0, 2.0], [1.0] * 50 + [1.001, 9.0, 1e6]]
)
def test_at_most_k_distinct_profiles_get_separate_clusters(spark, levels):
    profiles_df = create_small_df(
        spark, [([level] * 12,) for level in levels], "shape array<double>"
    )
    rows = cluster_seasonal_profiles(profiles_df, n_clusters=4).collect()
    assert len({row.cluster_id for row in rows}) == len(set(levels))
    assert [row.distance for row in rows] == pytest.approx([0.0] * len(levels))
