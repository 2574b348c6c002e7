"""Test jobs on small inputs against hand-computed results."""

from datetime import date
from math import nan

import pytest

from shelfcast.cli import discover_jobs
from shelfcast.schema import CODE, COVARIATES, DATE, PRICE, SALES, SITE, SKU
from tests.building import (
    make_constant_tree,
    csv_text,
    day,
    dictionary,
    feature_row,
    line,
    table_locations,
    make_promotion,
    make_requests,
    series,
    make_stump,
    with_sales,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that returns a job's sorted output for the given tables, optionally selecting columns."""

    def run_job(job, *columns, **tables):
        result_df = discover_jobs()[job](spark, write_tables(tmp_path, **tables))
        columns = list(columns or result_df.columns)
        return [tuple(row) for row in result_df.select(columns).sort(columns).collect()]

    return run_job


def make_entries(sales_by_offset):
    return [(str(day(offset)), sales) for offset, sales in sales_by_offset.items()]


def test_presplit_forecast_reads_sales_only_from_training_file(spark, tmp_path):
    weekly_rows = with_sales(
        series(None, 0, 9, step=7, end=day(28)), [1, 2, 3, 4, 5.5, 99, 99, 99, 99]
    )
    weekly_rows[7]["is_promotion"] = 1
    csv_rows = {
        "weekly_train_csv": weekly_rows[:5] + series(None, 1, 3, step=7),
        "weekly_full_csv": with_sales(weekly_rows, [99] * 9)
        + series(None, 1, 9, step=7, end=day(28)),
        "daily_train_csv": series(None, 0, 31),
        "daily_full_csv": series(None, 0, 61, end=day(30)),
    }
    for index, rows in enumerate(csv_rows.values()):
        (tmp_path / f"export {index}.txt").write_text(csv_text(rows))
    trees = [
        make_stump("presplit_weekly", 1.0, SALES, 1, 6.0, 6.5, 2.5),
        make_stump("presplit_weekly", 0.5, "is_promotion", 0, 0.5, 0.0, 2.0),
        make_constant_tree("presplit_daily", -3.0),
    ]
    requests = make_requests(
        ("A", "W", None), ("B", "W", "s1"), ("A", "D", "any"), ("A", "M", None)
    )
    data_dir = write_tables(
        tmp_path,
        forecast_requests=requests,
        sku_codes=dictionary("A", "B"),
        model_trees=trees,
    )
    csv_paths = {
        name: tmp_path / f"export {index}.txt" for index, name in enumerate(csv_rows)
    }
    responses_df = discover_jobs()["presplit_forecast"](
        spark, table_locations(data_dir, **csv_paths)
    )
    weekly, daily = responses_df.sort("request_id").collect()
    # Raw predictions are 6.5, 2.5, 7.5 and 2.5. Leaking the full file's 99 would make the first 2.5.
    assert weekly == (
        0,
        make_entries({7: 6, 14: 2, 21: 8, 28: 2}),
        make_entries({-28: 1, -21: 2, -14: 3, -7: 4, 0: 5.5}),
    )
    forecast = dict.fromkeys(range(1, 31), 0)
    history = dict.fromkeys(range(-29, 1), 4)
    assert daily == (2, make_entries(forecast), make_entries(history))


def test_weekly_rollup_ends_on_sunday_and_averages_forward_filled_prices(run):
    lines = [line(day(6), 2.0, 10.0), line(day(9), 3.0, 20.0), line(day(9), -1.0, 40.0)]
    assert run("rollup_weekly", order_lines=[*lines, lines[0]]) == [
        ("s1", "A", day(7), 2.0, 10.0, 2),
        ("s1", "A", day(14), 2.0, 20.0, 2),
    ]


def test_promotion_date_ranges_are_inclusive(run):
    promotions = [
        make_promotion(2, 3),
        make_promotion(3, 4),
        make_promotion(6, 5),
        make_promotion(1, 9, site="s2"),
    ]
    lines = [line(day(n)) for n in range(1, 7)] + [line(day(3), sku="uncoded")]
    tables = {
        "order_lines": lines,
        "promotions": promotions,
        "sku_codes": dictionary("A"),
    }
    assert [row[-1] for row in run("promotion_flag", **tables)] == [0, 1, 1, 1, 0, 0, 0]


def test_duplicate_holidays_do_not_duplicate_rows(run):
    holidays = [
        {"holiday_date": holiday}
        for holiday in (date(2024, 1, 1), date(2024, 1, 1), None)
    ]
    lines = [line(day(1)), line(day(1)), line(day(2), quantity=None)]
    assert run("holiday_flag", order_lines=lines, holiday_dates=holidays) == [
        ("s1", "A", day(1), 1),
        ("s1", "A", day(2), 0),
    ]


def test_sku_codes_are_assigned_in_code_point_order(run):
    lines = [line(day(1), sku=sku) for sku in ["b", "é", "B", "", "b", None, "a ", "a"]]
    expected = [("", 0), ("B", 1), ("a", 2), ("a ", 3), ("b", 4), ("é", 5)]
    assert run("encode_sku", order_lines=lines) == expected


def test_holdout_is_ten_percent_of_deduplicated_rows_rounded_down(run):
    rows = with_sales(series("s1", 0, 19), range(19)) + series("s1", 1, 9)
    long_split, short_split = run(
        "split_holdout", daily_features=[*rows, feature_row("s1", 0, day(0), 77.0)]
    )
    assert long_split[:5] == ("D", "s1", 0, 19, day(-1))
    assert long_split[5:] == ([(day(n - 18), n) for n in range(18)], [(day(0), 77)])
    assert (short_split[3], short_split[4], short_split[6]) == (9, day(0), [])


def test_lags_use_dates_not_row_offsets(run):
    weekly_rows = with_sales(series("s1", 0, 11, step=7), range(11))
    weekly_rows[9][PRICE] = 7.0
    del weekly_rows[5]
    first, last = run("lag_features", weekly_features=weekly_rows)
    assert first[3:6] + first[8:] == (day(-42), 4, [3, 2, 1, 0], False)
    assert last[3:6] + last[8:] == (day(0), 10, [9, 8, 7, 6], True)
    assert last[6:8] == ([900, *[0] * 11, 900, 900, 900], [7, *[0] * 11, 900, 900, 900])


def test_tail_history_ends_before_holdout(run):
    rows = with_sales(series("s1", 0, 40), range(40))
    expected = [(day(n - 39), n) for n in range(6, 36)]
    assert run("tail_history", DATE, SALES, daily_features=rows) == expected


def test_aligned_covariates_start_at_last_training_week(run):
    weekly_rows = [
        row | {PRICE: float(n)} for n, row in enumerate(series("s1", 0, 80, step=7))
    ]
    expected = [(step, day(7 * step - 56), 71 + step) for step in range(8)]
    assert (
        run("align_covariates", "step", DATE, PRICE, weekly_features=weekly_rows)
        == expected
    )


def test_future_forecast_starts_after_last_day_and_uses_planned_promotions(run):
    trees = [
        make_stump("daily", 1.0, SALES, 28, 4.5, 1.5, 5.0),
        make_stump("daily", 1.0, "is_promotion", 1, 0.5, 0.0, 10.0),
    ]
    rows = with_sales(series("s1", 0, 28), [9] + [4] * 27) + series("s1", 1, 27)
    tables = {
        "daily_features": rows,
        "promotions": [make_promotion(2, 2)],
        "model_trees": trees,
    }
    predictions = [5, 1.5, 11.5, *[1.5] * 25, 5, 1.5]
    assert run("future_forecast", **tables) == [
        (
            "s1",
            0,
            step,
            day(step),
            900,
            prediction,
            {5: 5, 1.5: 2, 11.5: 12}[prediction],
        )
        for step, prediction in enumerate(predictions, start=1)
    ]


def test_future_covariates_forward_fill_price_across_long_gaps(run):
    prices = [3.0, 7.0, 8.0] + [nan] * 397
    rows = [row | {PRICE: price} for row, price in zip(series("s1", 0, 400), prices)]
    rows.append(feature_row("s1", 0, day(-397), base_price=None))
    actual = run("future_covariates", PRICE, f"{PRICE}_rolling_30", daily_features=rows)
    assert actual == [(7, 7)] * 30


def test_lift_compares_merged_promotions_with_prior_non_promotion_days(run):
    rows = with_sales(series("s1", 0, 8), [2, 4, 9, 9, 12, 6, nan, 20])
    promotions = [make_promotion(-5, -4), make_promotion(-3, -3), make_promotion(0, 3)]
    assert run("promotion_lift", daily_features=rows, promotions=promotions) == [
        ("s1", 0, day(-5), day(-3), 2, 3, 10.0, 2, 3.0, 10 / 3),
        ("s1", 0, day(0), day(3), 1, 1, 20.0, 3, 4.0, 5.0),
    ]


def test_reconciliation_allocates_weekly_total_by_largest_remainder(run):
    tables = {
        "daily_features": series("s1", 0, 28),
        "weekly_features": series("s1", 0, 4, step=7),
        "promotions": [make_promotion(7, 7)],
        "model_trees": [
            make_stump("daily", 1.0, "is_promotion", 0, 0.5, 1.0, 2.0),
            make_constant_tree("weekly", 11.0),
        ],
    }
    # Daily quotas are 6 x 1.375 and 1 x 2.75 in the first week, and 7 x 1.57 in each later week.
    allocations = [2, 2, 1, 1, 1, 1, 3] + [2, 2, 2, 2, 1, 1, 1] * 3
    expected = [(day(n), sales) for n, sales in enumerate(allocations, start=1)]
    assert run("reconcile_forecasts", DATE, SALES, **tables) == expected


def test_drift_equals_kolmogorov_smirnov_statistic(run):
    rows = with_sales(series("s1", 0, 20), [1] * 12 + [3] * 4 + [nan, None, 3, 5])
    drift = {row[2]: row[3:] for row in run("feature_drift", daily_features=rows)}
    assert drift.keys() == {SALES, *COVARIATES}
    assert drift[SALES] == (16, 2, 1.5, 4.0, 0.75)
    assert drift[PRICE] == (18, 2, 900.0, 900.0, 0.0)


def test_cold_start_level_is_product_of_site_and_sku_factors(run):
    levels = [
        ("s1", 0, 2.0),
        ("s1", 1, 6.0),
        ("s2", 0, 4.0),
        ("s2", 1, 12.0),
        ("s3", 0, 10.0),
    ]
    tables = {
        "daily_features": [
            feature_row(site, code, day(0), sales) for site, code, sales in levels
        ],
        "forecast_requests": make_requests(
            ("B", "D", "s3"), ("B", "W", "s3"), ("A", "D", "s1"), ("A", "D", "s9")
        ),
        "sku_codes": dictionary("A", "B"),
    }
    assert run(
        "cold_start_levels", SITE, CODE, "n_requests", "daily_sales", **tables
    ) == [
        ("s3", 1, 2, pytest.approx(30)),
        ("s9", 0, 1, None),
    ]


def test_rejected_series_falls_back_to_smoothed_level(run):
    tables = {
        "weekly_features": [
            *series("s1", 0, 70, step=7),
            *with_sales(series("s1", 1, 3, step=7), [1.5] * 3),
        ],
        "forecast_requests": make_requests(
            ("A", "W", "s1"), ("B", "W", "s1"), ("A", "D", "s1")
        ),
        "sku_codes": dictionary("A", "B"),
        "model_trees": [
            make_constant_tree("daily", 0.0),
            make_constant_tree("weekly", 2.5),
        ],
    }
    assert run("forecast_with_fallback", **tables) == [
        (0, "ok", "model", 14),
        (1, "short_history", "smoothing", 10),
        (2, "no_series", None, None),
    ]


def test_interval_coverage_bounds_are_inclusive(run):
    # Training residuals alternate between -2 and 3, so every prediction interval is [8, 13].
    training_sales = [8, 13] * 31 + [8]
    weekly_rows = with_sales(
        series("s1", 0, 70, step=7), training_sales + [7, 8, 13, 14, 10, 10, nan]
    )
    weekly_rows += with_sales(series("s1", 1, 70, step=7), training_sales + [10] * 7)
    trees = [make_constant_tree("daily", 0.0), make_constant_tree("weekly", 10.0)]
    coverage = run("interval_coverage", weekly_features=weekly_rows, model_trees=trees)
    assert [row[1:] for row in coverage] == [
        (1, 2, 0.5, 0.5, 0, 5),
        (2, 2, 0, 1, 0, 5),
        (3, 2, 0, 1, 0, 5),
        (4, 2, 0, 0.5, 0.5, 5),
        (5, 2, 0, 1, 0, 5),
        (6, 2, 0, 1, 0, 5),
        (7, 1, 0, 1, 0, 5),
    ]


def test_reorder_date_is_high_demand_stockout_date_minus_lead_time(run):
    # Daily sales are 4 and the model predicts 3, so expected demand is 3 per day and high demand is 4.
    snapshots = [
        (0, -1, 99.0, 1),
        (0, 0, 99.0, 1),
        (0, 0, 24.0, 2),
        (0, 1, 0.0, 2),
        (1, 0, 5.0, 31),
    ]
    snapshots += [(2, -9, 120.0, 0), (3, 0, nan, 3)]
    stock_rows = [
        {"stock_id": n, SITE: "s1", CODE: code, "stock_date": day(offset)}
        | {"on_hand": units, "lead_time_days": lead_time}
        for n, (code, offset, units, lead_time) in enumerate(snapshots)
    ]
    rows = [row for code in range(4) for row in series("s1", code, 40)]
    trees = [make_constant_tree("daily", 3.0)]
    tables = {"daily_features": rows, "stock_levels": stock_rows, "model_trees": trees}
    assert [row[1:] for row in run("reorder_points", **tables)] == [
        (0, 24, 2, 8, day(9), day(7), day(5), "planned"),
        (1, 5, 31, None, day(2), day(2), day(-29), "overdue"),
        (2, 120, 0, 0, None, None, None, "beyond_horizon"),
        (3, None, None, None, None, None, None, "no_report"),
    ]


def test_answer_site_returns_only_requested_site_and_sku(spark, tmp_path):
    weekly_rows = [
        row
        for key in [("s1", 0), ("s1", 1), ("S1", 0)]
        for row in series(*key, 70, step=7)
    ]
    data_dir = write_tables(
        tmp_path,
        weekly_features=weekly_rows,
        sku_codes=dictionary("A", "B"),
        model_trees=[make_constant_tree("weekly", 7.5)],
    )
    (response,) = discover_jobs()["answer_site"](
        spark, data_dir, "s1", "B", "W"
    ).collect()
    assert (response[SITE], response[SKU], response.status) == ("s1", "B", "ok")
    assert response.data[29:31] == [(str(day(-49)), 4, 1), (str(day(-42)), 8, 0)]
    assert (
        discover_jobs()["answer_site"](spark, data_dir, "s1", "unknown", "W").collect()
        == []
    )
