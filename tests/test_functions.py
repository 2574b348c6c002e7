"""Test column expressions against hand-computed values."""

from datetime import date
from math import inf, nan

from pyspark.sql.functions import expr

from shelfcast.frequency import WEEKLY
from shelfcast.functions import dates, numbers
from shelfcast.runtime import create_small_df


def evaluate(spark, data_type, values, *columns):
    result_df = create_small_df(
        spark, [(value,) for value in values], f"x {data_type}"
    ).select(*columns)
    return [tuple(row) if len(columns) > 1 else row[0] for row in result_df.collect()]


def test_round_clamp_rounds_half_to_even_and_clamps_at_zero(spark):
    predictions = [-3.2, -0.5, 0.5, 1.5, 2.5, 3.5, 7.49, 3000000000.5]
    units = evaluate(spark, "double", predictions, numbers.round_clamp("x"))
    assert units == [0, 0, 0, 2, 2, 4, 7, 3000000000]


def test_round_clamp_returns_null_for_invalid_predictions(spark):
    invalid_predictions = [None, nan, inf, -inf, 1e300]
    assert (
        evaluate(spark, "double", invalid_predictions, numbers.round_clamp("x"))
        == [None] * 5
    )


def test_finite_checks_reject_null_nan_and_infinity(spark):
    values = [None, nan, inf, -inf, -1e308]
    actual = evaluate(
        spark, "double", values, numbers.is_finite("x"), numbers.finite_or_null("x")
    )
    assert actual == [(False, None)] * 4 + [(True, -1e308)]


def test_calendar_and_countdown_columns(spark):
    days = [
        date(2023, 11, 23),
        date(2023, 11, 24),
        date(2023, 12, 25),
        date(2024, 2, 29),
    ]
    assert evaluate(spark, "date", days, *dates.calendar_columns("x").values()) == [
        (3, 4, 11),
        (4, 4, 11),
        (0, 4, 12),
        (3, 5, 2),
    ]
    assert evaluate(spark, "date", days, *dates.countdown_columns("x").values()) == [
        (1, 32, 211, 28, 0, 224),
        (0, 31, 210, 27, 370, 223),
        (340, 0, 179, 362, 339, 192),
        (274, 300, 113, 296, 273, 126),
    ]


def test_weeks_end_on_sunday(spark):
    days = [date(2024, 1, 6), date(2024, 1, 7), date(2024, 1, 8), date(1969, 12, 29)]
    week_ends = evaluate(spark, "date", days, dates.format_date(dates.week_end("x")))
    assert week_ends == ["2024-01-07", "2024-01-07", "2024-01-14", "1970-01-04"]


def test_counts_sundays_in_inclusive_date_range(spark):
    date_ranges = [
        (date(2024, 1, start), date(2024, 1, end))
        for start, end in [(1, 6), (7, 7), (6, 21)]
    ]
    counts_df = create_small_df(spark, date_ranges, "a date, b date").select(
        dates.count_grid_dates("a", "b", WEEKLY)
    )
    assert [row[0] for row in counts_df.collect()] == [0, 1, 3]


def test_parse_date_accepts_only_valid_zero_padded_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29T00:00",
        "2024",
        "0000-01-01",
    ]
    parsed = evaluate(spark, "string", date_strings, expr(dates.parse_date("x")))
    assert parsed == [date(2024, 2, 29)] + [None] * 5
