"""Small synthetic test tables covering edge cases and deliberately malformed data."""

import json
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from shelfcast.frequency import FREQUENCIES, PRESPLIT_FREQUENCIES
from shelfcast.models.ensemble import model_inputs
from shelfcast.schema import (
    CODE,
    COVARIATE_TYPES,
    DATE,
    FEATURE_COLUMNS,
    PRICE,
    REQUEST_FIELDS,
    SALES,
    SITE,
    SKU,
)
from tests.building import day, feature_row, line, make_requests, series

SITES = ["s1", "web-central", "S1", "", "007", "caf\u00e9", "cafe\u0301"]
CODES = {"A": 5, "a": 0, "": 2, "A ": -3, "\uff5e": 2**40, "\U0001f600": 7}
SENT_AT = datetime(2024, 1, 1)


def _randomize_values(rng: Random, rows: list[dict]) -> list[dict]:
    sales_level = rng.choice([1, 6, 20])
    for row in rows:
        row[SALES] = rng.randint(-1, 2 * sales_level + row[DATE].month) / 2
        for name, dtype in COVARIATE_TYPES.items():
            max_value = 1 if name.startswith("is_") else 20
            row[name] = (
                rng.randint(800, 1300) / 100
                if dtype == "double"
                else rng.randint(0, max_value)
            )
    return rows


def _update_rows(rows: list[dict], index: int | slice, **values) -> list[dict]:
    for row in rows[index] if isinstance(index, slice) else [rows[index]]:
        row.update(values)
    return rows


def _make_collection(rng: Random, step: int, horizon: int) -> list[dict]:
    keys = ((site, code) for site in SITES for code in CODES.values())
    min_length = 10 * horizon
    origin = min_length - horizon - 1
    all_rows = slice(None)

    def make_series(length: int = min_length, end: date = day(0)) -> list[dict]:
        return _randomize_values(rng, series(*next(keys), length, step, end))

    def add_reloaded_row(
        rows: list[dict], index: int, day_offset: int = 0, **values
    ) -> list[dict]:
        row = rows[index]
        row_date = row[DATE] + timedelta(day_offset)
        return [
            *rows,
            _randomize_values(rng, [feature_row(row[SITE], row[CODE], row_date)])[0]
            | values,
        ]

    def drop_rows(rows: list[dict], start: int, stop: int) -> list[dict]:
        return rows[:start] + rows[stop:]

    cases = [
        make_series(),
        make_series(min_length + 99),
        make_series(min_length - 1),
        make_series(1),
        make_series(3),
        make_series(28),
        make_series(31, end=day(-14)),
        make_series(min_length + 70, end=date(1970, 2, 1)),
        make_series(min_length + 70, end=day(-3)),
        _update_rows(make_series(), origin - 30, sales=nan),
        _update_rows(make_series(), origin - 29, sales=None),
        _update_rows(make_series(), origin - 1, base_price=inf),
        _update_rows(make_series(), origin, is_holiday=None),
        _update_rows(make_series(), -1, base_price_rolling_30=-inf),
        _update_rows(make_series(min_length + 10), -1, base_price=nan),
        _update_rows(make_series(), slice(origin + 1, None), sales=inf),
        _update_rows(make_series(), origin + 2, sales=None),
        _update_rows(make_series(min_length + 70), all_rows, sales=0.0),
        _update_rows(
            make_series(min_length + 70), all_rows, sales=0.1, base_price=9.99
        ),
        _update_rows(make_series(40), all_rows, sales=None, base_price=None),
        _update_rows(
            make_series(90), slice(-40, None), base_price=None, days_till_summer=-1
        ),
        drop_rows(make_series(), 5, 6),
        drop_rows(make_series(), -3, -2),
        drop_rows(make_series(min_length + 200), 10, -20),
        add_reloaded_row(add_reloaded_row(make_series(), -1), -2),
        add_reloaded_row(make_series(), 40, sales=nan, base_price=None),
        add_reloaded_row(
            add_reloaded_row(make_series(), -2, day_offset=-2), origin, day_offset=3
        ),
        [
            feature_row(None, 5, day(0)),
            feature_row("s1", None, day(0)),
            feature_row("s1", 5, None),
        ],
        [feature_row("undated", 5, None)],
    ]
    rows = [row for case in cases for row in case]
    rng.shuffle(rows)
    return rows


def _make_order_lines(rng: Random) -> list[dict]:
    lines = [
        line(
            day(rng.randint(-20, 70)),
            quantity=rng.choice([1.0, 2.0, 7.5, -2.0, 0.0, 3.0, nan, inf, None]),
            price=rng.choice([9.99, 10.5, 12.25, 0.0, nan, -inf, None]),
            site=rng.choice([*SITES, "new", None]),
            sku=rng.choice(
                [*CODES, "B", "\ud7ff", "\U00010000", "\ufffd", "Z", "Y", None]
            ),
            days_late=rng.choice([0, 0, 1, 20]),
        )
        for _ in range(1500)
    ]
    lines += [line(day(n), quantity=float(n % 7), site="steady") for n in range(330)]
    lines += [line(day(3)) | {"ts": None}, line(day(3), price=None, site="unpriced")]
    lines += rng.sample(lines, 200)
    rng.shuffle(lines)
    return lines


def _make_promotions(rng: Random) -> list[dict]:
    rows = []
    for promotion_id in range(400):
        start = day(rng.randint(-120, 60))
        end = start + timedelta(rng.randint(-2, 9))
        rows.append(
            {
                "promotion_id": promotion_id,
                SITE: rng.choice([*SITES, None]),
                CODE: rng.choice([*CODES.values(), None]),
                "start_date": rng.choices([start, None], [30, 1])[0],
                "end_date": rng.choices([end, None, date(2099, 12, 31)], [30, 1, 1])[0],
            }
        )
    return rows + [row | {"promotion_id": -1 - n} for n, row in enumerate(rows[:20])]


def _make_document_feed(rng: Random, feature_rows: list[dict]) -> list[dict]:
    feed = []
    for feed_id, row in enumerate(rng.choices(feature_rows[:40], k=120)):
        document = {name: row[name] for name in FEATURE_COLUMNS} | _randomize_values(
            rng, [{DATE: day(0)}]
        )[0]
        document[DATE] = rng.choice(
            [str(row[DATE])] * 4 + ["2024-03-01", "2023-02-29", "2023-2-1"]
        )
        document[rng.choice(FEATURE_COLUMNS)] = rng.choice(
            [None, "7", 1.5, 2**33, True, [1], 3]
        )
        body = json.dumps(document)
        feed.append(
            {
                "feed_id": feed_id,
                "collection_name": rng.choice(["daily", "daily", "weekly", "Daily"]),
                "sent_at": SENT_AT,
                "body": rng.choices(
                    [body, body[:-1], f"[{body}]", None], [20, 1, 1, 1]
                )[0],
            }
        )
    feed += rng.sample(feed, 20)
    rng.shuffle(feed)
    return feed


def _make_csv_text(rng: Random, rows: list[dict]) -> str:
    columns = rng.sample([*FEATURE_COLUMNS[1:], "", "note"], len(FEATURE_COLUMNS) + 1)
    extra_fields = {"": 0, "note": '"12"" pipe, bent"'}
    lines = [
        ",".join(str((row | extra_fields)[name]) for name in columns) for row in rows
    ]
    header = ",".join(columns)
    return rng.choice(["\n", "\r\n"]).join(
        [header, *lines[::-1], "", header, "end of export"]
    )


def _make_csv_files(rng: Random) -> list[dict]:
    files = []
    for frequency in PRESPLIT_FREQUENCIES:
        min_train = frequency.longest_lag
        horizon = frequency.horizon
        split_sizes = [
            (min_train, horizon),
            (min_train - 1, horizon),
            (90, horizon - 1),
            *[(90, 40)] * 3,
        ]
        for case_index, (code, (n_train, n_test)) in enumerate(
            zip(CODES.values(), split_sizes)
        ):
            full = _randomize_values(
                rng, series(None, code, n_train + n_test, frequency.days)
            )
            train = [row | {SALES: row[SALES] + 1} for row in full[:n_train]]
            if case_index == 3:
                full, train = _update_rows(full[50:], -1, sales="n/a"), _update_rows(
                    train, -31, sales="nan"
                )
            if case_index == 4:
                full.append(full[60])
            if case_index == 5:
                train.append(train[-1])
            for role, rows in [
                ("train", train[:9]),
                ("train", train[9:]),
                ("full", full),
            ]:
                metadata = {"prediction_frequency": frequency.code, "file_role": role}
                files.append(
                    metadata
                    | {"file_id": len(files), "csv_text": _make_csv_text(rng, rows)}
                )
    return files


def _make_stock_levels(rng: Random) -> list[dict]:
    rows = [
        {
            SITE: rng.choice([*SITES, None]),
            CODE: rng.choice([*CODES.values(), None]),
            "stock_date": rng.choice(
                [day(-200), day(-1), day(0), day(0), day(1), None]
            ),
            "on_hand": rng.choice([-2.0, 0.0, 12.5, 40.0, 90.0, 1e6, nan, inf, None]),
            "lead_time_days": rng.choice([-1, 0, 1, 3, 7, 30, 31, 9999, None]),
        }
        for _ in range(500)
    ]
    return [row | {"stock_id": stock_id} for stock_id, row in enumerate(rows)]


def model_trees() -> list[dict]:
    """Build random trees with breadth-first node numbering, one single-leaf tree per model."""
    rng = Random(3)
    trees = []
    for frequency in (*FREQUENCIES, *PRESPLIT_FREQUENCIES):
        available_inputs = model_inputs(frequency.sales_lags)
        fixed_inputs = [
            (SALES, 1),
            (SALES, frequency.longest_lag),
            (PRICE, 0),
            ("is_promotion", 0),
        ]
        fixed_inputs += [
            ("base_price_rolling_7", 1),
            ("base_price_rolling_30", 0),
            ("is_holiday", 1),
        ]
        inputs = fixed_inputs + rng.sample(available_inputs, 2)
        for n_splits in (0, 1, 3, 7, 7, 15):
            nodes = []
            for position in range(n_splits):
                feature, lag = rng.choice(inputs)
                discrete_threshold = (
                    0.0 if feature.startswith("is_") else float(rng.randint(1, 9))
                )
                threshold = (
                    rng.uniform(8, 13) if "price" in feature else discrete_threshold
                )
                children = {"left_pos": 2 * position + 2, "right_pos": 2 * position + 1}
                split = {"feature": feature, "lag_periods": lag, "threshold": threshold}
                nodes.append(split | children)
            nodes += [
                {"leaf_value": rng.randint(-8, 14) / 2} for _ in range(n_splits + 1)
            ]
            tree = {
                "model_name": frequency.model_name,
                "tree_weight": rng.choice([0.5, 1.0]),
            }
            trees.append(tree | {"tree_id": len(trees), "nodes": nodes})
    return trees


def make_tables() -> dict[str, list[dict]]:
    """Build the rows of every input table, keyed by table name."""
    rng = Random(7)
    daily_features = _make_collection(rng, step=1, horizon=30)
    request_params = [
        (sku, frequency, site)
        for sku in [*CODES, "B", None]
        for frequency in ["D", "W", "d", "", None]
        for site in [*SITES, "undated", "new", None]
    ]
    requests = make_requests(*request_params, *request_params[:12])
    bodies = [
        json.dumps(dict(zip(REQUEST_FIELDS, params))) for params in request_params
    ]
    bodies += [None, "", "[]", bodies[0][:-1], bodies[0].replace('"s1"', "1")]
    log = [
        {"request_id": n, "sent_at": SENT_AT, "body": body}
        for n, body in enumerate(bodies)
    ]
    return {
        "daily_features": daily_features,
        "weekly_features": _make_collection(rng, step=7, horizon=7),
        "order_lines": _make_order_lines(rng),
        "forecast_requests": requests,
        "request_log": log + rng.sample(log, 40),
        "document_feed": _make_document_feed(rng, daily_features),
        "csv_files": _make_csv_files(rng),
        "sku_codes": [{SKU: sku, CODE: code} for sku, code in CODES.items()],
        "promotions": _make_promotions(rng),
        "stock_levels": _make_stock_levels(rng),
        "holiday_dates": [
            {"holiday_date": d} for d in (day(-6), day(1), day(1), day(20), None)
        ],
        "model_trees": model_trees(),
    }
