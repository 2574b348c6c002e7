"""Column names and table schemas shared by all jobs."""

SITE = "site_id"
SKU = "sku_id_str"
CODE = "product_item_sku_id_encoded"
DATE = "creation_date"
SALES = "sales"
PRICE = "base_price"
FREQUENCY = "prediction_frequency"
LOAD_ID = "_id"

# Stored series are keyed by SKU code; those aggregated from raw lines may still use the SKU string.
SERIES_KEY = [SITE, CODE]
SKU_SERIES_KEY = [SITE, SKU]
PERIOD_KEY = [SITE, CODE, DATE]
SKU_DAY_KEY = [SITE, SKU, DATE]
REQUEST_FIELDS = [SKU, FREQUENCY, SITE]

# Covariate columns of a feature row, in the order used by collections and models.
COVARIATE_TYPES = {
    "base_price": "double",
    "is_holiday": "int",
    "day_of_week": "int",
    "week_of_month": "int",
    "month_of_year": "int",
    "days_till_black_friday": "int",
    "days_till_christmas": "int",
    "days_till_summer": "int",
    "days_till_winter": "int",
    "is_promotion": "int",
    "days_till_thanksgiving": "int",
    "days_till_independence_day": "int",
    "base_price_rolling_3": "double",
    "base_price_rolling_7": "double",
    "base_price_rolling_30": "double",
}
COVARIATES = list(COVARIATE_TYPES)
MEASURES = [SALES, *COVARIATES]

# Window size, in rows, of each rolling mean price column.
ROLLING_PRICE_WINDOWS = {f"base_price_rolling_{size}": size for size in (3, 7, 30)}

FEATURE_TYPES = {
    SITE: "string",
    CODE: "bigint",
    DATE: "date",
    SALES: "double",
    **COVARIATE_TYPES,
}
FEATURE_COLUMNS = list(FEATURE_TYPES)

COLLECTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in {LOAD_ID: "string", **FEATURE_TYPES}.items()
)

TABLE_SCHEMAS = {
    "daily_features": COLLECTION_SCHEMA,
    "weekly_features": COLLECTION_SCHEMA,
    "order_lines": (
        f"line_id bigint, {SITE} string, {SKU} string, ts timestamp_ntz, quantity double, "
        "price double, received_at timestamp_ntz, remark string"
    ),
    "forecast_requests": f"request_id bigint, {SKU} string, {FREQUENCY} string, {SITE} string",
    "request_log": "request_id bigint, sent_at timestamp_ntz, body string",
    "document_feed": "feed_id bigint, collection_name string, sent_at timestamp_ntz, body string",
    "csv_files": f"file_id bigint, {FREQUENCY} string, file_role string, csv_text string",
    "sku_codes": f"{SKU} string, {CODE} bigint",
    "promotions": (
        f"promotion_id bigint, {SITE} string, {CODE} bigint, start_date date, end_date date"
    ),
    "stock_levels": (
        f"stock_id bigint, {SITE} string, {CODE} bigint, stock_date date, on_hand double, "
        "lead_time_days int"
    ),
    "holiday_dates": "holiday_date date",
    "model_trees": (
        "tree_id bigint, model_name string, tree_weight double, "
        "nodes array<struct<feature: string, lag_periods: int, threshold: double, "
        "left_pos: int, right_pos: int, leaf_value: double>>"
    ),
}

# Key columns for each table that jobs upsert into.
UPSERT_KEYS = {
    "daily_features": PERIOD_KEY,
    "weekly_features": PERIOD_KEY,
    "newest_documents": ["collection_name", *PERIOD_KEY],
    "daily_totals": SKU_DAY_KEY,
    "feature_totals": SKU_DAY_KEY,
    "tracked_sales": SKU_DAY_KEY,
    "tracking": PERIOD_KEY,
    "series_forecasts": [*SERIES_KEY, FREQUENCY],
}

# Sort order of stored collections, which enables data skipping by site, date and code.
COLLECTION_ORDER = [SITE, f"trunc({DATE}, 'quarter')", CODE, DATE]
