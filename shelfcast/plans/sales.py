"""Jobs that expose each stage of the pipeline from order lines to features, keyed by SKU string."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import calendar_columns, countdown_columns
from shelfcast.operators.covariates import (
    rolling_price_columns,
    with_holiday_flag,
    with_promotion_flag,
)
from shelfcast.operators.grid import fill_gaps, aggregate_weekly_totals
from shelfcast.operators.lines import daily_totals, get_selling_days, filter_valid_lines
from shelfcast.schema import CODE, DATE, PRICE, SKU_SERIES_KEY
from shelfcast.workspace import Inputs, Workspace


def rollup_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate order lines into units sold and mean list price per site, SKU and day.

    Reads order_lines. Lines are deduplicated, and returns are netted against sales.
    """
    return daily_totals(
        filter_valid_lines(Workspace(spark, inputs).read("order_lines")), SKU_SERIES_KEY
    )


def densify_dates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill missing dates in each daily series with zero sales and a forward-filled price.

    Reads order_lines.
    """
    return fill_gaps(rollup_daily(spark, inputs).drop("n_lines"), SKU_SERIES_KEY)


def rollup_weekly(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate the gap-filled daily series into Monday-to-Sunday weeks, labelled by the Sunday.

    Reads order_lines.
    """
    return aggregate_weekly_totals(densify_dates(spark, inputs), SKU_SERIES_KEY)


def rolling_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute trailing 3-, 7- and 30-day mean prices over the gap-filled daily series.

    Reads order_lines.
    """
    daily_prices = densify_dates(spark, inputs).select(*SKU_SERIES_KEY, DATE, PRICE)
    return daily_prices.withColumns(rolling_price_columns(SKU_SERIES_KEY))


def calendar_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive weekday, week of month and month for every day on which a SKU sells at a site.

    Reads order_lines.
    """
    selling_days = get_selling_days(Workspace(spark, inputs).read("order_lines"))
    return selling_days.withColumns(calendar_columns(DATE))


def event_countdowns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the days from each selling day to the next occurrence of six retail events.

    Reads order_lines.
    """
    selling_days = get_selling_days(Workspace(spark, inputs).read("order_lines"))
    return selling_days.withColumns(countdown_columns(DATE))


def holiday_flag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag the selling days that are in the holiday list.

    Reads order_lines and holiday_dates.
    """
    workspace = Workspace(spark, inputs)
    return with_holiday_flag(
        get_selling_days(workspace.read("order_lines")), workspace.read("holiday_dates")
    )


def promotion_flag(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag the selling days that fall within a promotion for the same site and SKU.

    Reads order_lines, sku_codes and promotions. A SKU without a code is never flagged.
    """
    workspace = Workspace(spark, inputs)
    promotions = workspace.read("promotions").join(workspace.read("sku_codes"), CODE)
    return with_promotion_flag(
        get_selling_days(workspace.read("order_lines")), promotions, keys=SKU_SERIES_KEY
    )
