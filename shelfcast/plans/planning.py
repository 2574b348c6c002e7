"""Planning jobs for periods after the stored history: forecasts, totals and what-if scenarios."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, expr, lit

from shelfcast.analysis.outlook import (
    disaggregate_weekly_forecasts,
    totals_by_grain,
    with_best_price,
)
from shelfcast.analysis.stock import build_reorder_plan
from shelfcast.frequency import DAILY, FREQUENCIES, WEEKLY, Frequency
from shelfcast.functions.numbers import round_clamp, total_units
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.models.pricing import PriceSearch, with_best_prices
from shelfcast.models.scoring import with_predictions
from shelfcast.operators import future
from shelfcast.operators.responses import explode_forecasts
from shelfcast.plans.evaluation import compute_error_bands
from shelfcast.runtime import map_concurrently, run_concurrently
from shelfcast.schema import COVARIATES, DATE, PRICE, SALES, SERIES_KEY
from shelfcast.workspace import Inputs, Workspace

# SQL expression that replaces `is_promotion` in each scenario.
PROMOTION_SCENARIOS = {"planned": "is_promotion", "without": "0", "always": "1"}


def _load_periods_and_model(
    work: Workspace, frequency: Frequency
) -> tuple[DataFrame, TreeEnsemble]:
    series_ends, model = work.prepared_with_model(future.forecastable_ends, frequency)
    return future.build_future_periods(series_ends, work.calendar(), frequency), model


def future_steps(work: Workspace, frequency: Frequency) -> DataFrame:
    """Return one forecast row per forecastable series and step after its last stored date."""
    periods, model = _load_periods_and_model(work, frequency)
    steps = explode_forecasts(
        with_predictions(future.build_future_windows(periods), model), frequency
    )
    return steps.select(*SERIES_KEY, "step", DATE, PRICE, "prediction", SALES)


def future_covariates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build covariates for the 30 days after each daily series ends, forward-filling the price.

    Reads daily_features, holiday_dates and promotions.
    """
    workspace = Workspace(spark, inputs)
    series_ends = future.get_series_ends_with_price(workspace.read(DAILY.table))
    periods = future.build_future_periods(series_ends, workspace.calendar(), DAILY)
    return periods.select(*SERIES_KEY, "step", DATE, *COVARIATES)


def future_forecast(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Forecast the 30 days after the last stored date of each daily series.

    Reads daily_features, holiday_dates, promotions and model_trees. Writes `daily_outlook`.
    """
    workspace = Workspace(spark, inputs, output)
    return workspace.publish("daily_outlook", future_steps(workspace, DAILY))


def future_weekly_forecast(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Forecast the 7 weeks after the last stored date of each weekly series.

    Reads weekly_features, holiday_dates, promotions and model_trees. Writes `weekly_outlook`.
    """
    workspace = Workspace(spark, inputs, output)
    return workspace.publish(
        "weekly_outlook", future_steps(workspace, WEEKLY).drop(PRICE)
    )


def forecast_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate future forecasts into daily units and revenue by site, by SKU and overall.

    Reads daily_features, holiday_dates, promotions and model_trees.
    """
    return totals_by_grain(future_steps(Workspace(spark, inputs), DAILY))


def reconcile_forecasts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile daily and weekly forecasts by disaggregating each week over its forecast days.

    Reads both collections, holiday_dates, promotions and model_trees.
    """
    workspace = Workspace(spark, inputs)
    daily, weekly = map_concurrently(
        spark, partial(future_steps, workspace), FREQUENCIES
    )
    return disaggregate_weekly_forecasts(daily, weekly)


def reorder_points(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the reorder date per site and SKU that avoids a stockout under high demand.

    Reads stock_levels, daily_features, holiday_dates, promotions and model_trees. `status` is
    no_report, beyond_horizon (stock covers the whole forecast horizon), overdue or planned.
    """
    workspace = Workspace(spark, inputs)
    steps, error_bands = run_concurrently(
        spark,
        lambda: future_steps(workspace, DAILY),
        lambda: compute_error_bands(workspace, DAILY),
    )
    return build_reorder_plan(steps, error_bands, workspace.read("stock_levels"))


def price_scenarios(
    spark: SparkSession, inputs: Inputs, percents: Sequence[int] = PriceSearch.percents
) -> DataFrame:
    """Forecast the next 30 days at several price levels and flag the one that maximizes revenue.

    Reads daily_features, holiday_dates, promotions and model_trees.
    """
    periods, model = _load_periods_and_model(Workspace(spark, inputs), DAILY)
    scenario_periods = future.with_future_price(
        periods.withColumn("price_percent", explode(lit(sorted(set(percents))))),
        expr("last_price * (price_percent / 100)"),
    )
    scenarios = (
        with_predictions(
            future.build_future_windows(scenario_periods, ["price_percent"]), model
        )
        .select(
            *SERIES_KEY,
            "price_percent",
            PRICE,
            total_units("predictions").alias("units"),
        )
        .withColumn("revenue", col("units") * col(PRICE))
    )
    return with_best_price(scenarios)


def promotion_scenarios(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Forecast 30-day units with promotions as planned, disabled and always on.

    Reads daily_features, holiday_dates, promotions and model_trees. `uplift` is the units with
    planned promotions minus the units without promotions.
    """
    periods, model = _load_periods_and_model(Workspace(spark, inputs), DAILY)
    stack_args = ", ".join(
        f"'{name}', {flag}" for name, flag in PROMOTION_SCENARIOS.items()
    )
    scenario_periods = periods.selectExpr(
        "*", f"stack({len(PROMOTION_SCENARIOS)}, {stack_args}) AS (scenario, flag)"
    ).withColumn("is_promotion", col("flag"))
    windows = future.build_future_windows(
        scenario_periods, ["scenario"], [F.sum("flag").alias("days")]
    )

    def build_pivot_expr(column: str, scenario: str) -> str:
        return f"max({column}) FILTER (WHERE scenario = '{scenario}')"

    return (
        with_predictions(windows, model)
        .withColumn("units", total_units("predictions"))
        .groupBy(*SERIES_KEY)
        .agg(
            expr(f"int({build_pivot_expr('days', 'planned')}) AS planned_days"),
            *(
                expr(f"{build_pivot_expr('units', s)} AS units_{s}")
                for s in PROMOTION_SCENARIOS
            ),
        )
        .withColumn("uplift", col("units_planned") - col("units_without"))
    )


def optimize_price_path(
    spark: SparkSession,
    inputs: Inputs,
    percents: Sequence[int] = PriceSearch.percents,
    beam_width: int = PriceSearch.beam_width,
) -> DataFrame:
    """Use beam search to find daily prices that maximize each series' 30-day forecast revenue.

    Reads daily_features, holiday_dates, promotions and model_trees. Returns one row per series and
    day with the selected price, its forecast and revenue, and the revenue at the current price.
    The path's total revenue is at least that of any single price level held constant. A wider
    beam takes longer and gets closer to the optimum.
    """
    periods, model = _load_periods_and_model(Workspace(spark, inputs), DAILY)
    windows = future.build_future_windows(
        periods, aggregates=[future.padded_recent_prices()]
    )
    price_paths = with_best_prices(
        windows, model, PriceSearch(tuple(percents), beam_width)
    )
    percent = element_at("percents", col("step"))
    price = col(PRICE) * (percent / 100)
    baseline_sales = round_clamp(element_at("flat_predictions", col("step")))
    return explode_forecasts(price_paths, DAILY).select(
        *SERIES_KEY,
        "step",
        DATE,
        percent.alias("price_percent"),
        price.alias(PRICE),
        "prediction",
        SALES,
        (col(SALES) * price).alias("revenue"),
        col(PRICE).alias("current_price"),
        (baseline_sales * col(PRICE)).alias("current_price_revenue"),
    )
