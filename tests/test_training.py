"""Tests for model training: holdout accuracy, model persistence, and model promotion."""

from datetime import timedelta
from math import isfinite, sqrt
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col

from shelfcast.frequency import DAILY, FREQUENCIES, WEEKLY
from shelfcast.models import training as fitting
from shelfcast.models.ensemble import Node, Tree, TreeEnsemble
from shelfcast.models.registry import ModelRegistry, load_model
from shelfcast.models.training import BoostingSettings, fit_model, from_mllib
from shelfcast.operators.lags import INPUT_COLUMNS
from shelfcast.plans import training
from shelfcast.plans.planning import future_forecast
from shelfcast.plans.serving import daily_forecast, presplit_forecast, weekly_forecast
from shelfcast.runtime import materialize
from shelfcast.schema import CODE, DATE, FREQUENCY, PERIOD_KEY, SALES, SITE
from shelfcast.workspace import Workspace
from tests.building import (
    dictionary,
    table_locations,
    make_requests,
    series,
    make_stump,
    with_sales,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    group_records,
    to_records,
    run_reference_query,
)

FAST_BOOSTING = BoostingSettings(n_trees=2, tree_depth=3)


def rms(errors):
    return sqrt(fmean(error**2 for error in errors))


def make_alternating_weeks(holdout_sales=None):
    rows = [
        row | {SALES: 5.0 + 20 * (n % 2)}
        for n, row in enumerate(series("s1", 0, 200, step=7))
    ]
    if holdout_sales is not None:
        rows[180:] = [row | {SALES: holdout_sales} for row in rows[180:]]
    return rows


def test_saved_model_matches_mllib_predictions(spark, tmp_path):
    vectors = np.random.default_rng(1).integers(0, 9, (400, 34)).astype(float)
    table = pa.table(
        {"x": list(vectors), "label": vectors[:, 0] * vectors[:, 33] + vectors[:, 4]}
    )
    train_df = spark.createDataFrame(table).withColumn(
        "features", array_to_vector(col("x"))
    )
    mllib_model = GBTRegressor(maxIter=3, maxDepth=4).fit(train_df.coalesce(1))

    converted = from_mllib(spark, mllib_model, WEEKLY)
    ModelRegistry(spark, str(tmp_path)).release(WEEKLY, converted)
    model = load_model(spark, str(tmp_path), WEEKLY)
    assert model == converted
    expected = [row.prediction for row in mllib_model.transform(train_df).collect()]
    assert model.predict(dict(zip(model.inputs, vectors.T))) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize(
    "job, frequency",
    [(training.train_daily_model, DAILY), (training.train_weekly_model, WEEKLY)],
)
def test_trained_model_beats_previous_period_baseline(
    spark, medium_tables, job, frequency
):
    scores = job(spark, medium_tables)
    examples = spark.createDataFrame(run_reference_query("lag_features", medium_tables))
    holdout = examples.filter(f"is_holdout AND {FREQUENCY} = '{frequency.code}'")
    expected = holdout.selectExpr(*PERIOD_KEY, SALES, "sales_lags[0] AS previous_sales")
    assert_same_rows(scores.drop("prediction"), expected)
    rows = to_records(scores)
    model_rmse = rms(row[SALES] - row["prediction"] for row in rows)
    assert model_rmse < 0.95 * rms(row[SALES] - row["previous_sales"] for row in rows)


def test_holdout_sales_do_not_leak_into_training(spark, tmp_path):
    models = []
    for name, sales in [("plain", None), ("altered", 999.0)]:
        inputs = write_tables(
            tmp_path / name, weekly_features=make_alternating_weeks(sales)
        )
        training.train_weekly_model(spark, inputs, inputs, FAST_BOOSTING)
        models.append(load_model(spark, f"{inputs}/models", WEEKLY))
    assert models[0] == models[1]


def test_presplit_models_beat_mean_baseline_and_serve_forecasts(
    spark, medium_tables, tmp_path
):
    scores = training.train_presplit_models(spark, medium_tables, tmp_path)
    examples = spark.createDataFrame(
        run_reference_query("presplit_examples", medium_tables)
    )
    assert_same_rows(
        scores.drop("prediction"), examples.filter("is_holdout").drop("is_holdout")
    )
    means = dict(
        examples.filter("NOT is_holdout").groupBy(FREQUENCY).avg(SALES).collect()
    )
    for (code,), rows in group_records(scores, FREQUENCY).items():
        model_rmse = rms(row[SALES] - row["prediction"] for row in rows)
        assert model_rmse < 0.9 * rms(row[SALES] - means[code] for row in rows)
    forecasts = presplit_forecast(
        spark, table_locations(medium_tables, model_trees=tmp_path / "models")
    )
    assert (
        forecasts.count()
        == run_reference_query("presplit_forecast", medium_tables).num_rows
    )


def test_retraining_from_order_lines_beats_mean_baseline(
    spark, medium_tables, tmp_path
):
    result = training.retrain_and_forecast(spark, medium_tables, tmp_path)
    timelines = group_records(result.sort("date"), SITE, CODE)
    features = group_records(
        run_reference_query("build_daily_features", medium_tables).sort_by(DATE),
        SITE,
        CODE,
    )
    assert timelines.keys() == {
        key for key, days in features.items() if len(days) >= 300
    }
    for key, rows in timelines.items():
        split_idx = len(features[key]) - len(features[key]) // 10
        expected = [
            (str(row[DATE]), row[SALES])
            for row in features[key][split_idx - 30 : split_idx + 30]
        ]
        assert [(row["date"], row["actual"]) for row in rows] == expected
        assert [
            (row["date"], row[SALES]) for row in rows if row["flag"] == 1
        ] == expected[:30]

    train_series = (days[: len(days) - len(days) // 10] for days in features.values())
    mean = fmean(row[SALES] for days in train_series for row in days)
    forecasts = to_records(result.filter("flag = 0"))
    model_rmse = rms(row["actual"] - row[SALES] for row in forecasts)
    assert model_rmse < 0.9 * rms(row["actual"] - mean for row in forecasts)
    saved_codes = spark.read.parquet(f"{tmp_path}/models/daily/sku_codes/*")
    assert_same_rows(saved_codes, Workspace(spark, medium_tables).read("sku_codes"))


def test_tuning_saves_model_with_lowest_validation_rmse(spark, small_tables, tmp_path):
    rows = training.tune_weekly_model(
        spark, small_tables, tmp_path, (1, 3), (1, 3)
    ).collect()
    examples = group_records(
        run_reference_query("lag_features", small_tables),
        FREQUENCY,
        "is_holdout",
        SITE,
        CODE,
    )
    sizes = [len(weeks) for key, weeks in examples.items() if key[:2] == ("W", False)]
    n_validation = sum(size // 5 for size in sizes)
    assert {row[2:4] for row in rows} == {(sum(sizes) - n_validation, n_validation)}
    assert len({row.validation_rmse for row in rows}) == 4

    (best,) = [row for row in rows if row.is_best]
    assert best.validation_rmse == min(row.validation_rmse for row in rows)
    assert len(load_model(spark, f"{tmp_path}/models", WEEKLY).trees) == best.n_trees
    assert weekly_forecast(
        spark, table_locations(small_tables, model_trees=tmp_path / "models")
    ).take(1)


def test_tuning_without_examples_prefers_the_smallest_model(spark, empty_tables):
    rows = training.tune_weekly_model(spark, empty_tables).collect()
    assert [row.validation_rmse for row in rows] == [None] * 6
    assert [row[:2] for row in rows if row.is_best] == [(2, 10)]


@pytest.mark.parametrize("after_a_low_week, is_beaten", [(25.0, False), (20.0, True)])
def test_only_a_better_candidate_is_promoted(
    spark, tmp_path, after_a_low_week, is_beaten
):
    serving_trees = [
        make_stump(f.model_name, 1.0, SALES, 1, 10.0, after_a_low_week, 5.0)
        for f in FREQUENCIES
    ]
    inputs = write_tables(
        tmp_path, weekly_features=make_alternating_weeks(), model_trees=serving_trees
    )
    (row,) = training.promote_model(spark, inputs, tmp_path, FAST_BOOSTING).collect()
    serving_rmse = pytest.approx((25 - after_a_low_week) / sqrt(2))
    assert tuple(row) == ("W", 176, 20, serving_rmse, 20.0, 0.0, is_beaten)

    versions = sorted(
        path.name for path in (tmp_path / "models/weekly/trees").glob("v*")
    )
    assert len(versions) == 2
    assert (
        ModelRegistry(spark, f"{tmp_path}/models").serving_version(WEEKLY)
        == versions[is_beaten]
    )


def test_failure_before_promotion_leaves_serving_model_unchanged(
    spark, tmp_path, monkeypatch
):
    serving_trees = [
        make_stump(f.model_name, 1.0, SALES, 1, 10.0, 20.0, 5.0) for f in FREQUENCIES
    ]
    inputs = write_tables(
        tmp_path, weekly_features=make_alternating_weeks(), model_trees=serving_trees
    )

    def failing_rmse(_prediction):
        raise RuntimeError("stopped after saving the candidate")

    monkeypatch.setattr(training, "rmse", failing_rmse)
    with pytest.raises(RuntimeError, match="stopped after"):
        training.promote_model(spark, inputs, tmp_path, FAST_BOOSTING)
    assert len(list((tmp_path / "models/weekly/trees").glob("v*"))) == 2
    assert load_model(spark, f"{tmp_path}/models", WEEKLY) == Workspace(
        spark, inputs
    ).model(WEEKLY)


def test_missing_model_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="'daily'"):
        Workspace(spark, write_tables(tmp_path)).model(DAILY)


def test_training_is_independent_of_core_partition_and_task_counts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.lognormal(size=(45_000, 34))
    labels = vectors[:, 0] * np.log(vectors[:, 5]) + rng.normal(size=len(vectors))
    inputs = dict(zip(INPUT_COLUMNS, map(list, np.hsplit(vectors, [4, 19]))))
    examples = spark.createDataFrame(pa.table({SALES: labels, **inputs}))

    def fit_and_predict(n_cores, n_tasks):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        monkeypatch.setattr(fitting, "MIN_TASKS", n_tasks)
        model = fit_model(
            materialize(examples.repartition(n_cores)), WEEKLY, BoostingSettings(3, 4)
        )
        return model.predict(dict(zip(model.inputs, vectors.T)))

    expected = fit_and_predict(n_cores=2, n_tasks=8)
    assert np.array_equal(fit_and_predict(n_cores=7, n_tasks=8), expected)
    assert np.allclose(
        fit_and_predict(n_cores=2, n_tasks=3), expected, rtol=0, atol=1e-9
    )


def test_forecasts_use_lags_from_saved_model(spark, tmp_path):
    nodes = Node(SALES, 45, 10.0, 1, 2), Node(leaf_value=1.0), Node(leaf_value=8.0)
    model = TreeEnsemble((1, 45), (Tree(1.0, nodes),))
    ModelRegistry(spark, f"{tmp_path}/models").release(DAILY, model)
    rows = with_sales(
        series("s1", 0, 300), [50 * (n in (226, 257)) for n in range(300)]
    )
    requests = make_requests(("A", "D", "s1"))
    tables_dir = write_tables(
        tmp_path,
        daily_features=rows,
        forecast_requests=requests,
        sku_codes=dictionary("A"),
    )
    inputs = table_locations(tables_dir, model_trees=tmp_path / "models")
    daily_sales = [
        row[SALES] for row in daily_forecast(spark, inputs).sort("date").collect()
    ]
    assert daily_sales == [row[SALES] for row in rows[240:270]] + [1, 8] + [1] * 28
    future_sales = [
        row[SALES] for row in future_forecast(spark, inputs).sort("step").collect()
    ]
    assert future_sales == [1, 1, 8] + [1] * 27


def test_lag_selection_uses_training_sales_and_beats_mean_baseline(
    spark, medium_tables, tmp_path
):
    result = to_records(
        training.choose_lags_and_forecast(spark, medium_tables, tmp_path)
    )
    weighted_corr_sums = np.zeros(57)
    n_pairs = np.zeros(57)
    labels = []
    for row in group_records(
        run_reference_query("split_holdout", medium_tables), FREQUENCY
    )[
        "D",
    ]:
        sales = {entry[DATE].toordinal(): entry[SALES] for entry in row["train"]}
        sales = {
            n: units
            for n, units in sales.items()
            if units is not None and isfinite(units)
        }
        labels += sales.values()
        for lag in range(1, 57):
            pairs = np.array(
                [(sales[n - lag], sales[n]) for n in sales if n - lag in sales]
            )
            if len(pairs) and np.ptp(pairs, axis=0).all():
                weighted_corr_sums[lag] += len(pairs) * np.corrcoef(pairs.T)[0, 1]
                n_pairs[lag] += len(pairs)
    lags = sorted(np.argsort(-weighted_corr_sums[1:] / n_pairs[1:])[:12] + 1)
    assert all(row["chosen_lags"] == lags for row in result)
    assert list(load_model(spark, f"{tmp_path}/models", DAILY).sales_lags) == lags
    expected = set()
    rows_by_series = group_records(
        run_reference_query("current_rows", medium_tables), FREQUENCY, SITE, CODE
    )
    for (_, *key), rows in filter(
        lambda group: group[0][0] == "D", rows_by_series.items()
    ):
        train_end = max(row[DATE] for row in rows if not row["is_holdout"])
        sales_offsets, covariate_offsets = (
            {(row[DATE] - train_end).days for row in rows if row[flag]}
            for flag in ("has_sales", "has_covariates")
        )
        if sales_offsets.issuperset(
            range(1 - lags[-1], 1)
        ) and covariate_offsets.issuperset(range(31)):
            expected |= {(*key, train_end + timedelta(step)) for step in range(1, 31)}
    assert sorted((row[SITE], row[CODE], row[DATE]) for row in result) == sorted(
        expected
    )
    scored = [row for row in result if row["actual"] is not None]
    mean = fmean(labels)
    model_rmse = rms(row["actual"] - row[SALES] for row in scored)
    assert len(scored) > 1000 and model_rmse < 0.9 * rms(
        row["actual"] - mean for row in scored
    )
