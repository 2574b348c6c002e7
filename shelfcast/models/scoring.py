"""Batch scoring of examples and forecast windows with Arrow UDFs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from shelfcast.models.arrays import numpy_to_lists, lists_to_numpy
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.operators.lags import INPUT_COLUMNS, feature_vector
from shelfcast.schema import SALES


def one_step_prediction(model: TreeEnsemble) -> Column:
    """Return the one-step-ahead prediction for each example, using only its stored inputs."""

    @arrow_udf("double")
    def predict(vectors: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(dict(zip(model.inputs, lists_to_numpy(vectors), strict=True)))
        )

    return predict(feature_vector())


def with_residuals(examples: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `prediction` and `residual` to each example and drop its input columns."""
    scored = examples.withColumn("prediction", one_step_prediction(model)).drop(
        *INPUT_COLUMNS
    )
    return scored.withColumn("residual", col(SALES) - col("prediction"))


def with_predictions(windows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add recursive, unrounded `predictions` to each window and drop its covariates.

    Rows with null covariates get null predictions. Windows are independent, so no shuffle is needed.
    """

    @arrow_udf("array<double>")
    def forecast(history: pa.Array, covariates: pa.Array) -> pa.Array:
        if covariates.null_count == len(covariates):
            return pa.nulls(len(covariates), history.type)
        history = history.filter(covariates.is_valid())
        steps = model.roll_forward(lists_to_numpy(history), lists_to_numpy(covariates))
        return numpy_to_lists(np.stack(steps), like=covariates)

    max_lag = max(model.sales_lags)
    predictions = forecast(F.slice("history", -max_lag, max_lag), "covariates")
    return windows.withColumn("predictions", predictions).drop("covariates")
