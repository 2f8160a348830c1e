"""Shared model helpers: time-based splits and regression that handles very small datasets."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from daybook.functions.calendar import from_micros
from daybook.operators.periods import get_latest_event_time
from daybook.sources.workspace import materialize_with_metrics

WEEK = timedelta(days=7)

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
RIDGE_PENALTY = 1e-3


def get_log_end_time(events: DataFrame) -> datetime:
    """Return the reference time for cutoffs: the latest event, or the epoch for an empty log."""
    return get_latest_event_time(events) or from_micros(0)


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def fit_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    family: str,
    *,
    weight: Column | float = 1.0,
    exposure: float | None = None,
) -> DataFrame:
    """Fit a ``binomial`` or ``poisson`` regression and add its ``prediction`` to ``test_df``.

    ``weight`` is the sample weight of each training row. ``exposure`` is the label observation
    period as a fraction of the prediction horizon. Setting it fits a rate model.

    Iteratively reweighted least squares needs only a few passes over the data. If the training
    labels are constant, or there are none, every row gets the same baseline prediction.
    """
    examples, metrics = materialize_with_metrics(
        train_df.select(
            _assemble_features(features).alias("features"),
            col(label_col).cast("double").alias("label"),
            lit(weight).alias("weight"),
            lit(math.log(exposure or 1)).alias("offset"),
        ),
        "examples",
        rows=F.count("*"),
        total=F.sum("label"),
        varies=F.min("label") < F.max("label"),
    )
    if not metrics["varies"]:
        total = metrics["total"] or 0.0
        count = metrics["rows"]
        baseline = (
            (total + 1) / (count + 2) if family == "binomial" else total / max(count, 1)
        )
        return test_df.withColumn("prediction", lit(baseline))

    regression = GeneralizedLinearRegression(
        family=family,
        regParam=RIDGE_PENALTY,
        tol=1e-4,
        weightCol="weight",
        offsetCol="offset",
    )
    if exposure is not None and family == "binomial":
        regression.setLink("cloglog")
    input_cols = {"features": _assemble_features(features), "offset": lit(0.0)}
    return (
        regression.fit(examples)
        .transform(test_df.withColumns(input_cols))
        .drop(*input_cols)
    )
