"""Shared training helpers: holdout split, model persistence and metrics reporting."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_log = logging.getLogger(__name__)
_HOLDOUT_MODULUS = 5
# Use as `maxIter` so that only the convergence tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1


def held_out(key: str) -> Column:
    """Flag the 20% of rows that are scored and evaluated but excluded from training."""
    return (col(key) % _HOLDOUT_MODULUS == 0).alias("held_out")


def get_model_path(target: str) -> str:
    """Return the path of a job's saved model."""
    return f"{target}/model"


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, target: str
) -> Model | None:
    """Fit and save a model, or return None if the training set is empty."""
    if train_df.isEmpty():
        _log.warning("no rows to learn from; %s gets no model", target)
        return None
    model = estimator.fit(train_df)
    model.save(get_model_path(target))
    return model


def report_metrics(metrics: DataFrame, target: str) -> None:
    """Write a small DataFrame of evaluation metrics alongside the model and log it."""
    path = f"{target}/quality"
    metrics.write.parquet(path)
    if _log.isEnabledFor(logging.INFO):
        saved_metrics = metrics.sparkSession.read.schema(metrics.schema).parquet(path)
        _log.info(
            "quality of %s: %s",
            target,
            [row.asDict() for row in saved_metrics.collect()],
        )
