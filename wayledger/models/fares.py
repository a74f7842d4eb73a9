"""Ticket fare prediction."""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    lit,
    log,
    log1p,
    month,
    percentile_approx,
    when,
    year,
)

from wayledger.functions.measures import clamp
from wayledger.models.training import (
    UNLIMITED_ITERATIONS,
    fit_and_save,
    held_out,
    get_model_path,
    report_metrics,
)
from wayledger.operators.joins import lookup
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize, new_scratch_path

_FLIGHT_INPUTS = ("airline", "departure", "destination_city", "flight_date", "duration")
# Feature hashing handles unseen categories and keeps the model size fixed.
_NUM_HASH_FEATURES = 2**15
# Predictions are clamped to the range of a price column.
_LOWEST_FARE, _HIGHEST_FARE = 0.01, 99_999_999.99


def ticket_price_model(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Predict every ticket's fare from its class and flight, for imputing missing prices.

    Class, airline, route and season have multiplicative effects, so the model is a ridge regression
    on the log fare, which also keeps every prediction positive.
    """
    target = target or new_scratch_path(spark, "ticket_price_model")
    sources = Sources(spark, data)
    tickets_df = lookup(
        sources["ticket_prices"], sources["flight_feed"], "flight_id"
    ).select("ticket_id", held_out("ticket_id"), "prices", "classes", *_FLIGHT_INPUTS)
    tickets_df = materialize(tickets_df)
    has_price = col("prices") > 0
    is_train = has_price & ~col("held_out")
    # Aggregate tickets with identical features into one weighted row; the least-squares fit is the same.
    train_df = _hash_features(
        tickets_df.filter(is_train)
        .groupBy(*(expr.alias(name) for name, expr in _feature_exprs().items()))
        .agg(avg(log("prices")).alias("label"), count("*").alias("tickets"))
    )
    regression = LinearRegression(
        weightCol="tickets",
        regParam=0.005,
        solver="l-bfgs",
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
    )
    model = fit_and_save(regression, train_df, target)
    predictions_df = _predict(model, tickets_df).select(
        "ticket_id", "held_out", "prices", "predicted"
    )

    median_fare = (
        tickets_df.filter(is_train).select(percentile_approx("prices", 0.5)).scalar()
    )
    test_df = predictions_df.filter(has_price & col("held_out"))
    metrics_df = test_df.withColumn("usual", median_fare.cast("double")).agg(
        count("*").alias("held_out_tickets"),
        avg(F.abs(col("predicted") - col("prices"))).alias("mean_absolute_error"),
        avg(F.abs(col("usual") - col("prices"))).alias("baseline_mean_absolute_error"),
    )
    report_metrics(metrics_df, target)
    return predictions_df


def predict_fares(tickets_df: DataFrame, target: str) -> DataFrame:
    """Add the saved model's `predicted` fare to rows with `classes` and the flight input columns."""
    return _predict(LinearRegressionModel.load(get_model_path(target)), tickets_df)


def _feature_exprs() -> dict[str, Column]:
    duration = col("duration")
    hours = when((duration > 0) & (duration < math.inf), duration)
    raw_features = {
        name: col(name)
        for name in ("classes", "airline", "departure", "destination_city")
    }
    return raw_features | {
        "route": concat_ws(" > ", "departure", "destination_city"),
        "flight_year": year("flight_date").cast("string"),
        "flight_month": month("flight_date").cast("string"),
        "hours_unknown": hours.isNull(),
        "log_hours": log1p(hours),
    }


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(inputCols=list(_feature_exprs()), outputCol="features")
    return hasher.setNumFeatures(_NUM_HASH_FEATURES).transform(df)


def _predict(model: LinearRegressionModel | None, tickets_df: DataFrame) -> DataFrame:
    if model is None:
        return tickets_df.withColumn("predicted", lit(_LOWEST_FARE))
    fare = clamp(exp("prediction"), _LOWEST_FARE, _HIGHEST_FARE)
    predictions_df = model.transform(
        _hash_features(tickets_df.withColumns(_feature_exprs()))
    )
    return predictions_df.select(*tickets_df.columns, fare.alias("predicted"))
