"""Predict the probability that a guest stays again within a year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    when,
)

from wayledger.mart.bookings import get_guest_stays
from wayledger.models.training import (
    fit_and_save,
    held_out,
    get_model_path,
    report_metrics,
)
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize, new_scratch_path


def guest_return_model(
    spark: SparkSession, data: SourceData, target: str | None = None, year: int = 2022
) -> DataFrame:
    """Train a model and predict which guests return in `year`, using features from earlier stays.

    The model is a logistic regression on the recency, frequency and regularity of their stays.
    """
    target = target or new_scratch_path(spark, "guest_return_model")
    histories = materialize(
        _build_guest_histories(get_guest_stays(Sources(spark, data)), year)
    )
    guests = histories.select(
        "guest_id", held_out("guest_id"), "returned", _build_feature_vector()
    )
    train_df = guests.filter(~col("held_out")).withColumn(
        "label", col("returned").cast("int")
    )
    model = fit_and_save(LogisticRegression(regParam=0.001, tol=1e-4), train_df, target)
    predictions = _predict(model, guests)
    report_metrics(_evaluate_predictions(predictions), target)
    return predictions


def predict_return_probabilities(stays: DataFrame, year: int, target: str) -> DataFrame:
    """Predict each past guest's `probability` of returning in `year` using the saved model."""
    guests = _build_guest_histories(stays, year).select(
        "guest_id", _build_feature_vector()
    )
    return _predict(LogisticRegressionModel.load(get_model_path(target)), guests)


def _build_guest_histories(stays: DataFrame, year: int) -> DataFrame:
    cutoff = date(year, 1, 1)
    days_ago = when(col("stay_date") < cutoff, datediff(lit(cutoff), "stay_date"))
    return (
        stays.groupBy("guest_id")
        .agg(
            F.min(days_ago).alias("recency"),
            F.max(days_ago).alias("tenure"),
            count(days_ago).alias("stays"),
            count_if(days_ago <= 90).alias("last_quarter"),
            count_if(days_ago <= 365).alias("last_year"),
            bool_or(F.year("stay_date") == year).alias("returned"),
        )
        .filter(isnotnull("guest_id") & (col("stays") > 0))
    )


def _build_feature_vector() -> Column:
    # Expected number of stays since the last one, at the guest's historical rate.
    expected_stays = (
        col("recency") * col("stays") / (col("tenure") - col("recency") + 180)
    )
    count_cols = (
        "recency",
        "tenure",
        "stays",
        "last_quarter",
        "last_year",
        expected_stays,
    )
    features = array(col("recency") / 365, *map(log1p, count_cols))
    return array_to_vector(features).alias("features")


def _predict(model: LogisticRegressionModel | None, guests: DataFrame) -> DataFrame:
    output_cols = guests.drop("features").columns
    if model is None:
        return guests.select(*output_cols, lit(0.5).alias("probability"))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(guests).select(
        *output_cols, probability.alias("probability")
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute holdout metrics, using the training set's return rate as a constant baseline."""
    label = col("returned").cast("double")
    test_df = predictions.filter("held_out").withColumn("label", label)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        test_df
    )
    baseline = predictions.filter(~col("held_out")).select(avg(label)).scalar()
    return test_df.withColumn("usual", baseline).agg(
        count("*").alias("held_out_guests"),
        lit(auc).alias("area_under_roc"),
        avg((col("probability") - label) ** 2).alias("mean_squared_error"),
        avg((col("usual") - label) ** 2).alias("baseline_mean_squared_error"),
    )
