"""Predict hotel ratings from review text."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, sqrt, when

from wayledger.functions.measures import clamp
from wayledger.functions.text import is_blank, is_missing
from wayledger.models.training import (
    fit_and_save,
    held_out,
    get_model_path,
    report_metrics,
)
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize, new_scratch_path

_LOWEST, _HIGHEST = 1.0, 5.0
# Feature hashing fixes the number of model weights regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**15


def review_rating_model(
    spark: SparkSession, data: SourceData, target: str | None = None
) -> DataFrame:
    """Train a model and predict each review's rating from its text, to impute missing or invalid ones.

    The model is a ridge regression on L1-normalised term frequencies, so text length has no effect.
    """
    target = target or new_scratch_path(spark, "review_rating_model")
    text = col("review_text")
    raw_rating = col("review_rating")
    rating = when(raw_rating.between(_LOWEST, _HIGHEST), raw_rating).alias("rating")
    reviews = (
        Sources(spark, data)["hotel_review_feed"]
        .filter(~is_missing(text) & ~is_blank(text))
        .select("line_no", held_out("line_no"), rating, text)
    )
    # Training and prediction take several passes, so materialize the features to tokenize only once.
    reviews = materialize(
        _with_term_frequencies(reviews).select(
            "line_no", "held_out", "rating", "features"
        )
    )
    is_train = ~col("held_out") & isnotnull("rating")
    regression = LinearRegression(
        labelCol="rating", regParam=0.05, solver="l-bfgs", tol=1e-4
    )
    predictions = _predict(
        fit_and_save(regression, reviews.filter(is_train), target), reviews
    )

    baseline = (
        predictions.filter(is_train).select(avg("rating").cast("double")).scalar()
    )
    test_df = predictions.filter(col("held_out") & isnotnull("rating"))
    metrics = test_df.withColumn("usual", baseline).agg(
        count("*").alias("held_out_reviews"),
        sqrt(avg((col("predicted") - col("rating")) ** 2)).alias("rmse"),
        sqrt(avg((col("usual") - col("rating")) ** 2)).alias("baseline_rmse"),
    )
    report_metrics(metrics, target)
    return predictions


def predict_ratings(reviews: DataFrame, target: str) -> DataFrame:
    """Add a `predicted` rating from `review_text` using the saved model."""
    return _predict(
        LinearRegressionModel.load(get_model_path(target)),
        _with_term_frequencies(reviews),
    )


def _with_term_frequencies(reviews: DataFrame) -> DataFrame:
    """Add a `features` column with the L1-normalised term frequencies of `review_text`."""
    text = coalesce("review_text", lit(""))
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s\p{P}]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        Normalizer(inputCol="counts", outputCol="features", p=1.0),
    ]
    features_df = PipelineModel(stages).transform(reviews.withColumn("text", text))
    return features_df.select(*reviews.columns, "features")


def _predict(model: LinearRegressionModel | None, reviews: DataFrame) -> DataFrame:
    output_cols = reviews.drop("features").columns
    if model is None:
        return reviews.select(
            *output_cols, lit((_LOWEST + _HIGHEST) / 2).alias("predicted")
        )
    clamped_rating = clamp("prediction", _LOWEST, _HIGHEST)
    return model.transform(reviews).select(
        *output_cols, clamped_rating.alias("predicted")
    )
