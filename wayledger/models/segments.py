"""Segment guests by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
)

from wayledger.functions.times import parse_date
from wayledger.mart.bookings import get_guest_stays, build_stay_profiles
from wayledger.models.training import (
    UNLIMITED_ITERATIONS,
    fit_and_save,
    get_model_path,
    report_metrics,
)
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize, new_scratch_path

_RFM_COLUMNS = ("recency", "frequency", "monetary")


def rfm_segments(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    as_of: date | str = "2023-01-01",
    segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster guests with k-means on their standardised recency, frequency and spend.

    Frequency and spend are log-transformed so that an outlier such as an agency doesn't get its own
    segment. The saved model holds the scaler and centroids; the quality table summarises each segment.
    """
    target = target or new_scratch_path(spark, "rfm_segments")
    recency = datediff(lit(parse_date(as_of)), "last_stay")
    profiles = build_stay_profiles(get_guest_stays(Sources(spark, data))).withColumn(
        "recency", recency
    )
    profiles = materialize(profiles.select("guest_id", *_RFM_COLUMNS))
    stages = [
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(
            k=segments,
            seed=seed,
            maxIter=UNLIMITED_ITERATIONS,
            tol=0.005,
            predictionCol="segment",
        ),
    ]
    # Spark's k-means fails unless there are at least two distinct points.
    (can_cluster,) = profiles.agg(
        F.min(_build_rfm_array()) != F.max(_build_rfm_array())
    ).first()
    model = (
        fit_and_save(Pipeline(stages=stages), _with_feature_vector(profiles), target)
        if can_cluster
        else None
    )
    segmented = _assign_segments(model, profiles)
    means = (avg(name).cast("double").alias(f"mean_{name}") for name in _RFM_COLUMNS)
    report_metrics(
        segmented.groupBy("segment").agg(count("*").alias("guests"), *means), target
    )
    return segmented


def segment_guests(profiles: DataFrame, target: str) -> DataFrame:
    """Assign a `segment` from `recency`, `frequency` and `monetary` using the saved model."""
    return _assign_segments(PipelineModel.load(get_model_path(target)), profiles)


def _build_rfm_array() -> Column:
    log_spend = log1p(greatest("monetary", lit(0)))
    return array(col("recency").cast("double"), log("frequency"), log_spend)


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("measures", array_to_vector(_build_rfm_array()))


def _assign_segments(model: PipelineModel | None, profiles: DataFrame) -> DataFrame:
    if model is None:
        return profiles.withColumn("segment", lit(0))
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "segment"
    )
