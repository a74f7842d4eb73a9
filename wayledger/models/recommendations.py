"""Hotel recommendations based on co-visitation clusters.

Guests tend to stay within clusters of hotels (the `circle` column). Each visit adds a weighted edge
between its hotel and the guest's most visited hotel. Each hotel is then linked to its most similar
hotel, and the connected components form the clusters. A hotel's score for a guest is the guest's
stay count in its cluster times the hotel's share of that cluster's visits. Hotels in other clusters
rank below these, ordered by their share of all visits.

Every visit contributes to the clusters and to its guest's scores, without a hotel-hotel or
guest-hotel cross join. If a guest has visited k hotels in a cluster, its top five unvisited hotels
are within the first k + 5 ranks, so the exact result takes work linear in the number of visits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    cbrt,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    when,
)

from wayledger.mart.bookings import get_guest_stays
from wayledger.models.training import get_model_path, report_metrics
from wayledger.operators.graph import pointer_components
from wayledger.operators.joins import salted_lookup
from wayledger.operators.ranking import number_in_groups, number_rows, top_per_group
from wayledger.operators.reshape import explode_records, union_all
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize, new_scratch_path

# Hotels use 1-based integer ids, which are much cheaper to shuffle than their keys. A cluster is
# identified by the id of one of its hotels.
_GUEST_HOTEL_KEY = ["guest_id", "hotel"]
_ALL_HOTELS = 0
# Added to a cluster's visit count to down-weight shares based on very few visits.
_SHRINKAGE = 20
# Rankings are joined in pages, which spreads a skewed lookup (e.g. an agency's) over many tasks.
_PAGE_SIZE = 8


def hotel_recommendations(
    spark: SparkSession,
    data: SourceData,
    target: str | None = None,
    year: int = 2022,
    places: int = 5,
) -> DataFrame:
    """Recommend the top `places` unvisited hotels for each guest, based on stays before `year`.

    The quality table reports the hit rate: among guests who visited a new hotel during `year`, the
    share who visited a recommended one. It also reports the hit rate of a popularity baseline.
    """
    target = target or new_scratch_path(spark, "hotel_recommendations")
    sources = Sources(spark, data)
    hotel_keys_df = sources["rooms"].select("hotel_key").dropna().distinct()
    hotels_df = _stored(
        number_rows(hotel_keys_df, ["hotel_key"], "hotel"), target, "hotels"
    )
    pairs_df = materialize(_build_guest_hotel_pairs(sources, hotels_df, year))
    visits_df = pairs_df.filter(col("stays") > 0)
    rankings_df = _stored(_rank_hotels(visits_df), target, "rankings")
    affinities_df = materialize(_compute_guest_affinities(visits_df, rankings_df))
    recommendations_df = materialize(
        _recommend_unvisited(affinities_df, visits_df, rankings_df, places)
    )

    guests_df = affinities_df.filter(col("circle") == _ALL_HOTELS)
    test_df = pairs_df.filter(col("stays") == 0).join(
        guests_df, "guest_id", "left_semi"
    )
    baseline_df = _recommend_unvisited(
        guests_df.join(test_df, "guest_id", "left_semi"), visits_df, rankings_df, places
    )
    report_metrics(_compute_hit_rates(test_df, recommendations_df, baseline_df), target)
    result_df = salted_lookup(
        recommendations_df, hotels_df, "hotel", spread_by="guest_id"
    )
    return result_df.select("guest_id", "place", "hotel_key", "score")


def _stored(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write a model table to Parquet and read it back."""
    path = f"{get_model_path(target)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _build_guest_hotel_pairs(
    sources: Sources, hotels_df: DataFrame, year: int
) -> DataFrame:
    """Count each guest's `stays` per hotel before `year`; 0 marks a hotel first visited in `year`."""
    rooms_df = salted_lookup(
        sources["rooms"], hotels_df, "hotel_key", spread_by="room_id"
    )
    stays_df = get_guest_stays(sources).filter(col("stay_date") <= date(year, 12, 31))
    prior_stay_date = when(col("stay_date") < date(year, 1, 1), col("stay_date"))
    return (
        salted_lookup(
            stays_df, materialize(rooms_df.select("room_id", "hotel")), "room_id", "id"
        )
        .groupBy(*_GUEST_HOTEL_KEY)
        .agg(
            count(prior_stay_date).alias("stays"),
            F.max(prior_stay_date).alias("last_stay"),
        )
    )


def _find_most_similar_hotels(visits_df: DataFrame) -> DataFrame:
    """Pair each hotel with its most similar hotel by weighted co-visitation."""
    guests_df = visits_df.groupBy("guest_id").agg(
        max_by("hotel", struct("stays", "last_stay", "hotel")).alias("favourite"),
        count("*").alias("seen"),
    )
    hotel = col("hotel")
    favourite = col("favourite")
    symmetric_edges = [
        {"hotel": hotel, "other": favourite},
        {"hotel": favourite, "other": hotel},
    ]
    edges_df = (
        salted_lookup(visits_df, guests_df, "guest_id", spread_by="hotel")
        .filter(hotel != favourite)
        # Down-weight guests who book many hotels (e.g. agencies), as each visit is a weaker signal.
        .select(
            explode_records(symmetric_edges),
            (col("stays") / sqrt("seen")).cast("decimal(18,6)").alias("tie"),
        )
        .groupBy("hotel", "other")
        .agg(F.sum("tie").alias("tie"))
    )
    # Normalize by visitor count, or every hotel would be most similar to the most popular one.
    visitor_counts_df = visits_df.groupBy(hotel.alias("other")).count()
    similarity = struct(col("tie") / cbrt("count"), "other")
    edges_with_counts_df = salted_lookup(
        edges_df, visitor_counts_df, "other", spread_by="hotel"
    )
    return edges_with_counts_df.groupBy("hotel").agg(max_by("other", similarity))


def _rank_hotels(visits_df: DataFrame) -> DataFrame:
    """Return each hotel's visit `share` and `rank`, both within its cluster and globally."""
    clusters_df = pointer_components(_find_most_similar_hotels(visits_df)).toDF(
        "hotel", "circle"
    )
    cluster_ids = array(coalesce("circle", "hotel"), lit(_ALL_HOTELS))
    counts_df = visits_df.groupBy("hotel").count().join(clusters_df, "hotel", "left")
    memberships_df = materialize(counts_df.withColumn("circle", explode(cluster_ids)))
    ranked_df = number_in_groups(
        memberships_df,
        ["circle"],
        [desc("count"), "hotel"],
        "rank",
        visits=F.sum("count"),
    )
    share = col("count") / (col("visits") + _SHRINKAGE)
    return ranked_df.select("circle", "rank", "hotel", share.alias("share"))


def _compute_guest_affinities(
    visits_df: DataFrame, rankings_df: DataFrame
) -> DataFrame:
    """Count the `stays` and distinct hotels visited (`seen`) per guest and cluster."""
    clusters_df = rankings_df.groupBy("hotel").agg(
        collect_list("circle").alias("circles")
    )
    return (
        salted_lookup(visits_df, clusters_df, "hotel", spread_by="guest_id")
        .withColumn("circle", explode("circles"))
        .groupBy("guest_id", "circle")
        .agg(F.sum("stays").alias("stays"), count("*").alias("seen"))
    )


def _recommend_unvisited(
    affinities_df: DataFrame, visits_df: DataFrame, rankings_df: DataFrame, places: int
) -> DataFrame:
    max_rank = col("seen") + places
    share = col("share")
    page_requests_df = affinities_df.withColumn(
        "page", explode(sequence(lit(0), floor(max_rank / _PAGE_SIZE)))
    )
    pages_df = rankings_df.groupBy(
        "circle", floor(col("rank") / _PAGE_SIZE).alias("page")
    ).agg(collect_list(struct("rank", "hotel", "share")).alias("entries"))
    score = when(col("circle") == _ALL_HOTELS, share - 1).otherwise(
        share * col("stays")
    )
    candidates_df = (
        salted_lookup(
            page_requests_df, pages_df, ["circle", "page"], spread_by="guest_id"
        )
        .select("*", inline("entries"))
        .filter(col("rank") <= max_rank)
        .select(*_GUEST_HOTEL_KEY, score.alias("score"))
    )
    unvisited_df = (
        union_all([candidates_df, visits_df.select(*_GUEST_HOTEL_KEY, "stays")])
        .groupBy(*_GUEST_HOTEL_KEY)
        .agg(F.max("score").alias("score"), F.max("stays").alias("stays"))
        .filter(isnull("stays"))
    )
    return top_per_group(
        unvisited_df, ["guest_id"], [desc("score"), asc("hotel")], places
    )


def _compute_hit_rates(
    test_df: DataFrame, recommendations_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    predictions_by_metric = {
        "hit_rate": recommendations_df,
        "popular_hit_rate": baseline_df,
    }
    for metric, df in predictions_by_metric.items():
        test_df = test_df.join(
            df.select(*_GUEST_HOTEL_KEY, col("place").alias(metric)),
            _GUEST_HOTEL_KEY,
            "left",
        )
    return (
        test_df.groupBy("guest_id")
        .agg(
            *(
                (count(metric) > 0).cast("int").alias(metric)
                for metric in predictions_by_metric
            )
        )
        .agg(
            count("*").alias("guests"),
            *(avg(metric).alias(metric) for metric in predictions_by_metric),
        )
    )
