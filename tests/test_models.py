"""Each model must beat a simple baseline on held-out rows, with metrics computed outside Spark."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, query_duckdb, collect_tuples
from wayledger.models.fares import predict_fares, ticket_price_model
from wayledger.models.recommendations import hotel_recommendations
from wayledger.models.returning import guest_return_model, predict_return_probabilities
from wayledger.models.review_ratings import predict_ratings, review_rating_model
from wayledger.models.segments import rfm_segments, segment_guests
from wayledger.sources.feeds import FEEDS, Sources

HOLDOUT_FILTER = "year(stay_date) >= 2022"
PAST_GUESTS_SQL = (
    "SELECT DISTINCT guest_id FROM hotel_reservations WHERE guest_id IS NOT NULL"
)
# Per model: a query for the ids it must cover, and the valid range of its prediction (last column).
COVERAGE = {
    rfm_segments: (f"{PAST_GUESTS_SQL} AND stay_date IS NOT NULL", 0, 3),
    guest_return_model: (f"{PAST_GUESTS_SQL} AND year(stay_date) < 2022", 0, 1),
    review_rating_model: (
        "SELECT line_no FROM hotel_review_feed WHERE trim(nullif(review_text, 'NA')) <> ''",
        1,
        5,
    ),
    ticket_price_model: (
        "SELECT ticket_id FROM ticket_prices JOIN flight_feed USING (flight_id)",
        0.001,
        1e9,
    ),
}
VISITS_SQL = """
    SELECT guest_id, hotel_key, min(year(stay_date))
    FROM hotel_reservations JOIN rooms USING (room_id)
    WHERE guest_id IS NOT NULL AND hotel_key IS NOT NULL AND year(stay_date) <= 2022
    GROUP BY ALL
"""
ALL_HOTEL_SCORES_SQL = """
    WITH visit AS (
        SELECT guest_id, hotel_key, circle, count(*) AS stays
        FROM hotel_reservations JOIN rooms USING (room_id)
        JOIN '{model}/hotels/*.parquet' USING (hotel_key)
        JOIN (FROM '{model}/rankings/*.parquet' WHERE circle > 0) USING (hotel)
        WHERE guest_id IS NOT NULL AND year(stay_date) < 2022
        GROUP BY ALL
    ),
    hotel AS (
        SELECT hotel_key, circle, count(*) / (sum(count(*)) OVER () + 20) AS of_all,
               count(*) / (sum(count(*)) OVER (PARTITION BY circle) + 20) AS of_circle
        FROM visit GROUP BY hotel_key, circle
    ),
    scored AS (
        SELECT guest_id, hotel.hotel_key,
               coalesce(of_circle * sum(stays) FILTER (visit.circle = hotel.circle), of_all - 1)
                   AS score
        FROM visit, hotel
        GROUP BY guest_id, hotel.hotel_key, of_circle, of_all
        HAVING bool_and(visit.hotel_key <> hotel.hotel_key)
    )
    SELECT guest_id, row_number() OVER (PARTITION BY guest_id ORDER BY score DESC, hotel_key)
           AS place, hotel_key, score
    FROM scored
    QUALIFY place <= 5
"""


def quality(spark, target):
    return spark.read.parquet(f"{target}/quality").first()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("sources", ["awkward", "empty", "one_row"])
@pytest.mark.parametrize("model", COVERAGE)
def test_every_row_gets_a_prediction_in_range(spark, request, model, sources):
    source_dir = request.getfixturevalue(sources)
    ids_sql, min_value, max_value = COVERAGE[model]
    rows = model(spark, source_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        query_duckdb(source_dir, ids_sql).fetchall()
    )
    assert all(min_value <= row[-1] <= max_value for row in rows)


def test_segments_have_lower_inertia_than_single_feature_quartiles(
    spark, sample, target
):
    segmented_df = rfm_segments(spark, sample, target)
    guests = segmented_df.toPandas()
    log_spend = np.log1p(guests.monetary.astype(float).clip(lower=0))
    features = pd.DataFrame(
        {"r": guests.recency, "f": np.log(guests.frequency), "m": log_spend}
    )
    features /= features.std()

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(guests.segment).mean().to_numpy()
    nearest = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 4 and (nearest == guests.segment).mean() >= 0.95
    for feature in features:
        quartiles = pd.qcut(features[feature].rank(method="first"), 4, labels=False)
        assert compute_inertia(guests.segment) <= compute_inertia(quartiles)
    assert_same_rows(
        segment_guests(segmented_df.drop("segment"), target),
        collect_tuples(segmented_df),
    )


def test_return_model_beats_base_rate_and_matches_recency_auc(spark, sample, target):
    predictions_df = guest_return_model(spark, sample, target)
    sql = """
        SELECT guest_id, max(stay_date) FILTER (year(stay_date) < 2022) AS last_stay,
               bool_or(year(stay_date) = 2022) AS came_back
        FROM hotel_reservations WHERE guest_id IS NOT NULL GROUP BY guest_id
    """
    guests = predictions_df.toPandas().merge(query_duckdb(sample, sql).df())
    assert (guests.returned == guests.came_back).all()
    assert (guests.held_out == (guests.guest_id % 5 == 0)).all()
    holdout = guests[guests.held_out]
    base_rate = guests.returned[~guests.held_out].mean()
    auc = area_under_roc(holdout.probability, holdout.returned)
    mse = ((holdout.probability - holdout.returned) ** 2).mean()
    assert auc >= area_under_roc(holdout.last_stay, holdout.returned) - 0.03
    assert mse < ((base_rate - holdout.returned) ** 2).mean()
    assert quality(spark, target).mean_squared_error == pytest.approx(mse)
    assert quality(spark, target).area_under_roc == pytest.approx(auc, abs=0.005)
    rescored_df = predict_return_probabilities(
        Sources(spark, sample)["hotel_reservations"], 2022, target
    )
    assert_same_rows(
        rescored_df, collect_tuples(predictions_df.select("guest_id", "probability"))
    )


def test_review_rating_model_beats_mean_baseline(spark, sample, target):
    reviews = review_rating_model(spark, sample, target).toPandas()
    reviews = reviews.dropna().astype({"rating": float})
    holdout = reviews[reviews.held_out]
    train_mean = reviews.rating[~reviews.held_out].mean()
    rmse = np.sqrt(((holdout.predicted - holdout.rating) ** 2).mean())
    assert rmse <= 0.85 * np.sqrt(((train_mean - holdout.rating) ** 2).mean())
    assert quality(spark, target).rmse == pytest.approx(rmse)

    prefix = "The room was as we were told. " * 1_000
    texts = [
        prefix + "Superb! " * 2_000,
        prefix + "Shabby! " * 2_000,
        "unheard-of",
        None,
    ]
    predictions = predict_ratings(
        spark.createDataFrame(zip(texts), "review_text string"), target
    ).collect()
    assert predictions[0].predicted > predictions[1].predicted + 1
    assert all(1 <= row.predicted <= 5 for row in predictions)


def test_ticket_price_model_beats_median_baseline(spark, sample, target):
    predictions_df = ticket_price_model(spark, sample, target)
    tickets = predictions_df.where("prices > 0").toPandas().astype({"prices": float})
    holdout = tickets[tickets.held_out]
    train_median = tickets.prices[~tickets.held_out].median()
    mae = (holdout.predicted - holdout.prices).abs().mean()
    assert mae <= 0.6 * (train_median - holdout.prices).abs().mean()
    assert quality(spark, target).mean_absolute_error == pytest.approx(mae)

    sources = Sources(spark, sample)
    unpriced_df = (
        sources["ticket_prices"]
        .drop("prices")
        .join(sources["flight_feed"], "flight_id")
    )
    rescored_df = predict_fares(unpriced_df, target).select("ticket_id", "predicted")
    assert_same_rows(
        rescored_df, collect_tuples(predictions_df.select("ticket_id", "predicted"))
    )


@pytest.mark.parametrize(
    "model, feed, column, hidden",
    [
        (ticket_price_model, "ticket_prices", "prices", "ticket_id % 5 = 0"),
        (review_rating_model, "hotel_review_feed", "review_rating", "line_no % 5 = 0"),
        (
            guest_return_model,
            "hotel_reservations",
            "stay_date",
            f"guest_id % 5 = 0 AND {HOLDOUT_FILTER}",
        ),
        (hotel_recommendations, "hotel_reservations", "stay_date", HOLDOUT_FILTER),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, small_sample, tmp_path, model, feed, column, hidden
):
    def collect_predictions(source_dir):
        return np.array(
            sorted((row[0], row[-1]) for row in model(spark, source_dir).collect())
        )

    for name in FEEDS.keys() - {feed}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_sample}/{name}.parquet")
    masked_sql = (
        f"SELECT * REPLACE (if({hidden}, NULL, {column}) AS {column}) FROM {feed}"
    )
    query_duckdb(small_sample, masked_sql).write_parquet(f"{tmp_path}/{feed}.parquet")
    assert collect_predictions(str(tmp_path)) == pytest.approx(
        collect_predictions(small_sample)
    )


def visits(source_dir):
    """Return each guest's hotels before 2022, and the hotels those guests first visited in 2022."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for guest, hotel, year in query_duckdb(source_dir, VISITS_SQL).fetchall():
        (holdout if year == 2022 else history)[guest].add(hotel)
    return dict(history), {
        guest: hotels for guest, hotels in holdout.items() if guest in history
    }


def collect_recommendations(spark, source_dir, target):
    recs = defaultdict(list)
    for row in (
        hotel_recommendations(spark, source_dir, target).orderBy("place").collect()
    ):
        recs[row.guest_id].append(row)
    return recs


@pytest.mark.parametrize("sources", ["small_sample", "awkward", "empty", "one_row"])
def test_recommends_up_to_five_unvisited_hotels_per_guest(
    spark, request, target, sources
):
    source_dir = request.getfixturevalue(sources)
    history, _ = visits(source_dir)
    recs = collect_recommendations(spark, source_dir, target)
    candidates = set().union(*history.values())
    assert set(recs) <= set(history)
    for guest, visited in history.items():
        rows, unvisited = recs[guest], candidates - visited
        assert [row.place for row in rows] == list(range(1, min(5, len(unvisited)) + 1))
        assert len({row.hotel_key for row in rows} & unvisited) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_match_brute_force_scoring(spark, sample, target, as_if_large):
    recs_df = hotel_recommendations(spark, sample, target)
    expected = query_duckdb(
        sample, ALL_HOTEL_SCORES_SQL.format(model=f"{target}/model")
    )
    assert_same_rows(recs_df, expected.fetchall())


def test_fourth_most_visited_hotel_contributes_a_candidate(run):
    history = {
        1: "aaaabbbcccd",
        2: "ddddee",
        3: "eeedd",
        **dict.fromkeys(range(4, 9), "p"),
    }
    stays = [
        {"guest_id": guest, "room_id": ord(hotel), "stay_date": "2020-01-01"}
        for guest, hotels in history.items()
        for hotel in hotels
    ]
    rooms = [{"room_id": ord(hotel), "hotel_key": hotel} for hotel in "abcdep"]
    recs = run(hotel_recommendations, hotel_reservations=stays, rooms=rooms)
    assert [row[:3] for row in recs[:2]] == [(1, 1, "e"), (1, 2, "p")]


def test_predicted_fare_increases_with_duration_even_for_long_flights(run):
    hours = [2.0, 60.0, 900.0, 60.0, 200.0, 900.0]
    tickets = [
        {"flight_id": i, "prices": str(50 * h)} for i, h in enumerate(hours, start=1)
    ]
    flights = [{"duration": duration} for duration in hours]
    fares = [
        row[-1]
        for row in run(ticket_price_model, flight_feed=flights, ticket_prices=tickets)
    ]
    assert fares[0] < fares[1] < fares[4] < fares[2]


def test_recommendations_beat_popularity_baseline(spark, sample, target):
    history, holdout = visits(sample)
    recs = collect_recommendations(spark, sample, target)
    guest_counts = Counter(hotel for hotels in history.values() for hotel in hotels)
    popular = sorted(guest_counts, key=lambda hotel: (-guest_counts[hotel], hotel))

    def compute_hit_rate(recommend) -> float:
        return np.mean(
            [
                not hotels.isdisjoint(recommend(guest))
                for guest, hotels in holdout.items()
            ]
        )

    model_rate = compute_hit_rate(lambda guest: [row.hotel_key for row in recs[guest]])
    baseline_rate = compute_hit_rate(
        lambda guest: [hotel for hotel in popular if hotel not in history[guest]][:5]
    )
    assert model_rate > baseline_rate
    assert tuple(quality(spark, target)) == pytest.approx(
        (len(holdout), model_rate, baseline_rate)
    )
