"""Streaming tests that write input files, process all available data, then add more files."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from time import sleep
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    crash_while_writing,
    collect_sorted,
    collect_rejections,
    write_sources,
)
from wayledger.streaming import inbox as streams
from wayledger.streaming.stays import open_stay_arrivals
from wayledger.streaming.totals import daily_revenue

NOON = datetime(2021, 5, 10, 12)
# A crash can occur before a batch is written, or between the write and the checkpoint commit.
parametrize_finished = pytest.mark.parametrize("finished", [False, True])


@pytest.fixture
def inbox(tmp_path) -> str:
    return write_sources(tmp_path / "inbox", guests=[{}], rooms=[{}])


@pytest.fixture
def deliver(inbox):
    def write_feeds(**rows_by_feed) -> None:
        for feed, rows in rows_by_feed.items():
            pq.write_table(
                make_arrow_table(feed, rows),
                f"{inbox}/{feed}.parquet/{uuid4()}.parquet",
            )

    return write_feeds


@pytest.mark.parametrize("table", ["arrivals", "current"])
@parametrize_finished
def test_keeps_highest_id_regardless_of_arrival_order(
    spark, inbox, deliver, target, table, finished
):
    stay = {"reservation_id": 7, "guest_id": 1}
    deliver(
        hotel_reservations=[{"id": 5, "prices": "50", **stay}, {"id": 6, "guest_id": 1}]
    )
    streams.follow_stays(spark, inbox, target)
    deliver(
        hotel_reservations=[
            {"id": 2, "prices": "20", **stay},
            {"id": 3, "room_id": 9, **stay},
        ]
    )
    with crash_while_writing(table, finished=finished):
        streams.follow_stays(spark, inbox, target)

    current = streams.follow_stays(spark, inbox, target)
    assert collect_sorted(current) == [(5, 7, 1, None, None, None, 50, 2)]
    assert collect_rejections(open_stay_arrivals(spark, target).rejects(), "id") == [
        (3, "room_id is not in rooms"),
        (6, "reservation_id is missing"),
    ]


@parametrize_finished
def test_late_arriving_stays_aggregate_by_stay_date(
    spark, inbox, deliver, target, finished
):
    def make_stay(price, received_at):
        return {"stay_date": "2021-05-10", "prices": price, "received_at": received_at}

    def run_revenue_stream():
        return collect_sorted(streams.follow_daily_revenue(spark, inbox, target))

    deliver(
        hotel_reservations=[make_stay("10", "2021-05-17 23:59:59"), {"prices": "99"}]
    )
    assert run_revenue_stream() == [(NOON.date(), 1, 10, 0, 0)]
    deliver(
        hotel_reservations=[make_stay("5", "2021-05-18"), make_stay(None, "2023-01-01")]
    )
    with crash_while_writing("daily_revenue", finished=finished):
        run_revenue_stream()
    assert run_revenue_stream() == [(NOON.date(), 3, 15, 2, 5)]


def test_output_is_readable_while_stream_runs(spark, inbox, deliver, target):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.follow_daily_revenue, spark, inbox, target, "100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            sleep(0.05)
        (query,) = spark.streams.active
        try:
            for expected_stays in (1, 2):
                deliver(hotel_reservations=[{"stay_date": "2021-05-10"}])
                # The first call may return after a trigger that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                assert (
                    daily_revenue(spark, target).read().first().stays == expected_stays
                )
        finally:
            query.stop()
        assert future.result().count() == 1


def test_profiles_combine_both_streams(spark, inbox, deliver, target):
    deliver(
        hotel_reservations=[
            {"guest_id": 1, "stay_date": "2021-05-10", "prices": "10"},
            {},
        ]
    )
    streams.follow_guest_profiles(spark, inbox, target)
    deliver(
        rent_reservations=[{"guest_id": 1, "rent_date": "2017-01-01"}, {"guest_id": 2}]
    )
    assert collect_sorted(streams.follow_guest_profiles(spark, inbox, target)) == [
        (1, date(2017, 1, 1), date(2021, 5, 10), 1, 1, 10),
        (2, None, None, 0, 1, 0),
    ]


@parametrize_finished
def test_ratings_count_only_new_and_edited_reviews(
    spark, inbox, deliver, target, finished
):
    review = {"hotel_key": "h", "review_rating": "5"}
    deliver(hotel_review_feed=[review, review, {"hotel_key": "unrated"}])
    streams.follow_hotel_ratings(spark, inbox, target)
    edits = [review | {"review_text": ""}, review | {"review_rating": "2"}]
    deliver(hotel_review_feed=[review | {"received_at": NOON}, *edits])
    with crash_while_writing("hotel_ratings", finished=finished):
        streams.follow_hotel_ratings(spark, inbox, target)
    deliver(hotel_review_feed=edits)
    assert collect_sorted(streams.follow_hotel_ratings(spark, inbox, target)) == [
        ("h", 3, 4.0, NOON)
    ]


def stay(number, days=0):
    return {
        "id": number,
        "reservation_id": number,
        "received_at": NOON + timedelta(days),
    }


def payment(reservation_id, days, microseconds=0):
    received_at = NOON + timedelta(days, microseconds=microseconds)
    return {
        "reservation_id": reservation_id,
        "amount": str(days),
        "received_at": received_at,
    }


@parametrize_finished
def test_stays_match_latest_payment_within_time_window(
    spark, inbox, deliver, target, finished
):
    def run_payment_stream():
        return collect_sorted(
            streams.follow_payments(spark, inbox, target).select("id", "amount")
        )

    deliver(all_reserve=[payment(1, -30, -1), payment(2, -30), payment(3, -1)])
    assert run_payment_stream() == []
    deliver(
        hotel_reservations=[
            *map(stay, (1, 2, 3, 4)),
            stay(5) | {"reservation_id": None},
        ]
    )
    assert run_payment_stream() == [(1, None), (2, -30), (3, -1), (4, None), (5, None)]
    deliver(
        all_reserve=[payment(3, 2), payment(3, 2), payment(4, 2, 1), payment(6, 80)]
    )
    with crash_while_writing("matches", finished=finished):
        run_payment_stream()
    deliver(hotel_reservations=[stay(6, days=100)])
    assert run_payment_stream() == [
        (1, None),
        (2, -30),
        (3, 2),
        (4, None),
        (5, None),
        (6, 80),
    ]


@pytest.mark.parametrize("batches", [1, 2])
def test_out_of_order_payment_still_matches(spark, inbox, deliver, target, batches):
    deliver(hotel_reservations=[stay(1)], all_reserve=[payment(2, 4), payment(3, 400)])
    if batches == 2:
        streams.follow_payments(spark, inbox, target)
    deliver(hotel_reservations=[stay(2, days=34)], all_reserve=[payment(1, 1)])
    matched = streams.follow_payments(spark, inbox, target)
    assert collect_sorted(matched.select("id", "amount")) == [(1, 1), (2, 4)]


def test_small_batch_writes_only_new_payments_and_affected_matches(
    spark, inbox, deliver, target
):
    bookings = range(1, 50)
    deliver(
        hotel_reservations=map(stay, bookings),
        all_reserve=[payment(n, 0) for n in bookings],
    )
    streams.follow_payments(spark, inbox, target)
    deliver(all_reserve=[payment(7, 1)])
    with crash_while_writing("arrivals"):
        streams.follow_payments(spark, inbox, target)
    assert streams.follow_payments(spark, inbox, target).count() == 49
    for batch_dir in ("arrivals/00000003-batch_1", "matches/00000002-batch_1"):
        batch_df = spark.read.parquet(f"{target}/{batch_dir}")
        assert collect_sorted(batch_df["reservation_id", "amount"]) == [(7, 1)]
