from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    crash_while_writing,
    collect_sorted,
    query_duckdb,
    collect_rejections,
    create_source_df,
    write_packed,
    write_sources,
)
from wayledger.incremental.hotels import HotelDimension, upsert_hotel_dimension
from wayledger.incremental.payments import PaymentTable, upsert_payments
from wayledger.incremental.retention import RetentionHistory, refresh_cohort_retention
from wayledger.incremental.serial_ids import (
    RENTALS,
    STAYS,
    AppendOnlyTable,
    append_rentals_with_serial_ids,
)
from wayledger.plain_sql import read_job_sql
from wayledger.sources.fingerprints import ChangedInputError

JANUARY = date(2020, 1, 1)
MARCH = date(2020, 3, 1)


@pytest.mark.parametrize(
    "job, table",
    [
        (upsert_payments, "payments"),
        (upsert_hotel_dimension, "hotels"),
        (refresh_cohort_retention, "guest_months"),
        (refresh_cohort_retention, "reports"),
    ],
)
def test_interrupted_replay_resumes_from_incomplete_year(
    spark, awkward, target, job, table
):
    with crash_while_writing(table, "2021"):
        job(spark, awkward, target)
    assert_same_rows(
        job(spark, awkward, target), query_duckdb(awkward, read_job_sql(job)).fetchall()
    )


def test_rerun_merges_new_rows_and_raises_on_modified_batch(spark, target):
    def upsert_and_get_amount(*versions):
        rows = [
            {"reservation_id": 1, "amount": amount, "received_at": ts}
            for amount, ts in versions
        ]
        payments_df = create_source_df(spark, "all_reserve", rows)
        return (
            upsert_payments(spark, {"all_reserve": payments_df}, target).first().amount
        )

    january = ("5", "2020-01-01")
    june = ("9", "2020-06-01")
    next_year = ("7", "2021-01-01")
    assert upsert_and_get_amount(january) == 5
    with pytest.raises(ChangedInputError, match="rows of 2020"):
        upsert_and_get_amount(june)
    assert upsert_and_get_amount(january, june) == 9
    assert upsert_and_get_amount(next_year) == 7


def test_hotel_upsert_uses_highest_line_number_when_batch_gains_rows(spark, target):
    def upsert_and_collect(*lines):
        rows = [
            {"line_no": number, "hotel_key": key, "name": str(number)}
            for number, key in lines
        ]
        sources = {
            "hotel_review_feed": create_source_df(spark, "hotel_review_feed", rows)
        }
        return [
            row[:3]
            for row in collect_sorted(upsert_hotel_dimension(spark, sources, target))
        ]

    assert upsert_and_collect((5, "a"), (6, "b")) == [(1, "a", "5"), (2, "b", "6")]
    updated = upsert_and_collect((5, "a"), (6, "b"), (1, "a"), (7, "b"), (2, "c"))
    assert updated == [(1, "a", "5"), (2, "b", "7"), (3, "c", "2")]


def test_backfilled_stays_count_from_current_report_onward(spark, target):
    def refresh_and_collect(*timestamps):
        rows = [
            {"guest_id": n, "stay_date": MARCH, "received_at": ts}
            for n, ts in enumerate(timestamps)
        ]
        sources = {
            "hotel_reservations": create_source_df(spark, "hotel_reservations", rows)
        }
        return collect_sorted(
            refresh_cohort_retention(spark, sources, target)[
                "batch_year", "cohort_size"
            ]
        )

    assert refresh_and_collect("2020-05-01", "2021-05-01") == [(2020, 1), (2021, 2)]
    assert refresh_and_collect(
        "2020-05-01", "2021-05-01", "2020-06-01", "2021-06-01"
    ) == [(2020, 1), (2021, 4)]


def test_payment_merge_handles_out_of_order_and_duplicate_rows(spark, target):
    early = {
        "reservation_id": 1,
        "pay_method": "debit",
        "amount": "5",
        "received_at": "2020-01-01",
    }
    late = {"reservation_id": 1, "pay_method": "credit", "received_at": "2021-01-01"}
    payments = PaymentTable(spark, target)
    payments.merge(create_source_df(spark, "all_reserve", [late]), "a")
    with crash_while_writing("payments"):
        payments.merge(create_source_df(spark, "all_reserve", [early]), "b")
    assert payments.read().first().first_received_at == datetime(2021, 1, 1)
    for label in "bc":
        payments.merge(create_source_df(spark, "all_reserve", [early, early]), label)
    expected = (1, "credit", None, datetime(2020, 1, 1), datetime(2021, 1, 1))
    assert collect_sorted(payments.read()) == [expected]


def test_hotel_surrogate_keys_are_stable_across_updates(spark, target):
    deliveries = {
        2020: [("z", "first"), ("y", "only"), ("z", "second")],
        2021: [("a", "new"), (None, "nameless"), ("z", None)],
    }
    dimension = HotelDimension(spark, target)
    for year in (2020, 2021, 2021):
        rows = [{"hotel_key": key, "name": name} for key, name in deliveries[year]]
        dimension.merge(create_source_df(spark, "hotel_review_feed", rows), year)
    assert collect_sorted(dimension.read().drop("city", "stars")) == [
        (1, "z", None, 2020, 2021),
        (2, "y", "only", 2020, 2020),
        (3, "a", "new", 2021, 2021),
    ]


def test_late_arriving_stay_reassigns_cohort_and_preserves_earlier_reports(
    spark, target
):
    history = RetentionHistory(spark, target)
    for year, stays in {2020: [(1, MARCH), (2, MARCH)], 2021: [(1, JANUARY)]}.items():
        rows = [
            {"guest_id": guest_id, "stay_date": stay_date}
            for guest_id, stay_date in stays
        ]
        history.refresh(create_source_df(spark, "hotel_reservations", rows), year)
    assert collect_sorted(history.read()) == [
        (2020, MARCH, MARCH, 2, 2),
        (2021, JANUARY, JANUARY, 1, 1),
        (2021, JANUARY, MARCH, 1, 1),
        (2021, MARCH, MARCH, 1, 1),
    ]


def test_incomplete_refresh_blocks_next_batch(spark, target):
    history = RetentionHistory(spark, target)
    stays_df = create_source_df(
        spark, "hotel_reservations", [{"guest_id": 1, "stay_date": MARCH}]
    )
    with crash_while_writing("reports"):
        history.refresh(stays_df, 2020)
    with pytest.raises(ValueError, match="2020 was begun"):
        history.refresh(stays_df, 2021)


def test_serial_ids_have_no_gaps_after_rejects_empty_batches_and_crashes(spark, target):
    def create_stays_df(*ids):
        rows = [
            {"id": source_id, "reservation_id": source_id or None} for source_id in ids
        ]
        return create_source_df(spark, "hotel_reservations", rows)

    table = AppendOnlyTable(spark, STAYS, target)
    table.append(create_stays_df(), batch=1)
    table.append(create_stays_df(70, 0, 50), batch=2)
    batch_df = create_stays_df(60, 10)
    with crash_while_writing("stay_journal"):
        table.append(batch_df, batch=3)
    for _ in range(2):
        AppendOnlyTable(spark, STAYS, target).append(
            batch_df.select(*reversed(batch_df.columns)), batch=3
        )
    actual = collect_sorted(table.read().select("serial_id", "batch", "source_id"))
    assert actual == [(1, 2, 50), (2, 2, 70), (3, 3, 10), (4, 3, 60)]
    assert collect_rejections(table.rejects(), "source_id") == [
        (0, "reservation_id is missing")
    ]
    with pytest.raises(ChangedInputError):
        table.append(create_stays_df(61, 10), batch=3)


def test_each_rental_gets_one_serial_id_across_deliveries(spark, tmp_path, target):
    def make_rental(source_id, reservation_id=1, **overrides):
        return {"id": source_id, "reservation_id": reservation_id, **overrides}

    write_sources(
        tmp_path,
        rent_reservations=[make_rental(9), make_rental(4, None), make_rental(7)],
    )
    second_delivery = [
        make_rental(9, prices="1"),
        make_rental(7),
        make_rental(4),
        make_rental(2, 5),
        make_rental(2, 6),
    ]
    source_dir = write_packed(
        tmp_path,
        rent_reservations=[
            *second_delivery,
            make_rental(None),
            make_rental(2, received_at=None),
        ],
    )
    with crash_while_writing("rental_journal", "2"):
        append_rentals_with_serial_ids(spark, source_dir, target)
    for _ in range(2):
        rentals_df = append_rentals_with_serial_ids(spark, source_dir, target)
        assert [row[:4] for row in collect_sorted(rentals_df)] == [
            (1, 1, 7, 1),
            (2, 1, 9, 1),
            (3, 2, 2, 6),
            (4, 2, 4, 1),
        ]
    assert collect_rejections(
        AppendOnlyTable(spark, RENTALS, target).rejects(), "source_id"
    ) == [
        (4, "reservation_id is missing"),
        (7, "repeats a loaded row"),
        (9, "conflicts with a loaded row"),
    ]
