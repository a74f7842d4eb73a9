"""End-to-end tests for the mart load. All guest data is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import (
    DEFAULT_CAR,
    assert_same_rows,
    crash_while_writing,
    inject_task_failure,
    collect_sorted,
    query_duckdb,
    collect_rejections,
    collect_tuples,
    write_sources,
)
from wayledger.analytics.cohorts import cohort_lifetime_value
from wayledger.mart import loader, loads
from wayledger.mart.audit import audit_table
from wayledger.mart.schema import LOAD_ORDER, TABLES
from wayledger.mart.store import Mart, MartSnapshot, open_mart
from wayledger.plain_sql import read_job_sql
from wayledger.plans.build import build_travel_mart, load_mart, mart_reject_reasons
from wayledger.sources.feeds import FEEDS, MissingColumnsError, Sources
from wayledger.sources.fingerprints import ChangedInputError

SOURCE_QUERIES = {
    "hotels": "SELECT DISTINCT hotel_key FROM hotel_review_feed",
    "airline_company": "SELECT DISTINCT airline FROM flight_feed",
    "planes": "SELECT DISTINCT plane_id FROM flight_feed",
    "cars": "SELECT DISTINCT listing_id FROM vehicle_listings",
    "car_rental_companies": "SELECT DISTINCT upper(state) FROM vehicle_listings",
    "rental_reviews": "FROM rent_reservations WHERE reviews IS NOT NULL",
}


def expected_tables(source_dir: str) -> dict[str, list[tuple]]:
    """Return each table's rows from its standalone load SQL, excluding orphaned rows."""
    tables = {}
    for table in LOAD_ORDER:
        rows = query_duckdb(
            source_dir, read_job_sql(getattr(loads, f"load_{table.name}"))
        ).fetchall()
        for column, parent in table.foreign_keys.items():
            valid_keys = {None, *(row[0] for row in tables[parent])}
            rows = [
                row
                for row in rows
                if row[list(table.columns).index(column)] in valid_keys
            ]
        tables[table.name] = rows
    return tables


def assert_mart_matches_sources(mart: MartSnapshot, source_dir: str) -> None:
    for name, rows in expected_tables(source_dir).items():
        assert rows, f"nothing gets into {name}, so it isn't tested"
        assert_same_rows(mart[name], rows)


def test_load_order_puts_parents_before_children():
    for position, table in enumerate(LOAD_ORDER):
        assert all(
            TABLES[name] in LOAD_ORDER[:position]
            for name in table.foreign_keys.values()
        )


def test_rejections_cascade_to_child_tables(spark, awkward, awkward_mart):
    assert_mart_matches_sources(open_mart(spark, awkward_mart), awkward)


def test_load_report_reconciles_row_counts(spark, awkward, awkward_mart):
    expected = []
    for position, (name, rows) in enumerate(expected_tables(awkward).items(), start=1):
        source_count = len(
            query_duckdb(
                awkward, SOURCE_QUERIES.get(name, f"FROM {TABLES[name].source}")
            ).fetchall()
        )
        expected.append(
            (name, position, source_count, len(rows), source_count - len(rows), 0, 0)
        )
    assert collect_tuples(build_travel_mart(spark, awkward, awkward_mart)) == expected


@pytest.mark.parametrize(
    "name", ["guests", "rooms", "hotel_reservations", "flights", "rent_reservations"]
)
def test_each_source_row_is_accepted_or_rejected(spark, awkward, awkward_mart, name):
    table, (key,) = Mart(spark, awkward_mart).table(name), TABLES[name].key
    output_keys = [
        row[0]
        for row in [*table.read().collect(), *collect_rejections(table.rejects(), key)]
    ]
    source_keys = query_duckdb(
        awkward, f"SELECT {key} FROM {TABLES[name].source}"
    ).fetchall()
    assert sorted(zip(output_keys)) == sorted(source_keys)


def test_reject_reasons_are_counted_individually(spark, awkward, awkward_mart):
    rejects = Mart(spark, awkward_mart).rejects().collect()
    sole_counts = Counter((row.table_name, row.reason) for row in rejects)
    total_counts = Counter(
        (row.table_name, reason) for row in rejects for reason in row.reason.split("; ")
    )
    assert total_counts["guests", "phone is missing"] and total_counts != sole_counts
    expected = [(*key, count, sole_counts[key]) for key, count in total_counts.items()]
    assert_same_rows(mart_reject_reasons(spark, awkward, awkward_mart), expected)


def test_load_recovers_from_repeated_crashes(spark, sample, target):
    for table in ("car_id_map", "rent_reservations"):
        with crash_while_writing(table):
            build_travel_mart(spark, sample, target)
    with pytest.raises(ValueError, match="isn't finished"):
        open_mart(spark, target)
    with pytest.raises(ValueError, match="initial must be finished first"):
        build_travel_mart(spark, sample, target, delivery="next")
    files = Mart(spark, target)["hotel_reservations"].inputFiles()

    build_travel_mart(spark, sample, target, database="resumed")
    mart = open_mart(spark, target)
    assert_mart_matches_sources(mart, sample)
    assert mart["hotel_reservations"].inputFiles() == files
    assert all(
        spark.table(f"resumed.{name}").count() for name in ("guests", "hotel_id_map")
    )


@pytest.mark.parametrize("job", [loads.load_cars, loads.load_rent_reservations])
def test_task_retries_do_not_change_ids_or_duplicate_rows(
    spark, awkward, as_if_large, job
):
    sources = Sources(spark, awkward)
    loaded_df = job(spark, {name: inject_task_failure(sources[name]) for name in FEEDS})
    assert_same_rows(loaded_df, query_duckdb(awkward, read_job_sql(job)).fetchall())


def test_rejected_row_lists_all_violations(spark, tmp_path, target):
    members = [
        {"guest_id": 1},
        {"guest_id": 2},
        {"guest_id": 2},
        {"guest_id": 3, "loyalty_group": "x" * 51},
        {"guest_id": None},
    ]
    source_dir = write_sources(tmp_path, guests=[{}, {}], user_loyalty=members)
    assert collect_tuples(loads.load_user_loyalty(spark, source_dir, target)) == [
        (1, None, None)
    ]
    assert collect_rejections(
        Mart(spark, target).table("user_loyalty").rejects(), "guest_id"
    ) == [
        (None, "guest_id is missing"),
        (2, "key is repeated"),
        (2, "key is repeated"),
        (3, "loyalty_group is longer than 50; guest_id is not in guests"),
    ]


def test_incomplete_listing_rejection_reports_missing_columns(spark, tmp_path, target):
    complete = {"listing_id": 900, "state": "ks", **DEFAULT_CAR}
    listings = [complete | {"fuel": "NA", "odometer": "unknown"}, complete, complete]
    cars_df = loads.load_cars(
        spark, write_sources(tmp_path, vehicle_listings=listings), target
    )
    mart = Mart(spark, target)
    assert cars_df.count() == 1 and collect_tuples(mart["car_id_map"]) == [
        (900, 2, "KS", 1)
    ]
    rejections = collect_rejections(mart.table("cars").rejects(), "missing_columns")
    assert rejections == [("fuel,odometer", "listing is incomplete")]


def test_incremental_delivery_preserves_ids_and_references_existing_rows(
    spark, tmp_path, target
):
    review = {"guest_id": 1, "review_date": "2021-05-10"}
    first_dir = write_sources(
        tmp_path / "first",
        guests=[{"guest_id": 1, "phone": "1"}],
        all_reserve=[{"reservation_id": 50}],
        hotel_review_feed=[{"hotel_key": "z", "name": "Old", **review}],
        vehicle_listings=[{"listing_id": 900, "state": "ks", **DEFAULT_CAR}],
    )
    second_dir = write_sources(
        tmp_path / "second",
        guests=[{"guest_id": 1, "phone": "changed"}, {"guest_id": 2, "phone": "2"}],
        hotel_review_feed=[{"hotel_key": key, "name": "New", **review} for key in "az"],
        rooms=[{"hotel_key": "z"}, {"hotel_key": "a"}],
        vehicle_listings=[
            {"listing_id": listing_id, "state": state, **DEFAULT_CAR}
            for listing_id, state in [(800, "ok"), (900, "tx"), (700, "KS")]
        ],
        rent_reservations=[{"reservation_id": 50, "guest_id": 1, "car_id": 900}],
    )
    build_travel_mart(spark, first_dir, target)
    with crash_while_writing("rent_reservations"):
        build_travel_mart(spark, second_dir, target, delivery="june")
    mid_load_snapshot = open_mart(spark, target)
    report = build_travel_mart(spark, second_dir, target, delivery="june").collect()

    assert mid_load_snapshot["guests"].count() == 1
    mart = open_mart(spark, target)
    assert collect_sorted(mart["guests"].select("guest_id", "phone")) == [
        (1, "1"),
        (2, "2"),
    ]
    assert collect_sorted(mart["hotels"].select("hotel_id", "name")) == [
        (1, "Old"),
        (2, "New"),
    ]
    assert collect_sorted(mart["rooms"].select("room_id", "hotel_id")) == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted(mart["cars"].select("car_id", "car_company_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted(
        mart["rent_reservations"].select("reservation_id", "car_id")
    ) == [(50, 1)]
    assert collect_sorted(mart.rejects().drop("record")) == [
        ("june", "car_rental_companies", "repeats a loaded row"),
        ("june", "cars", "conflicts with a loaded row"),
        ("june", "guests", "conflicts with a loaded row"),
        ("june", "hotel_reviews", "repeats a loaded row"),
        ("june", "hotels", "conflicts with a loaded row"),
    ]
    assert report[1] == ("guests", 2, 2, 1, 1, 0, 0)
    assert not any(row.bad_keys or row.orphans for row in report)


def test_incremental_load_matches_full_load(spark, sample, target):
    sources = Sources(spark, sample)
    early_filters = dict.fromkeys(FEEDS, "false") | {
        "guests": "true",
        "all_reserve": "true",
        "hotel_review_feed": "line_no < 500",
        "vehicle_listings": "line_no < 100",
        "flight_feed": "flight_id < 100",
    }
    addresses = {"company_addresses": sources["company_addresses"]}
    for delivery, is_early in (("early", True), ("late", False)):
        batch = {
            name: sources[name].filter(expr(early_filters[name]) == is_early)
            for name in FEEDS
        }
        load_mart(Sources(spark, batch | addresses), Mart(spark, target), delivery)
    assert_mart_matches_sources(open_mart(spark, target), sample)


def test_audit_detects_rows_that_bypassed_validation(spark, empty, target):
    mart = Mart(spark, target)
    members_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "guest_id bigint")
    null_columns = dict.fromkeys(("loyalty_group", "activity"), lit(None))
    mart.table("user_loyalty").append(members_df.withColumns(null_columns), "smuggled")
    result = audit_table(
        TABLES["user_loyalty"], Sources(spark, empty), mart, "smuggled"
    )
    assert (result.loaded, result.bad_keys, result.orphans) == (4, 2, 3)


def test_missing_source_columns_raise_before_loading(spark, tmp_path, target):
    source_dir = write_sources(tmp_path / "sources", all_reserve=[{}])
    pq.write_table(
        pa.table({"guest_id": [1]}), f"{source_dir}/user_loyalty.parquet/part-0.parquet"
    )
    with pytest.raises(MissingColumnsError, match="lacks: loyalty_group, activity"):
        build_travel_mart(spark, source_dir, target)
    assert Mart(spark, target)["all_reserve"].isEmpty()


def test_mart_build_raises_if_target_has_standalone_table(spark, empty, target):
    loads.load_guests(spark, empty, target)
    with pytest.raises(ValueError, match="standalone"):
        build_travel_mart(spark, empty, target)


def test_open_mart_raises_on_missing_path(spark, target):
    with pytest.raises(FileNotFoundError):
        open_mart(spark, target)


def accounts(source_dir, *ids):
    return write_sources(
        source_dir, guests=[{"guest_id": guest_id, "phone": "1"} for guest_id in ids]
    )


@pytest.mark.parametrize("job", [build_travel_mart, loads.load_guests])
def test_reused_delivery_name_with_changed_input_raises(spark, tmp_path, target, job):
    job(spark, accounts(tmp_path / "first", 1, 2, 3), target)
    job(spark, accounts(tmp_path / "same", 3, 2, 1), target)
    with pytest.raises(ChangedInputError, match="other rows of guests"):
        job(spark, accounts(tmp_path / "other", 1, 2, 4), target)


def test_standalone_table_supports_incremental_deliveries(spark, tmp_path, target):
    loads.load_guests(spark, accounts(tmp_path / "first", 1), target)
    guests_df = loads.load_guests(
        spark, accounts(tmp_path / "second", 1, 2), target, delivery="june"
    )
    assert collect_sorted(guests_df.select("guest_id")) == [(1,), (2,)]


def test_audit_fails_when_load_drops_rows(spark, tmp_path, target, monkeypatch):
    original_check = loader.check
    monkeypatch.setattr(loader, "check", lambda *args: original_check(*args).limit(1))
    with pytest.raises(RuntimeError, match="rows of guests don't add up"):
        build_travel_mart(spark, accounts(tmp_path / "sources", 1, 2), target)


def test_reject_reasons_distinguish_rejected_and_missing_parents(run):
    stays = [{"reservation_id": 1, "guest_id": guest_id} for guest_id in (1, 2, 2, 3)]
    guests = [{"phone": "1"}, {}]
    assert run(
        mart_reject_reasons, guests=guests, all_reserve=[{}], hotel_reservations=stays
    ) == [
        ("guests", "phone is missing", 1, 1),
        ("hotel_reservations", "guest_id is not in guests", 1, 1),
        ("hotel_reservations", "guest_id was rejected from guests", 2, 2),
    ]


def test_job_error_names_missing_source_column(spark, small_sample, tmp_path):
    stays_df = Sources(spark, small_sample)["hotel_reservations"].withColumnRenamed(
        "prices", "price"
    )
    stays_df.write.partitionBy("nights").parquet(
        f"{tmp_path}/a b/hotel_reservations.parquet"
    )
    for source in (f"{tmp_path}/a b", {"hotel_reservations": stays_df}):
        with pytest.raises(
            MissingColumnsError, match="hotel_reservations lacks: prices$"
        ):
            cohort_lifetime_value(spark, source)
