"""Tests for CSV ingestion. All files are synthetic, and some are intentionally malformed."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted,
    settings,
    collect_tuples,
    write_csv,
)
from wayledger.plans.staging import stage_files
from wayledger.sources.csv_files import (
    read_csv,
    read_feed_csv,
    read_vehicles,
    stage_hotel_reviews,
)
from wayledger.sources.feeds import FEEDS, MissingColumnsError, Sources
from wayledger.sources.fingerprints import ChangedInputError

COLUMNS = {"id": "int", "note": "string"}


@pytest.fixture
def files(tmp_path):
    def write_files(*contents: str) -> str:
        folder = tmp_path / "files"
        folder.mkdir()
        for index, content in enumerate(contents):
            (folder / f"{index}.csv").write_bytes(content.encode())
        return str(folder)

    return write_files


@pytest.mark.parametrize("feed", FEEDS)
def test_feed_round_trips_through_csv(spark, awkward, tmp_path, feed):
    original = collect_tuples(Sources(spark, awkward)[feed])
    expected = [
        tuple(None if value == "NA" else value for value in row) for row in original
    ]
    assert_same_rows(
        read_feed_csv(spark, feed, write_csv(awkward, feed, tmp_path)), expected
    )


def test_reads_na_as_null_and_preserves_empty_strings(spark, files):
    path = files('id,note\n1,NA\n2,"NA"\n3,\n4,""\n5, NA\n,x\nNA,y\n')
    expected = [
        (None, "x"),
        (None, "y"),
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, " NA"),
    ]
    assert collect_sorted(read_csv(spark, path, COLUMNS)) == expected


@pytest.mark.parametrize("extra", ["extra", '""'])
def test_resolves_columns_by_header_name(spark, files, extra):
    path = files(f"{extra},the.note,id\nskipped,kept,1\n")
    assert collect_tuples(read_csv(spark, path, COLUMNS, {"note": "the.note"})) == [
        (1, "kept")
    ]


@pytest.mark.parametrize("header", ["id,note", '"id","note"', "\ufeffid,note"])
def test_strips_crlf_line_endings_from_last_field(spark, files, header):
    path = files(f'{header}\r\n1,plain\r\n2,"two\r\nlines"\r\n3,NA\r\n4,\r\n')
    expected = [(1, "plain"), (2, "two\r\nlines"), (3, None), (4, "")]
    assert collect_sorted(read_csv(spark, path, COLUMNS)) == expected


def test_missing_column_error_includes_column_name(spark, files):
    with pytest.raises(MissingColumnsError, match="lacks: note"):
        read_csv(spark, files("id,remark\n1,x\n"), COLUMNS)


@pytest.mark.parametrize(
    "contents, complaint",
    [
        (["id,note\nseven,x\n"], "column id takes int"),
        (["id,note\n1,x,surplus\n"], "MALFORMED"),
        (["id,note\n1,2\n", "note,id\n3,4\n"], "header"),
    ],
)
def test_malformed_files_fail_the_job(spark, files, contents, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, files(*contents), COLUMNS).collect()


def test_vehicle_numeric_fields_are_null_unless_all_digits(spark, files):
    line = '1,70,ks,2015,make,model,,NA,gas,"120,000",red,van,north,900,"17"" rims"'
    path = files(f"{','.join(FEEDS['vehicle_listings'])}\n{line}\n")
    expected = (
        1,
        70,
        "ks",
        2015,
        "make",
        "model",
        "",
        None,
        "gas",
        None,
        "red",
        "van",
        '17" rims',
    )
    assert collect_tuples(read_vehicles(spark, path)) == [expected]


def test_staging_reviews_is_idempotent(spark, files, target):
    header = (
        "line_no,id,name,postalCode,guest_id,reviews.date,reviews.text,reviews.rating"
    )
    path = files(f"{header}\n1,h1,Inn,00417,5,2019-04-03T08:15:00Z,Fine,4.15\n")
    expected = (
        1,
        "h1",
        "Inn",
        "00417",
        5,
        datetime(2019, 4, 3, 8, 15),
        "Fine",
        Decimal("4.15"),
    )
    for _ in range(2):
        assert collect_tuples(stage_hotel_reviews(spark, path, target)) == [expected]


def split_size_conf(size: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "1",
    }


def test_large_reservations_file_is_split_into_partitions(spark, awkward, tmp_path):
    path = write_csv(awkward, "hotel_reservations", tmp_path)
    with settings(spark, split_size_conf(5_000)):
        reservations_df = read_feed_csv(spark, "hotel_reservations", path)
        assert reservations_df.rdd.getNumPartitions() > 5
        assert_same_rows(
            reservations_df,
            collect_tuples(Sources(spark, awkward)["hotel_reservations"]),
        )


@pytest.mark.parametrize("split_bytes", [150, 10**6])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_follow_file_order_for_any_split_size(
    spark, files, split_bytes, line_end
):
    id_ranges = [range(1, 40), range(0), range(40, 300), range(300, 310)]
    path = files(*(line_end.join(["id", *map(str, ids), ""]) for ids in id_ranges))
    with settings(spark, split_size_conf(split_bytes)):
        actual = collect_sorted(
            read_csv(spark, path, {"line_no": "bigint", "id": "int"})
        )
    assert actual == [(line_no, line_no) for line_no in range(1, 310)]


def test_line_numbers_ignore_newlines_in_quoted_fields(spark, files):
    path = files('id,note\n7,"a\r\nb\n"\n7,"a\r\nb\n"\n', "id,note\n3,c\n")
    result_df = read_csv(spark, path, {"line_no": "bigint", **COLUMNS})
    assert collect_sorted(result_df) == [
        (1, 7, "a\r\nb\n"),
        (2, 7, "a\r\nb\n"),
        (3, 3, "c"),
    ]


def test_rejects_file_modified_after_staging(spark, tmp_path, target):
    def stage():
        return stage_files(spark, str(tmp_path), target, "may", ["user_loyalty"])[
            "user_loyalty"
        ]

    (tmp_path / "user_loyalty.csv").write_text(
        "guest_id,loyalty_group,activity\n1,gold,5\n"
    )
    assert stage().count() == stage().count() == 1
    (tmp_path / "user_loyalty.csv").write_text(
        "guest_id,loyalty_group,activity\n22,gold,5\n"
    )
    with pytest.raises(ChangedInputError, match="user_loyalty"):
        stage()
