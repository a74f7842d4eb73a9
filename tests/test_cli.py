import json
import re
from pathlib import Path

import pytest

from tests.support import collect_sorted
from wayledger import cli


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_jobs_and_job_options(capsys):
    for args in (["--help"], ["guest_rfm", "--help"]):
        with pytest.raises(SystemExit, match="0"):
            cli.main(args)
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("build_travel_mart", "follow_payments", "--as-of")
    )
    assert "stage_files" not in stdout


def test_prints_result_to_stdout(sample, capsys):
    cli.main(["activity_mix", sample])
    assert "Hotel & Flight" in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults(spark, sample, target):
    range_args = ["--flights", "9", "10", "--rentals", "1", "1"]
    cli.main(["source_row_slices", sample, *range_args, "--output", target])
    assert collect_sorted(spark.read.parquet(target).select("row_position")) == [
        (1,),
        (9,),
        (10,),
    ]


def test_report_parameters_are_exposed_as_options(spark, awkward, target):
    options = ["--target", target, "--database", "cli", "--city", "Nowhere"]
    cli.main(["publish_reports", awkward, *options])
    assert spark.table("cli.hotel_reservations_by_city").isEmpty()
    assert spark.table("cli.cheapest_hotel_reservation").first().city == "Paola"
