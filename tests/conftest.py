from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_rows
from tests.support import (
    LARGE_DATA_CONF,
    collect_sorted,
    get_sample_data_dir,
    settings,
    create_source_df,
    write_packed,
    write_sources,
)
from wayledger.mart.store import Mart
from wayledger.plans.build import load_mart
from wayledger.session import build_session
from wayledger.sources.feeds import FEEDS, Sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wayledger-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset with DST to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("awkward")
    write_sources(source_dir, files=3, **generate_edge_case_rows(seed=1))
    return write_packed(source_dir, **generate_edge_case_rows(seed=2))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def one_row(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("one_row"),
        hotel_review_feed=[
            {"hotel_key": "h", "review_text": "Fine.", "review_rating": "4"}
        ],
        rooms=[{"hotel_key": "h"}],
        hotel_reservations=[{"guest_id": 1, "room_id": 1, "stay_date": "2021-05-10"}],
        flight_feed=[{}],
        ticket_prices=[{"flight_id": 1, "prices": "1"}],
    )


@pytest.fixture(scope="session")
def awkward_mart(spark, awkward, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("mart"))
    load_mart(Sources(spark, awkward), Mart(spark, location))
    return location


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def run(spark):
    """Return a helper that runs a job on the given source rows; omitted sources are empty."""

    def run_job(job, *job_args, **rows_by_feed) -> list[tuple]:
        source_dfs = {
            feed: create_source_df(spark, feed, rows_by_feed.get(feed, []))
            for feed in FEEDS
        }
        return collect_sorted(job(spark, source_dfs, *job_args))

    return run_job
