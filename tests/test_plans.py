"""Test the query plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import asc, col, lit, nullif, spark_partition_id, when

from tests.support import get_final_plan, settings
from wayledger.analytics.flights import route_fares
from wayledger.analytics.hotels import top_hotels_per_city
from wayledger.mart.views import SourceViews
from wayledger.operators.dedup import first_per_key
from wayledger.operators.id_sets import flag_members, build_id_bitmap
from wayledger.operators.joins import lookup, salted_lookup
from wayledger.operators.ranking import number_in_groups, top_per_group
from wayledger.reports import on_sources
from wayledger.reports.hotels import stays_in_city
from wayledger.reports.loyalty import revenue_and_points
from wayledger.reports.sql_functions import register_sql_functions
from wayledger.sources.feeds import Sources

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame with a third of its rows on one key, lowering AQE skew thresholds to fit."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(spark, skew_conf):
        yield spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


@pytest.fixture
def written(monkeypatch):
    """Capture the optimized plan of each DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_optimized_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == ROW_COUNT
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "how, match_nulls", [("inner", False), ("left", False), ("left", True)]
)
def test_salted_lookup_splits_hot_key_when_joining_an_aggregate(
    skewed, how, match_nulls
):
    counts_df = skewed.groupBy("key").count()
    joined_df = salted_lookup(
        skewed, counts_df, "key", "id", how, match_nulls=match_nulls
    )
    assert largest_task_share(joined_df) < 0.1


def test_membership_check_splits_hot_key(skewed):
    assert (
        largest_task_share(
            flag_members(skewed, "key", build_id_bitmap(skewed, "id"), "known")
        )
        < 0.1
    )


def test_salted_lookup_distributes_null_keys_and_replicates_only_hot_keys(skewed):
    df = skewed.withColumn("key", nullif("key", lit(0)))
    joined_df = salted_lookup(
        df, skewed.selectExpr("id AS key", "-id AS value"), "key", "id", "left"
    )
    assert largest_task_share(joined_df) < 0.1
    assert joined_df.where("NOT (value <=> -key)").isEmpty()
    assert "TakeOrderedAndProject(limit=32" in get_final_plan(joined_df)


@pytest.mark.parametrize("hot", [0, None])
def test_chained_lookup_splits_hot_key_detected_in_origin(skewed, hot):
    df = skewed.withColumn("key", when(col("key") != 0, col("key")).otherwise(hot))
    lookup_df = skewed.selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup(df, lookup_df, "key", "id", "left", origin=df)
    assert largest_task_share(joined_df) < 0.1
    assert joined_df.count() == joined_df.where("value <=> -key").count() == ROW_COUNT


def test_row_numbering_splits_skewed_group(skewed):
    assert largest_task_share(number_in_groups(skewed, ["key"], ["id"], "number")) < 0.2


def test_groups_are_partially_reduced_before_shuffle(skewed):
    assert "partial_min_by" in get_final_plan(first_per_key(skewed, ["key"], "id"))
    top_n_plan = get_final_plan(top_per_group(skewed, ["key"], [asc("id")], 3))
    assert re.search(r"WindowGroupLimit .* Partial", top_n_plan)


def test_sql_function_arguments_are_pushed_down_to_file_scan(spark, sample):
    plan = get_final_plan(on_sources.cheapest_hotel_reservation(spark, sample))
    assert "EqualTo(stay_date,2021-05-10)" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "report",
    [on_sources.hotel_reservations_by_city, on_sources.cheapest_hotel_reservation],
)
def test_hotels_are_filtered_by_city_before_joining_rooms(spark, sample, report):
    plan = get_optimized_plan(report(spark, sample, city="Perry"))
    assert re.search(r"Filter .*city#\d+ = Perry.*\n.* Aggregate \[hotel_key", plan)


def test_registering_the_sql_functions_writes_nothing(spark, sample, written):
    register_sql_functions(SourceViews(spark, sample))
    assert not written


def test_join_key_filter_is_pushed_down_to_both_scans(spark, sample):
    sources = Sources(spark, sample)
    joined_df = lookup(
        sources["hotel_reservations"], sources["rooms"], "room_id"
    ).where("room_id = 5")
    assert get_optimized_plan(joined_df).count(" = 5)") == 2


@pytest.mark.parametrize(
    "job, fact", [(top_hotels_per_city, "id"), (route_fares, "ticket_id")]
)
def test_fact_table_is_scanned_once(spark, sample, written, job, fact):
    result_plan = get_optimized_plan(job(spark, sample))
    assert "".join([*written, result_plan]).count(f"Relation [{fact}#") == 1


def test_cohort_retention_shuffles_by_guest_id_once(spark, sample):
    plan = get_final_plan(on_sources.cohort_retention(spark, sample))
    assert (
        plan.count("Exchange hashpartitioning(guest_id") == 1
        and plan.count("Exchange ") == 3
    )


def test_stays_in_city_uses_runtime_bloom_filter(spark, sample, as_if_large):
    bloom_conf = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
    }
    with settings(spark, bloom_conf):
        assert "might_contain" in get_final_plan(
            stays_in_city(SourceViews(spark, sample), "Perry")
        )


@pytest.mark.parametrize(
    "report", [on_sources.hotel_rating_revenue, on_sources.car_model_rating]
)
def test_reports_prune_long_text_columns(spark, sample, report):
    assert not re.search(
        "review_text|description", get_final_plan(report(spark, sample))
    )


def test_fan_out_totals_are_exact_without_materializing_cross_product(spark):
    n_rows = 2_200_000
    bookings_df = spark.range(n_rows).selectExpr(
        "1 AS guest_id", "1 AS reservation_id", "0.01 AS prices"
    )
    tables = dict.fromkeys(
        ("hotel_reservations", "ticket_prices", "rent_reservations"), bookings_df
    )
    tables["guests"] = spark.sql(
        "SELECT 1 AS guest_id, 'An' AS first_name, 'Agency' AS last_name"
    )
    tables["user_loyalty"] = spark.sql("SELECT 1 AS guest_id, 1.00 AS activity")
    assert revenue_and_points(tables).first() == (
        1,
        "An Agency",
        3 * n_rows**3 // 100,
        n_rows**3,
    )
