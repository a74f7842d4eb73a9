"""Guest segmentation, travel patterns and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    isnotnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from wayledger.functions.measures import percent
from wayledger.functions.text import ascii_lower_case
from wayledger.functions.times import epoch_days, month_start
from wayledger.mart.bookings import (
    MAX_DAYS,
    activity_count_exprs,
    get_guest_activities,
    get_guest_stays,
    build_stay_profiles,
)
from wayledger.operators.graph import connected_components
from wayledger.operators.joins import salted_lookup
from wayledger.operators.quantiles import with_quantile_buckets
from wayledger.operators.reshape import explode_records
from wayledger.operators.spans import merge_spans
from wayledger.sources.feeds import SourceData, Sources
from wayledger.sources.scratch import materialize


def rfm_scores(spark: SparkSession, data: SourceData) -> DataFrame:
    """Score every guest from 1 to 5 on recency, frequency and monetary value.

    Each score is the value's exact quintile across all guests. Ties get the same score.
    """
    measures = {
        "r_score": epoch_days("last_stay"),
        "f_score": col("frequency"),
        "m_score": (col("monetary") * 100).cast("bigint"),
    }
    profiles = materialize(build_stay_profiles(get_guest_stays(Sources(spark, data))))
    return with_quantile_buckets(profiles, measures, bands=5)


def guest_trips(spark: SparkSession, data: SourceData) -> DataFrame:
    """Sessionize each guest's stays, rentals and flights into trips separated by inactive days.

    An activity with a null or out-of-range duration covers only its start date.
    """
    days = when(col("days").between(0, MAX_DAYS), col("days")).otherwise(0)
    spans = get_guest_activities(Sources(spark, data)).withColumns(
        {"trip_start": col("date"), "trip_end": date_add("date", days)}
    )
    return merge_spans(
        spans, "guest_id", "trip_start", "trip_end", **activity_count_exprs()
    )


def stay_attach_rates(spark: SparkSession, data: SourceData) -> DataFrame:
    """Compute the monthly share of stays with a flight or car rental by the same guest.

    A flight must be on the check-in date or the day before; a rental must start between check-in
    and check-out, inclusive. Only the nearest flight and rental matter, so window functions find
    them on a guest timeline with one row per date and length of stay rather than per booking.
    """

    def when_service(service: str, column: str) -> Column:
        return when(col("service") == service, col(column))

    guest_window = Window.partitionBy("guest_id")
    timeline = (
        get_guest_activities(Sources(spark, data))
        .groupBy("guest_id", "date", when_service("hotel", "days").alias("nights"))
        .agg(
            count("*").alias("stays"),
            F.max(when_service("flight", "date")).alias("flew"),
            F.max(when_service("rent", "date")).alias("rented"),
        )
        .withColumn("last_flight", F.max("flew").over(guest_window.orderBy("date")))
        .withColumn(
            "next_rental", F.min("rented").over(guest_window.orderBy(desc("date")))
        )
    )
    has_flight = datediff("date", "last_flight") <= 1
    has_car = datediff("next_rental", "date") <= col("nights")

    def count_stays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("stays")).otherwise(0))

    return (
        timeline.filter(col("nights") >= 1)
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.sum("stays").alias("stays"),
            count_stays_if(has_flight).alias("with_flight"),
            count_stays_if(has_car).alias("with_car"),
            count_stays_if(has_flight & has_car).alias("with_both"),
            percent(count_stays_if(has_flight | has_car), F.sum("stays")).alias(
                "attach_rate"
            ),
        )
    )


def guest_identity_clusters(spark: SparkSession, data: SourceData) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or phone number.

    `cluster_id` is the lowest guest id in the cluster. An unlinked account forms its own cluster.
    """
    guests = Sources(spark, data)["guests"]
    members = materialize(connected_components(_build_account_edges(guests)))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("accounts")
    )
    linked = salted_lookup(
        members.toDF("guest_id", "component"), clusters, "component", "guest_id"
    )
    return guests.join(linked, "guest_id", "left").select(
        "guest_id",
        coalesce("lowest", "guest_id").alias("cluster_id"),
        coalesce("accounts", lit(1)).alias("cluster_size"),
    )


def _build_account_edges(guests: DataFrame) -> DataFrame:
    """Link each account to the lowest guest id with its email or phone, avoiding all-pairs edges.

    Empty emails and placeholder phone numbers (those without a nonzero digit) are ignored.
    """
    email = ascii_lower_case(trim("email"))
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    match_keys = [
        {"kind": "email", "contact": when(trim("email") != "", email)},
        {"kind": "phone", "contact": when(col("phone").rlike("[1-9]"), phone_digits)},
    ]
    contacts = guests.select("guest_id", explode_records(match_keys)).filter(
        isnotnull("contact")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("guest_id").alias("lowest"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = salted_lookup(
        contacts, shared_contacts, ["kind", "contact"], spread_by="guest_id"
    )
    return edges.select("guest_id", "lowest")
