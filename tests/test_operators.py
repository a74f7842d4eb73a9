"""Compare operators with brute-force results on random data with about a third of rows on one key."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql.functions import col, count, desc

from tests.support import assert_same_rows, collect_sorted
from wayledger.operators import as_of, ranking
from wayledger.operators.dedup import first_per_key, last_per_key
from wayledger.operators.graph import (
    connected_components,
    shortest_path_lengths,
    pointer_components,
)
from wayledger.operators.id_sets import flag_members, build_id_bitmap
from wayledger.operators.joins import lookup, replace_keys
from wayledger.operators.quantiles import exact_summary_stats, with_quantile_buckets
from wayledger.operators.reshape import count_table_rows
from wayledger.operators.running import running_totals
from wayledger.operators.spans import merge_spans, explode_month_masks, shared_days
from wayledger.sources.fingerprints import fingerprints

pytestmark = pytest.mark.usefixtures("as_if_large")
EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**31, 2**63 - 1]


@pytest.fixture
def chance():
    return random.Random(7)


def random_skewed_key(chance):
    return chance.choice(["hot"] * 3 + ["a", "b", "c", "d", "", None])


def test_first_and_last_per_key_keep_whole_rows_including_nulls(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 4, None), (None, 3, "early")]
    df = spark.createDataFrame(rows, "key string, line int, note string")
    assert collect_sorted(first_per_key(df, ["key"], "line")) == [
        (None, 3, "early"),
        ("a", 1, None),
    ]
    latest_df = last_per_key(df, ["key"], "line", rows_seen=count("*"))
    assert collect_sorted(latest_df) == [(None, 4, None, 2), ("a", 2, "late", 2)]


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "name string, value int")
    assert collect_sorted(lookup(df, lookup_df, {"key": "name"})) == [("a", 1)]
    null_safe_df = lookup(df, lookup_df, {"key": "name"}, "left", match_nulls=True)
    assert collect_sorted(null_safe_df) == [(None, 2), ("a", 1), ("b", None)]


def test_replace_keys_preserves_unmapped_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    mapping_df = spark.createDataFrame([("a", 1)], "old string, new bigint")
    assert collect_sorted(replace_keys(df, "key", mapping_df)) == [
        (None, False),
        ("1", True),
        ("b", False),
    ]


def test_id_bitmap_membership_is_exact(spark, chance):
    probe_ids = [*EXTREME_IDS, *range(-200, 200), None]
    members = [*EXTREME_IDS[::2], *chance.choices(range(-200, 200), k=150), None]
    bitmap = build_id_bitmap(spark.createDataFrame(zip(members), "id bigint"), "id")
    flagged_df = flag_members(
        spark.createDataFrame(zip(probe_ids), "id bigint"), "id", bitmap, "found"
    )
    assert_same_rows(
        flagged_df,
        [(value, value is not None and value in members) for value in probe_ids],
    )


def test_fingerprint_ignores_row_order_but_detects_moved_nulls_and_changed_duplicates(
    spark,
):
    tables = {
        "original": [(1, 5, None), (2, 6, 6), (2, 6, 6)],
        "reversed": [(2, 6, 6), (2, 6, 6), (1, 5, None)],
        "moved": [(1, None, 5), (2, 6, 6), (2, 6, 6)],
        "other copies": [(1, 5, None), (2, 7, 7), (2, 7, 7)],
    }
    actual = fingerprints(
        {
            name: spark.createDataFrame(rows, "id int, a int, b int")
            for name, rows in tables.items()
        }
    )
    assert actual["original"] == actual["reversed"] and len(set(actual.values())) == 3


@pytest.mark.parametrize("extra", [None, -(2**63), -1, 63])
def test_fingerprint_detects_a_single_duplicate_id(spark, extra):
    df = spark.createDataFrame(zip([*EXTREME_IDS, None, extra]), "id bigint")
    assert fingerprints({"ids": df})["ids"].repeats_ids == (extra is not None)


@pytest.mark.parametrize("size", [0, 1, 3, 2_000])
def test_row_numbers_are_consecutive_across_partitions(spark, chance, size):
    ids = chance.sample(range(-(2**61), 2**61), size)
    numbered_df = ranking.number_rows(
        spark.createDataFrame(zip(ids), "id bigint"), ["id"], "n", 2**40
    )
    assert collect_sorted(numbered_df) == [
        (value, n) for n, value in enumerate(sorted(ids), start=2**40)
    ]


def test_row_numbers_restart_in_each_group(spark, chance):
    rows = [(random_skewed_key(chance), line) for line in range(600)]
    df = spark.createDataFrame(rows, "key string, line int")
    numbered_df = ranking.number_in_groups(df, ["key"], [desc("line")], "n")
    expected = [
        (key, pos, sum(k == key and line >= pos for k, line in rows))
        for key, pos in rows
    ]
    assert_same_rows(numbered_df, expected)


def test_dense_ids_continue_after_max_existing_id(spark):
    rows = [("c", 9), ("b", 5), ("c", 2), ("a", 1), (None, 3)]
    keys_df = ranking.first_seen(
        spark.createDataFrame(rows, "key string, line int"), "key", "line"
    )
    existing_df = spark.createDataFrame([("a", 7), (None, 4)], "key string, id bigint")
    initial_df = ranking.assign_dense_ids(keys_df, "key", "id").drop("first_seen")
    assert collect_sorted(initial_df) == [(None, 3), ("a", 1), ("b", 4), ("c", 2)]
    incremental_df = ranking.assign_dense_ids(keys_df, "key", "id", existing_df).drop(
        "first_seen"
    )
    assert collect_sorted(incremental_df) == [("b", 9), ("c", 8)]


@pytest.mark.parametrize("first, last", [(1, 1), (49, 100), (1_490, 5_000)])
def test_slices_by_position(spark, first, last):
    df = spark.range(4_500, 0, -3)
    expected = [
        (3 * position, position) for position in range(first, min(last, 1_500) + 1)
    ]
    assert (
        collect_sorted(ranking.slice_rows(df, "id", first, last, "position"))
        == expected
    )


def test_slice_rows_rejects_reversed_bounds(spark):
    with pytest.raises(ValueError, match="first <= last"):
        ranking.slice_rows(spark.range(3), "id", 2, 1, "position")


def test_running_totals_carry_across_block_boundaries(spark, chance):
    positions = {
        *EXTREME_IDS,
        *(chance.randrange(2**bits) for bits in [*range(1, 63)] * 5),
    }
    rows = [
        (random_skewed_key(chance), position, chance.randint(-5, 9))
        for position in positions
    ]
    df = spark.createDataFrame(rows, "key string, position bigint, amount bigint")

    def sum_amounts(key, upper_bound=2**63):
        return sum(
            amount
            for k, position, amount in rows
            if k == key and position < upper_bound
        )

    totals_df = running_totals(df, ["key"], "position", "amount")
    assert_same_rows(
        totals_df.select("position", "total_before", "grand_total"),
        [
            (position, sum_amounts(key, position), sum_amounts(key))
            for key, position, _ in rows
        ],
    )


def test_medians_are_exact(spark, chance):
    cents = [
        -9_999_999_999,
        9_999_999_999,
        0,
        500,
        500,
        16_383,
        16_384,
        *range(0, 10**7, 99_991),
    ]
    rows = [
        (random_skewed_key(chance), Decimal(chance.choice(cents)) / 100)
        for _ in range(300)
    ]
    rows += [
        ("two", Decimal("0.01")),
        ("two", Decimal("99999999.98")),
        ("one", Decimal(3)),
    ]
    groups = defaultdict(list)
    for key, price in rows:
        groups[key].append(price)
    df = spark.createDataFrame(rows, "key string, price decimal(10,2)")
    assert_same_rows(
        exact_summary_stats(df, ["key"], "price"),
        [(key, len(p), min(p), float(median(p)), max(p)) for key, p in groups.items()],
    )


@pytest.mark.parametrize(
    "values",
    [
        list(range(23)),
        [1] * 9 + [2],
        [1] + [5] * 12 + [9, 10, 11],
        [4] * 5,
        [-3, 2**50],
    ],
)
def test_quantile_buckets_are_skipped_when_many_values_tie(spark, values):
    df = spark.createDataFrame(zip(values), "value bigint")
    expected = [
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    ]
    assert_same_rows(
        with_quantile_buckets(df, {"band": col("value")}, bands=5), expected
    )


@pytest.mark.parametrize("light_key_rows", [None, 5, 100, 10_000])
def test_as_of_join_matches_latest_event(spark, chance, monkeypatch, light_key_rows):
    """Join by date, and by timestamp with all keys, only the hot key, or none treated as skewed."""
    if light_key_rows is None:
        as_of_join, time_type = as_of.as_of_day, "date"
        times = [date(2021, 1, 1) + timedelta(days) for days in range(40)]
    else:
        as_of_join = as_of.as_of_instant
        time_type = "timestamp_ntz"
        seconds = [*range(-150, 150, 10), 59.999999, 86_400, 10**8]
        times = [datetime(1970, 1, 1) + timedelta(seconds=offset) for offset in seconds]
        monkeypatch.setattr(as_of, "_LIGHT_KEY_ROWS", light_key_rows)

    def random_key_and_time():
        return random_skewed_key(chance), chance.choice([*times, None])

    rows = [random_key_and_time() for _ in range(400)]
    events = [
        (*random_key_and_time(), chance.choice([1, 2, 3, None])) for _ in range(90)
    ]

    def get_latest_event(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (ts, value) for k, ts, value in events if k == key and ts and ts <= time
        ]
        return max(
            candidates, key=lambda event: (event[0], event[1] or 0), default=None
        )

    joined_df = as_of_join(
        spark.createDataFrame(rows, f"key string, time {time_type}"),
        spark.createDataFrame(events, f"key string, time {time_type}, value int"),
        ["key"],
        "time",
        "event",
    )
    assert Counter(joined_df.collect()) == Counter(
        (*row, get_latest_event(*row)) for row in rows
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, chance):
    nodes = chance.sample(range(10**12), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    cycle = nodes[890:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame([*edges, (-1, -1)], "one bigint, other bigint")
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [set(cycle), set(star), set(chain)]
    assert all(component in members for component, members in components.items())


def test_pointer_components_handle_two_cycles_self_loops_and_longer_cycles(
    spark, chance
):
    nodes = chance.sample(range(10**12), 300)
    chain = nodes[:40]
    star = nodes[40:293]
    tailed_cycle = nodes[293:]
    pointers = [
        *pairwise([*chain, chain[-2]]),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*tailed_cycle, tailed_cycle[2]]),
    ]
    components = defaultdict(list)
    pointers_df = spark.createDataFrame(pointers, "tail bigint, head bigint")
    for node, component in sorted(pointer_components(pointers_df).collect()):
        components[component].append(node)
    assert sorted(components.values(), key=len) == [
        sorted(tailed_cycle),
        sorted(chain),
        sorted(star),
    ]
    assert all(component in members for component, members in components.items())
    assert pointer_components(pointers_df.limit(0)).isEmpty()


def test_shortest_paths_follow_direction_and_prefer_the_smallest_first_hop(spark):
    edges = ["ac", "ab", "bd", "cd", "da", "de", "de", "ee"]
    edges_df = spark.createDataFrame(map(tuple, edges), "tail string, head string")
    expected_from_a = [
        ("a", "b", 1, "b"),
        ("a", "c", 1, "c"),
        ("a", "d", 2, "b"),
        ("a", "e", 3, "b"),
    ]
    paths = collect_sorted(shortest_path_lengths(edges_df))
    assert paths[:4] == expected_from_a and ("b", "c", 3, "d") in paths
    assert Counter(source for source, *_ in paths) == dict.fromkeys("abcd", 4)


def test_shortest_paths_reach_the_end_of_a_long_chain(spark):
    edges_df = spark.createDataFrame(pairwise(range(13)), "tail int, head int")
    expected = [(a, b, b - a, a + 1) for a in range(13) for b in range(a + 1, 13)]
    assert collect_sorted(shortest_path_lengths(edges_df)) == expected


@pytest.fixture
def spans(chance):
    """Return random (id, resource, holder, start date, days) rows before and after the Unix epoch."""
    return [
        (
            span_id,
            chance.choice([0, chance.randrange(30), chance.randrange(30)]),
            chance.randrange(3),
            date(1969, 11, 1) + timedelta(chance.randrange(900)),
            chance.choice([1, 2, 6, 7, 8, 15, 70]),
        )
        for span_id in range(300)
    ]


def create_intervals_df(spark, spans):
    return spark.createDataFrame(
        spans, "id int, resource int, holder int, first date, days int"
    )


def dates_in_interval(span):
    return {span[3] + timedelta(offset) for offset in range(span[4])}


def test_month_masks_encode_exactly_the_dates_in_each_interval(spark, spans):
    dates_by_id = defaultdict(set)
    for row in explode_month_masks(
        create_intervals_df(spark, spans), "first", "days"
    ).collect():
        dates_by_id[row.id] |= {
            row.month.replace(day=d) for d in range(64) if row.day_mask >> d & 1
        }
    assert dates_by_id == {span[0]: dates_in_interval(span) for span in spans}


def test_shared_days_match_pairwise_comparison(spark, spans):
    def count_shared_days(current):
        other_dates = (
            dates_in_interval(span)
            for span in spans
            if span[1] == current[1] and span[2] != current[2]
        )
        return len(dates_in_interval(current) & set().union(*other_dates))

    overlaps_df = shared_days(
        create_intervals_df(spark, spans),
        "resource",
        "holder",
        "first",
        "days",
        "shared",
    )
    assert_same_rows(
        overlaps_df,
        [(*span, count_shared_days(span)) for span in spans if count_shared_days(span)],
    )


def test_merges_overlapping_and_adjacent_intervals(spark):
    day_ranges = [(1, 20), (2, 3), (10, 10), (21, 22), (21, 21), (24, 24)]
    rows = [
        (1, date(2021, 1, first), date(2021, 1, last)) for first, last in day_ranges
    ]
    df = spark.createDataFrame(rows, "key int, first date, last date")
    merged = collect_sorted(merge_spans(df, "key", "first", "last", spans=count("*")))
    assert [(first.day, last.day, n) for _, first, last, n in merged] == [
        (1, 22, 5),
        (24, 24, 1),
    ]


def test_row_counts_include_empty_tables(spark):
    counts_df = count_table_rows({"some": spark.range(5), "none": spark.range(0)})
    assert collect_sorted(counts_df) == [("none", 2, 0), ("some", 1, 5)]
