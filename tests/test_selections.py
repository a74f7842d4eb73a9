from collections import Counter
from math import sqrt

from tests.support import collect_sorted, query_duckdb, write_sources
from wayledger.extracts.selections import (
    LOYALTY_GROUPS,
    assign_loyalty_groups,
    sample_guests,
)

GUESTS = [{"guest_id": 2 * i, "username": f"user{i}"} for i in range(1_000)]


def assert_evenly_distributed(counts: Counter, groups: int) -> None:
    total = counts.total()
    assert len(counts) == groups
    assert all(
        abs(count - total / groups) <= 2 * sqrt(total) for count in counts.values()
    )


def test_sample_depends_on_seed_not_file_layout(spark, tmp_path):
    single_file_dir = write_sources(tmp_path / "whole", guests=GUESTS)
    multi_file_dir = write_sources(tmp_path / "split", files=7, guests=GUESTS[::-1])
    sample = collect_sorted(sample_guests(spark, single_file_dir))
    assert len(set(sample)) == 50
    assert all(name == f"user{guest_id // 2}" for guest_id, name, _ in sample)
    assert sample == collect_sorted(sample_guests(spark, multi_file_dir))
    assert sample != collect_sorted(sample_guests(spark, single_file_dir, seed=43))


def test_samples_are_uniform_across_id_ranges(spark, tmp_path):
    path = write_sources(tmp_path, guests=GUESTS)
    sampled = (
        row
        for seed in range(8)
        for row in sample_guests(spark, path, 100, seed).collect()
    )
    assert_evenly_distributed(Counter(row.guest_id // 500 for row in sampled), groups=4)


def test_sample_returns_all_rows_of_small_table(spark, tmp_path):
    assert sample_guests(spark, write_sources(tmp_path, guests=GUESTS[:3])).count() == 3


def test_assigns_loyalty_groups_to_exactly_the_non_members(spark, awkward):
    sql = "SELECT guest_id FROM guests EXCEPT SELECT guest_id FROM user_loyalty"
    assigned = assign_loyalty_groups(spark, awkward).select("guest_id")
    assert collect_sorted(assigned) == sorted(query_duckdb(awkward, sql).fetchall())


def test_loyalty_groups_are_balanced_and_stable_across_subsets(spark, tmp_path):
    full_dir = write_sources(tmp_path / "everyone", guests=GUESTS)
    subset_dir = write_sources(tmp_path / "some", files=3, guests=GUESTS[::-3])
    groups = dict(assign_loyalty_groups(spark, full_dir).collect())
    assert set(groups.values()) == set(LOYALTY_GROUPS)
    assert_evenly_distributed(Counter(groups.values()), groups=4)
    assert (
        dict(assign_loyalty_groups(spark, subset_dir).collect()).items()
        <= groups.items()
    )
    assert dict(assign_loyalty_groups(spark, full_dir, seed=43).collect()) != groups
