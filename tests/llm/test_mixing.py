import random
from collections import Counter

import pytest

from tests.llm.corpora import WORD, create_documents_df, with_conflicting_columns
from tests.support import inject_task_failure, collect_sorted
from wayledger.llm.mixing import MixConfig, mix_documents, plan_mix
from wayledger.llm.prefix_sums import prefix_sums

MIX = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)


def make_corpus(words_by_source):
    """Generate documents of 1 to 9 words that add up to each source's word count."""
    rng, rows = random.Random(1), []
    for source, remaining_words in words_by_source.items():
        while remaining_words:
            num_words = min(rng.randint(1, 9), remaining_words)
            rows.append((len(rows), "\n ".join(["word"] * num_words), source))
            remaining_words -= num_words
    return rows


def sampled_words_by_source(plan):
    word_counts = Counter()
    for row in plan:
        word_counts[row.source] += row.taken
    return dict(word_counts)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, as_if_large
):
    # Split 1,500 words 3:1:2:3. "B" is capped at 200; null would then get 650 but is capped at 600.
    plan = plan_mix(
        create_documents_df(
            spark, make_corpus({"B": 100, "a": 300, "é": 300, None: 300})
        ),
        MIX,
    ).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 200, "a": 700 / 3, "é": 1400 / 3, None: 600})
    assert sampled_words_by_source(plan) == {"B": 200, "a": 233, "é": 467, None: 600}
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert all(row.taken >= row.size for row in plan if row.source == "é")
    assert (
        max(Counter(row.source for row in plan if row.taken % row.size).values()) == 1
    )


def test_plan_depends_on_seed_but_not_on_partitioning_or_retries(spark, as_if_large):
    docs = create_documents_df(
        spark, make_corpus({"hot": 900, "cold": 50, "unwanted": 50})
    )
    config = MixConfig({"hot": 9, "cold": 1}, scale=0.3)
    plan = plan_mix(docs, config).collect()
    assert sampled_words_by_source(plan) == {"hot": 270, "cold": 30, "unwanted": 0}
    assert collect_sorted(
        plan_mix(inject_task_failure(docs.repartition(2)), config)
    ) == collect_sorted(map(tuple, plan))
    assert collect_sorted(
        plan_mix(docs, MixConfig(config.weights, 0.3, seed=1))
    ) != collect_sorted(map(tuple, plan))


def test_mix_matches_planned_word_counts_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_corpus({"a": 100, "b": 300, "c": 200}))
    )
    mixed_df = mix_documents(docs, MIX)
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.doc_id] += len(WORD.findall(row.text))
    assert mixed_df.dtypes == docs.dtypes
    assert word_counts == {
        row.doc_id: row.taken for row in plan_mix(docs, MIX).collect() if row.taken
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "w " * 200_000
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, long_text, "b"),
        (3, long_text, "b"),
        (None, "lost", "b"),
    ]
    assert collect_sorted(plan_mix(create_documents_df(spark, rows), MIX)) == [
        (1, 0, 0, 0.0, 0, "a"),
        (2, 0, 0, 0.0, 0, "a"),
        (3, 200_000, 200_000, 300_000.0, 300_000, "b"),
    ]
    assert plan_mix(create_documents_df(spark, []), MIX).isEmpty()


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights=())


def test_prefix_sums_carry_across_range_partitions_of_skewed_key(spark, as_if_large):
    rows = [
        (None if position % 10 else "small", position, position % 7)
        for position in range(500)
    ]
    result_df = prefix_sums(
        spark.createDataFrame(rows, "k string, at int, n int"), "k", ["at"], "n"
    )
    expected = [
        (*row, sum(n for k, _, n in rows[: row[1]] if k == row[0])) for row in rows
    ]
    assert collect_sorted(result_df) == collect_sorted(expected)
