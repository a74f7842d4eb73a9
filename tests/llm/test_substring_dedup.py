import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    apply_random_edits,
    generate_random_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted
from wayledger.llm.arrays import mix64
from wayledger.llm.recompression import Grammar
from wayledger.llm.substring_dedup import remove_repeated_passages

word_list_strategy = st.lists(st.integers(1, 3), max_size=40)


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed_positions = WORD.findall(text or ""), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                kept_words,
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=20, max_size=20),
    word_list_strategy,
    word_list_strategy,
)
def test_window_symbols_are_independent_of_context(window, prefix, suffix):
    def get_signature(words, start):
        grammar = Grammar(mix64(np.array(words)), 20)
        starts = np.array([start])
        return grammar.anchors(starts)[0][0], grammar.spell(starts, starts + 20)[0]

    assert get_signature(prefix + window + suffix, len(prefix)) == get_signature(
        window, 0
    )
    assert get_signature([*window[:-1], 4], 0)[1] != get_signature(window, 0)[1]


def test_anchors_are_sparse_and_rarely_collide():
    words = mix64(np.random.default_rng(0).integers(1, 200, 100_000))
    anchor_keys, occurrences = Grammar(words, 20).anchors(np.arange(len(words) - 19))
    assert len(set(occurrences)) < len(words) / 6
    assert len(set(anchor_keys)) > 0.99 * len(set(occurrences))


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_deduplication_matches_brute_force(spark, as_if_large, window):
    rng = random.Random(window)
    source = generate_random_words(rng, 400)
    texts = [
        apply_random_edits(rng, source, num_edits) for num_edits in (0, 0, 1, 5, 20, 60)
    ]
    for length in [window - 1, window, window + 1, 2 * window] * 10:
        start = rng.randrange(300)
        texts.append(
            generate_random_words(rng, 9)
            + source[start : start + length]
            + generate_random_words(rng, 9)
        )
    texts += [generate_random_words(rng, 3_000, vocab_size) for vocab_size in (2, 2, 3)]
    texts += [
        ["a"] * window,
        ["a"] * 99,
        ["b", "c"] * 70,
        generate_random_words(rng, 7) * 30,
        source[:window],
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)

    actual = [
        (
            *row[:3],
            [position for span in row.removed for position in range(*span)],
            WORD.findall(row.kept_text),
        )
        for row in remove_repeated_passages(documents(spark, texts), window).collect()
    ]
    assert sorted(actual) == brute_force_dedup(texts, window)


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    words = generate_random_words(random.Random(4), 300_000)
    row = remove_repeated_passages(
        documents(spark, [" ".join(words + words[7:67])])
    ).first()
    assert [tuple(span) for span in row.removed] == [(300_000, 300_060)]


def test_handles_whitespace_invalid_ids_extra_columns_and_empty_input(spark):
    rows = [
        (1, "a b c", "x"),
        (1, "a b c", "x"),
        (None, "c d e", "x"),
        (2, " z\na b c  d\te", None),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)), window=3
    )
    assert collect_sorted(result_df.select("doc_id", "kept_text")) == [
        (1, "a b c"),
        (2, " z\nd\te"),
    ]
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_texts_are_shuffled_once(spark, as_if_large, small_sample):
    docs_df = spark.read.parquet(f"{small_sample}/documents.parquet")
    assert "ReusedExchange [doc_id" in get_final_plan(remove_repeated_passages(docs_df))
