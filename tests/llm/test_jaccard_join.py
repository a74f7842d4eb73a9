import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    apply_random_edits,
    generate_random_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wayledger.llm import neighbourhoods
from wayledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_components,
)
from wayledger.llm.signature_tree import TreeJoin


def brute_force_components(texts, width=5, threshold=Fraction(3, 4)):
    shingle_sets = []
    for text in texts:
        words = WORD.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids = list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and len(left_set & right_set) >= threshold * len(
            left_set | right_set
        ):
            lower, higher = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [
                lower if label == higher else label for label in component_ids
            ]
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed):
    """Generate variants around the threshold, a transitive chain, and texts sharing a prefix."""
    rng, texts = random.Random(seed), []
    for length in (6, 12, 40, 100, 300):
        base_words = generate_random_words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, length // 25 + 1))
            for _ in range(15)
        ]
    chain_words = generate_random_words(rng, 300)
    texts += [chain_words[start : start + 74] for start in range(0, 200, 10)]
    shared_prefix = generate_random_words(rng, 64)
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(8, 24))
        for _ in range(120)
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One", "É", "é", "a b", "b a"]
    )
    rng.shuffle(texts)
    return texts


def run_tree_join(texts):
    shingle_sets = neighbourhoods.build_shingle_sets(pa.array(texts), 5)
    join = TreeJoin(shingle_sets, range(len(texts)), Fraction(3, 4))
    join.link_within(join.tree(range(len(texts))))
    return join


@pytest.mark.parametrize("seed", range(5))
def test_tree_join_matches_brute_force(seed):
    texts = [text for text in generate_near_duplicates(seed) if WORD.search(text or "")]
    expected = {
        doc_id: root_id
        for doc_id, _, root_id in brute_force_components(texts)
        if root_id != doc_id
    }
    assert run_tree_join(texts).renamed() == expected


@pytest.mark.parametrize(
    "own_words, links", [(2, 1_999), (20, 0)], ids=["copies", "one template"]
)
def test_tree_join_avoids_quadratic_comparisons_in_large_group(own_words, links):
    rng = random.Random(6)
    shared_prefix = generate_random_words(rng, 80)
    join = run_tree_join(
        [
            " ".join(shared_prefix + generate_random_words(rng, own_words, 10**9))
            for _ in range(2_000)
        ]
    )
    assert len(join.renamed()) == links
    assert join.pairs_visited < 10 * 2_000


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 0.6), SimilarityConfig(1, 1.0)],
)
def test_components_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(7)
    expected = brute_force_components(texts, similarity.shingle_words, similarity.ratio)
    assert (
        collect_sorted(similarity_components(documents(spark, texts), similarity))
        == expected
    )


def test_handles_candidate_blocks_and_shingles_exceeding_task_limits(
    spark, monkeypatch
):
    for name, value in {
        "_BUCKET_SHINGLES": 2_000,
        "_COMMON_FROM": 5,
        "_MOST_COMMON": 90,
    }.items():
        monkeypatch.setattr(neighbourhoods, name, value)
    texts = generate_near_duplicates(8)
    components_df = similarity_components(
        documents(spark, texts), SimilarityConfig(subtree_shingles=6_000)
    )
    assert collect_sorted(components_df) == brute_force_components(texts)


@pytest.mark.parametrize(
    "edits, seats", [(0, 1), (1, 4)], ids=["exact copies", "near copies"]
)
def test_large_duplicate_cluster_has_few_candidate_blocks_per_document(
    spark, edits, seats
):
    rng = random.Random(10)
    base_words = generate_random_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, base_words, edits)) for _ in range(1_500)]
    docs = documents(spark, texts).select("doc_id", "text")
    shingle_stats = neighbourhoods.compute_shingle_stats(docs, 5)
    block_members_df = neighbourhoods.build_candidate_blocks(
        docs, shingle_stats, 5, Fraction(3, 4)
    )
    assert block_members_df.count() <= seats * len(texts)
    assert {row.component_id for row in similarity_components(docs).collect()} == {0}


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(9)
    shared_prefix = generate_random_words(rng, 100_000)
    texts = [
        " ".join(shared_prefix + generate_random_words(rng, suffix_len))
        for suffix_len in (0, 30_000, 40_000)
    ]
    assert [
        row[2] for row in collect_sorted(similarity_components(documents(spark, texts)))
    ] == [0, 0, 2]


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (-5, "a b", "x"),
        (-5, "a b", "x"),
        (2**62, "A  b", None),
        (None, "c", "x"),
        (3, None, "x"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted(
        deduped_df.select("doc_id")
    ) == [(-5,), (3,)]
    assert similarity_components(create_documents_df(spark, [])).isEmpty()
