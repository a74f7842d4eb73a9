import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    generate_random_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from wayledger.llm.exact_dedup import (
    ChunkingConfig,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(8, 16, 64, digest_bits=1)],
    ids=["usual", "colliding digests"],
)
def test_duplicate_groups_match_brute_force(spark, as_if_large, chunking):
    rng = random.Random(2)
    originals = [
        generate_random_words(rng, size) for size in (1, 1, 1, 2, 30, 30, 800, 40_000)
    ]
    texts = [
        separator.join(words)
        for words in originals
        for separator in (" ", "\n", " \t", "")
    ]
    texts += (
        [" ".join(words) + "." for words in originals]
        + EDGE_CASE_TEXTS
        + ["a\u00a0b", "a b", "A b"]
    )
    result_df = find_exact_duplicates(documents(spark, texts), chunking=chunking)
    assert collect_sorted(result_df) == collect_sorted(brute_force_duplicates(texts))


def test_chunks_reconstruct_text_and_are_stable_after_insertion():
    text = random.Random(3).randbytes(200_000)
    chunks, shifted_chunks, empty_chunks = content_defined_chunks(
        [text, b"new start" + text, b""], ChunkingConfig()
    )
    assert b"".join(chunks) == text and empty_chunks == []
    assert all(512 <= len(chunk) <= 16_384 for chunk in chunks[:-1])
    assert len(set(chunks) - set(shifted_chunks)) <= 2


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "ab", None),
        (None, "a  b", "x"),
        (3, None, "x"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert [row[:4] for row in collect_sorted(find_exact_duplicates(docs))] == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted(
        deduped_df.select("doc_id")
    ) == [(1,), (3,)]
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
