import os
import random
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted, collect_tuples
from wayledger.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    decode_ids,
    encode,
    encode_texts,
)
from wayledger.llm.queries import (
    RANK_FILE,
    load_production_vocabulary,
    token_round_trip,
)
from wayledger.llm.rank_queue import RankQueue


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def expected_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_encodes_like_tiktoken(ranks, texts, vocabulary=None):
    vocabulary = vocabulary or Vocabulary(ranks)
    ids = encode(vocabulary, pa.array(texts))
    mismatches = [
        t
        for t, a, b in zip(texts, ids.to_pylist(), expected_ids(ranks, texts))
        if a != b
    ]
    assert not mismatches, [ascii(text[:40]) for text in mismatches[:5]] + [
        len(mismatches)
    ]
    assert decode(vocabulary, ids).to_pylist() == [text.encode() for text in texts]


def test_rank_queue_pops_buckets_in_ascending_rank_order():
    ranks = np.random.default_rng(0).integers(0, 300_000, 2_000).repeat(2)
    queue, popped_ranks = RankQueue(300_000), []
    queue.push(ranks, np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        assert sorted(positions) == list(np.flatnonzero(ranks == rank))
        popped_ranks.append(rank)
    assert popped_ranks == sorted(set(ranks))


def test_encoding_matches_tiktoken_for_edge_cases_and_long_pre_tokens(ranks):
    letters = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyzé", k=30_000))
    edge_cases = [
        "it's  we'LL\r\n\r\n 12,345.6 <|endoftext|>  ",
        "a\x1c\x85\u2028 b",
        letters,
    ]
    repetitive_texts = [
        unit * count
        for unit in ("a", " ", "\n", "0", "-", "ab", "🙂")
        for count in (2, 3, 5_001)
    ]
    assert_encodes_like_tiktoken(
        ranks, EDGE_CASE_TEXTS[1:] + edge_cases + repetitive_texts
    )
    assert_encodes_like_tiktoken(ranks, [""])


def test_pre_tokenization_matches_tiktoken_for_all_unicode_scripts(spark, ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    vocabulary = load_production_vocabulary(
        spark, Path(os.environ["TOKENIZER_DIR"]).absolute().as_uri()
    )
    assert_encodes_like_tiktoken(ranks, texts, vocabulary)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_when_merges_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("aaaabbbb ", k=60)) for _ in range(40)]
    assert_encodes_like_tiktoken(ranks, texts)


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, small_sample, ranks):
    doc_ids, texts = zip(
        *collect_tuples(
            spark.read.parquet(f"{small_sample}/documents.parquet")["doc_id", "text"]
        )
    )
    expected = [
        (
            doc_id,
            len(tokens),
            *(
                sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, tokens)), text)
            ),
        )
        for doc_id, text, tokens in zip(doc_ids, texts, expected_ids(ranks, texts))
    ]
    assert collect_sorted(token_round_trip(spark, small_sample)) == collect_sorted(
        expected
    )


def test_encode_decode_round_trips_every_row(spark, ranks):
    vocabulary = Vocabulary(ranks)
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS * 2]
    decoded_df = decode_ids(
        encode_texts(
            with_conflicting_columns(create_documents_df(spark, rows)), vocabulary
        ),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        (text or "").encode() for _, text, _ in rows
    ]
    assert encode_texts(create_documents_df(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [([64, 65],), (None,), ([64, None],), ([-1],), ([10**6],), ([],)]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "token_ids array<int>"), Vocabulary(ranks)
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
