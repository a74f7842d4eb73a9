import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tests.llm.corpora import (
    documents,
    generate_random_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted, collect_tuples
from wayledger.llm.quality import (
    drop_low_quality,
    build_preference_pairs,
    score_quality,
)
from wayledger.llm.queries import quality_scores, read_table, read_training_labels
from wayledger.llm.text_features import FEATURES, extract_text_features


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def generate_mixed_quality_texts(count):
    """Generate random texts; those at even indexes repeat a single word (low quality)."""
    rng = random.Random(10)
    sizes = [(rng.randint(40, 200), 5_000 if i % 2 else 1) for i in range(count)]
    return [" ".join(generate_random_words(rng, *size)) for size in sizes]


def test_features_match_hand_computed_values():
    features, empty_features = extract_text_features(
        pa.array(["Go go go go go 42!", ""])
    )
    features_by_name = dict(zip(FEATURES, features))
    assert features_by_name["share_of_digits"] == 2 / 18
    assert features_by_name["share_of_commonest_word"] == 4 / 6
    assert features_by_name["share_of_doubled_words"] == 3 / 6
    assert features_by_name["share_of_repeated_trigrams"] == 1 / 6
    assert not empty_features.any()


def test_classifies_held_out_documents_accurately(spark, sample):
    scores_df = quality_scores(spark, sample).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample, "labels"), "doc_id")
    acceptance_rates = dict(
        collect_tuples(labelled_df.groupBy("quality").agg(avg("predicted")))
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1
    assert scores_df.join(read_training_labels(spark, sample), "doc_id").isEmpty()


def test_preference_pairs_rank_good_over_bad_and_respect_max_pairs(spark):
    rows = [(doc_id, int(doc_id >= 20)) for doc_id in range(200)]
    labels_df = create_labels_df(spark, [*rows, (0, 1), (None, 1), (300, None), (5, 0)])
    pairs = collect_tuples(build_preference_pairs(labels_df, max_pairs=400))
    assert len(set(pairs)) == len(pairs) == 400
    assert {worse_id for _, worse_id in pairs} == set(range(1, 20))
    assert all(20 <= better_id < 200 for better_id, _ in pairs)


def test_reject_share_controls_rejection_rate(spark, sample):
    docs_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    acceptance_rate = (
        score_quality(docs_df, labels_df, reject_share=0.4)
        .agg(avg("predicted"))
        .first()[0]
    )
    assert acceptance_rate == pytest.approx(0.6, abs=0.01)


def test_scores_depend_only_on_text(spark):
    texts = generate_mixed_quality_texts(40)
    long_text = " ".join(generate_random_words(random.Random(11), 100_000, 10**9))
    edge_case_rows = [
        (None, texts[1], None),
        (1, texts[1], "x"),
        (50, None, "x"),
        (51, " ", "x"),
        (52, long_text, "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts).union(create_documents_df(spark, edge_case_rows))
    )
    labels_df = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(20)])

    scores = collect_sorted(score_quality(docs_df, labels_df))
    assert len(scores) == 45 and all(0 <= score <= 1 for _, score, _ in scores)
    assert len({score for doc_id, score, _ in scores if doc_id in (None, 1)}) == 1
    assert all(
        predicted == doc_id % 2
        for doc_id, _, predicted in scores
        if doc_id in range(40)
    )
    assert [score for doc_id, score, _ in scores if doc_id in (50, 51)] == [0, 0]
    assert collect_sorted(score_quality(docs_df.repartition(2), labels_df)) == scores

    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id, _, passed in scores if passed
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1), (99, 0)]])
def test_accepts_all_texts_when_a_label_class_is_missing(spark, labels):
    scores_df = score_quality(
        documents(spark, generate_mixed_quality_texts(4)),
        create_labels_df(spark, labels),
    )
    assert collect_tuples(scores_df.select("predicted")) == [(1,)] * 4


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        create_documents_df(spark, []), create_labels_df(spark, [(0, 0), (1, 1)])
    ).isEmpty()
