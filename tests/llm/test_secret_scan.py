"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted
from wayledger.llm.secret_features import DICTIONARY, secret_features
from wayledger.llm.secret_scan import (
    find_candidates,
    scan_for_secrets,
    score_findings,
    train_secret_filter,
)

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_labelled_findings(spark, count, seed):
    """Generate true secrets and false positives that differ only in value, context or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        random_hex = "".join(rng.choices(string.hexdigits, k=rng.randint(16, 40)))
        rows += [
            (random_hex, "token = ", "", "src/app.py", True),
            (random_hex, "password: ", None, None, True),
            (
                "_".join(rng.choices(DICTIONARY, k=4)),
                "token = ",
                "",
                "src/app.py",
                False,
            ),
            (random_hex, "checksum = ", "", "src/app.py", False),
            (random_hex, "token = ", "", "tests/app.py", False),
        ]
    return spark.createDataFrame(rows, FINDING_SCHEMA)


def test_candidates_have_exact_offsets_and_context(spark):
    text = (
        f'é🙂 key = "hunter2hunter2" and {"Ab3" * 8}== see https://example.org x=short'
    )
    long_text = "word " * 200_000 + "pwd=0123456789"
    candidates = collect_sorted(find_candidates(documents(spark, [text, long_text])))
    assert [row[4:] for row in candidates[:2]] == [
        ("hunter2hunter2", 'é🙂 key = "', '" and '),
        ("Ab3" * 8 + "==", '" and ', " see https://example.org x=short"),
    ]
    assert [
        [text, long_text][doc_id][start:end] for doc_id, _, start, end, *_ in candidates
    ] == [
        "hunter2hunter2",
        "Ab3" * 8 + "==",
        "0123456789",
    ]


def test_features_match_hand_computed_values(spark):
    finding_df = spark.createDataFrame(
        [("userName7Q", "api_key: ", None, "docs/a.md", None)], FINDING_SCHEMA
    )
    features = finding_df.withColumns(secret_features()).first()
    assert (features.length, features.dictionary_coverage) == (10, 0.8)
    assert (features.letter_digit_transitions, features.case_transitions) == (0.2, 0.2)
    assert (
        features.follows_secret_word
        == features.is_assigned
        == features.path_of_examples
        == 1
    )


def test_classifies_held_out_findings_accurately_without_python_udfs(spark):
    forest = train_secret_filter(generate_labelled_findings(spark, 100, seed=1))
    scored_df = score_findings(generate_labelled_findings(spark, 100, seed=2), forest)
    assert scored_df.where((col("score") >= 0.5) != col("is_secret")).count() <= 5
    plan = get_final_plan(
        score_findings(find_candidates(documents(spark, ["a=0123456789"])), forest)
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_scan_drops_false_positives_and_handles_edge_cases(spark):
    secret = "9fA3c07B1e5D42c8aF60b7"
    rows = [(1, f"token = {secret}", None)] * 2 + [(None, f"token = {secret}", "a")]
    rows += [
        (2, f"checksum = {secret}", "src/b.py"),
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 3)),
    ]
    findings_df = scan_for_secrets(
        with_conflicting_columns(create_documents_df(spark, rows)),
        generate_labelled_findings(spark, 50, seed=3),
    )
    assert collect_sorted(findings_df.drop("score")) == [(1, None, 8, 30, "9fA3...")]


@pytest.mark.parametrize("labels", [[], [None], [False, False]])
def test_reports_all_candidates_when_a_label_class_is_missing(spark, labels):
    labelled_df = spark.createDataFrame(
        [("v", "", "", "", label) for label in labels], FINDING_SCHEMA
    )
    assert (
        scan_for_secrets(documents(spark, ["id=0123456789"]), labelled_df).first().score
        == 1
    )
    assert scan_for_secrets(create_documents_df(spark, []), labelled_df).isEmpty()
