"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted, collect_tuples
from wayledger.llm.pii import (
    find_personal_data,
    fit_label_model,
    redacted,
    train_pii_model,
)
from wayledger.llm.pii_candidates import KINDS, find_candidate_spans
from wayledger.llm.queries import personal_data, read_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (é0",
    "a@b.c",
    "1.2",
    ".255",
    "256",
    "4111 1111",
    "11111111",
    "+1 555",
]


def is_valid(kind, value):
    digits = [int(character) for character in value if character.isdigit()]
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    return sorted(
        (match.start(), KINDS.index(kind), match.end())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )


def collect_redacted_texts(docs, model=None):
    redacted_df = find_personal_data(docs, model).select(
        "doc_id", redacted(col("text"), col("spans"))
    )
    return [text for _, text in collect_sorted(redacted_df)]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert [
        span for span in find_candidate_spans(text) if span.is_certain
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "0", "a@", "1 ", "+1 ", "Aa ", "a(at)", "1 Aa "]
)
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + "! 1.2.3.4"
    assert find_candidate_spans(text)[-1] == (
        len(text) - 7,
        KINDS.index("ip"),
        len(text),
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliability = np.array([0.95, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliability, true_labels, -true_labels)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.8), axis=0, return_counts=True
    )
    model = fit_label_model(np.zeros(len(patterns), int), patterns, counts)
    assert model.reliability == pytest.approx(reliability, abs=0.02)
    assert model.share[0] == pytest.approx(0.4, abs=0.02)


def test_classifier_detects_pii_and_ignores_hard_negatives(spark):
    cases = {
        "🙂 write to jo@example.org, 10.0.0.1": "🙂 write to [EMAIL], [IP]",
        "Dear Mr. John Smith, hello": "Dear Mr. [NAME], hello",
        "please call (212) 555-0134 now": "please call [TELEPHONE] now",
        "IBAN GB82 WEST 1234 5698 7654 32.": "IBAN [IBAN].",
        "her SSN is 123-45-6789": "her SSN is [SSN]",
        "he was born 1980-02-03 at home": "he was born [BIRTHDATE] at home",
        "she lives at 12 Oak Street now": "she lives at [ADDRESS] now",
        "mail jo [at] example [dot] org": "mail [MAILBOX]",
    }
    hard_negatives = [
        "under the General Public License",
        "released 2020-01-02 as order 1234 5678 9012 3456",
        "in the Rocky Mountains with 3 Blind Mice",
        "version 300.1.1.1 of GB00 WEST 1234 5698 7654 32",
    ]
    assert collect_redacted_texts(documents(spark, [*cases, *hard_negatives])) == [
        *cases.values(),
        *hard_negatives,
    ]


def test_classifier_learns_contexts_not_covered_by_labeling_functions(spark):
    rng = random.Random(12)

    def generate_unknown_word():
        return "".join(rng.choices("bcdfgaeiou", k=7)).title()

    full_names = [
        f"{first} {last}"
        for first in ("Anna", "Hans", "Mary")
        for last in ("Koch", "Lee")
    ]
    texts = [
        f"the interview with {name} {generate_unknown_word().lower()}"
        for name in full_names * 8
    ]
    texts += [
        f"ships sail past {generate_unknown_word()} {generate_unknown_word()} daily"
        for _ in range(50)
    ]
    model = train_pii_model(documents(spark, texts))
    held_out_texts = [
        "the interview with Zork Koch today",
        "ships sail past Zork Koch daily",
    ]
    assert collect_redacted_texts(documents(spark, held_out_texts), model) == [
        "the interview with [NAME] today",
        held_out_texts[1],
    ]


def test_job_reports_all_rule_based_spans_and_none_for_clean_documents(spark, sample):
    texts_by_id = dict(
        collect_tuples(read_table(spark, sample, "documents").select("doc_id", "text"))
    )
    rows = personal_data(spark, sample).collect()
    assert len(rows) == len(texts_by_id)
    for row in rows:
        spans = find_reference_spans(texts_by_id[row.doc_id])
        serialized_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in spans) for kind in range(4)
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS, "a@b.c", "a@b.c"]]
    result_df = find_personal_data(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert [len(row.spans) for row in result_df.collect()] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert collect_redacted_texts(documents(spark, [None, ""])) == [None, ""]
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
