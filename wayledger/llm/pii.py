"""PII detection using weak supervision (Ratner et al., NIPS 2016), without labelled data.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. From their
agreement rates, expectation-maximisation estimates each labeler's accuracy and the probability that
each span is PII. A classifier is then trained on these soft labels. It uses span shape and word
features as well as the votes, so it generalises to spans that no labeler covers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    exists,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from wayledger.llm.batches import Columns, as_matrix, map_texts, make_text_udf
from wayledger.llm.corpus import store, sanitize_text
from wayledger.llm.logistic import fit_logistic, sigmoid
from wayledger.llm.pii_candidates import KINDS, find_candidate_spans
from wayledger.llm.pii_labelers import LABELERS, Mention, extract_mention

# Priors for labeler accuracy and the positive rate, and their weight as a pseudo-count of spans.
_PRIOR_RELIABILITY = 0.85
_PRIOR_SHARE = 0.3
_PRIOR_WEIGHT = 10
_HASHED_FEATURES = 2**17
_PENALTY = 0.3
# Decision threshold in log-odds. It is positive so spans with only unseen features are rejected.
_MARGIN = 0.5
_SHAPE_CLASSES = re.compile(r"(\d+)|([A-ZÀ-ÖØ-Þ]+)|([^\W\d_]+)")


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it votes (`reliability`) and each kind's PII rate (`share`)."""

    reliability: np.ndarray
    share: np.ndarray

    def probability(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each span is PII, assuming independent votes."""
        return sigmoid(
            _log_odds(self.share)[kinds] + votes @ _log_odds(self.reliability)
        )


@dataclass(frozen=True)
class PiiModel:
    """The label model and the `weights` of the span classifier trained on its output."""

    labels: LabelModel
    weights: np.ndarray

    def accepts(self, mention: Mention) -> bool:
        """Return whether the span's log-odds of being PII exceed the decision threshold."""
        features = _vote_features(
            mention.kind, _apply_labelers(mention)
        ) + _text_features(mention)
        return self.weights[features].sum() > _MARGIN


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on vote patterns and their counts until convergence."""
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_RELIABILITY), np.full(len(KINDS), _PRIOR_SHARE)
    )
    has_votes = votes.any(axis=1)
    while True:
        posterior = model.probability(kinds, votes)
        correct_counts = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        # Assume labelers are better than chance, which makes the two classes identifiable.
        reliability = _smoothed_rate(
            correct_counts, counts @ (votes != 0), _PRIOR_RELIABILITY
        ).clip(0.55, 0.97)
        # Spans with no votes carry no information about their kind, so they use the prior.
        positive_counts = np.bincount(
            kinds, counts * np.where(has_votes, posterior, _PRIOR_SHARE), len(KINDS)
        )
        positive_rate = _smoothed_rate(
            positive_counts, np.bincount(kinds, counts, len(KINDS)), _PRIOR_SHARE
        )
        prev_model = model
        model = LabelModel(reliability, positive_rate.clip(0.02, 0.98))
        if np.allclose(prev_model.reliability, reliability) and np.allclose(
            prev_model.share, model.share
        ):
            return model


def train_pii_model(docs: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Train a PII model on the candidate spans in the `text` column.

    The label model is fitted on all vote counts, since the number of vote patterns is bounded.
    The classifier is fitted on at most `max_examples` distinct spans, sampled roughly evenly across
    patterns so that rare ones are represented.
    """
    texts_df = docs.select(sanitize_text().alias("text"))
    pattern_cols = ["kind", "votes"]
    candidates_df = map_texts(
        texts_df, _candidates, "kind int, votes array<int>, features array<int>"
    )
    spans_df = store(candidates_df.groupBy(*pattern_cols, "features").count())
    count_exprs = F.sum("count").alias("spans"), count("*").alias("distinct_spans")
    patterns_df = store(spans_df.groupBy(*pattern_cols).agg(*count_exprs))
    pattern_counts = _collect_sorted(patterns_df, len(KINDS) * 3 ** len(LABELERS))
    label_model = fit_label_model(
        *_extract_kinds_and_votes(pattern_counts), pattern_counts["spans"].to_numpy()
    )

    # Stratified sample: each hash bucket holds about one span from every large enough pattern.
    sample_bucket = pmod(xxhash64("features"), col("distinct_spans")).alias("draw")
    examples_df = (
        spans_df.filter(exists("votes", lambda vote: vote != 0))
        .join(broadcast(patterns_df), pattern_cols)
        .select(sample_bucket, *pattern_cols, "features")
        .filter(col("draw") <= max_examples // max(len(pattern_counts), 1))
    )
    return PiiModel(
        label_model,
        _fit_classifier(_collect_sorted(examples_df, max_examples), label_model),
    )


def find_personal_data(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each PII span in the full `text`.

    Offsets are in code points with an exclusive end, and spans are sorted by start and kind. Valid
    emails, IP addresses, card numbers and international phone numbers are always included, with
    `is_certain` set. Other spans must be accepted by `model`, which is trained on `docs` if omitted.

    Null text is treated as empty and has no spans. Every row is scanned regardless of its id,
    including duplicates. An existing `spans` column is overwritten; other columns are preserved.
    """
    spans_udf = make_text_udf(
        partial(_predict_spans, model or train_pii_model(docs)),
        "array<struct<kind: string, start: int, end: int, is_certain: boolean>>",
    )
    return docs.withColumn("spans", spans_udf(sanitize_text()))


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a `[KIND]` placeholder. Null text stays null."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact(make_valid_utf8(text), spans)


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["end"] > cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = span["end"]
    return text and "".join(parts) + text[cursor:]


def _candidates(docs: pa.RecordBatch) -> Columns:
    texts = docs["text"].to_pylist()
    mentions = [
        extract_mention(text, span)
        for text in texts
        for span in find_candidate_spans(text)
    ]
    return {
        "kind": [KINDS.index(mention.kind) for mention in mentions],
        "votes": [_apply_labelers(mention) for mention in mentions],
        "features": [_text_features(mention) for mention in mentions],
    }


def _predict_spans(model: PiiModel, texts: pa.Array) -> pa.Array:
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_certain": pa.bool_(),
    }
    accepted_spans = [
        [
            (KINDS[span.kind], span.start, span.end, span.is_certain)
            for span in find_candidate_spans(text)
            if span.is_certain or model.accepts(extract_mention(text, span))
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(accepted_spans, pa.list_(pa.struct(fields)))


def _apply_labelers(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def _vote_features(kind: str, votes: Sequence[int]) -> list[int]:
    labeler_features = (
        f"vote {labeler_idx} {vote} {kind}" for labeler_idx, vote in enumerate(votes)
    )
    return [
        _hash_feature(feature)
        for feature in (f"votes {list(votes)} {kind}", *labeler_features)
    ]


def _text_features(mention: Mention) -> list[int]:
    first_word, *_, last_word = (mention.words or [""]) * 2
    features = {
        "shape": _SHAPE_CLASSES.sub(
            lambda match: " 9Aa"[match.lastindex], mention.value
        ),
        "length": len(mention.value) // 2,
        "first": first_word,
        "last": last_word,
        "next": mention.after[:1],
        "previous": mention.before[-1:],
        "second previous": mention.before[-2:-1],
        "third previous": mention.before[-3:-2],
    }
    return [
        _hash_feature(f"{name} {value} {mention.kind}")
        for name, value in features.items()
    ]


def _hash_feature(feature: str) -> int:
    """Hash a feature to its index. Index 0 is reserved for masked features."""
    return crc32(feature.encode()) % (_HASHED_FEATURES - 1) + 1


def _fit_classifier(examples: pa.Table, label_model: LabelModel) -> np.ndarray:
    """Train on each example with and without its votes, so text features are predictive alone."""
    if not len(examples):
        return np.zeros(_HASHED_FEATURES)
    kinds, votes = _extract_kinds_and_votes(examples)
    text_features = as_matrix(examples["features"]).astype(np.int64)
    rows = zip(kinds.tolist(), votes.tolist(), strict=True)
    vote_features = np.array(
        [_vote_features(KINDS[kind], span_votes) for kind, span_votes in rows]
    )
    features = np.block(
        [[vote_features, text_features], [np.zeros_like(vote_features), text_features]]
    )
    is_active = features > 0

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (weights[features] * is_active).sum(axis=1)

    def rmatvec(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), (values[:, None] * is_active).ravel(), _HASHED_FEATURES
        )

    targets = np.tile(label_model.probability(kinds, votes), 2)
    return fit_logistic(matvec, rmatvec, targets, _PENALTY)


def _collect_sorted(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` rows in a deterministic order, independent of partitioning."""
    return df.orderBy(*df.columns).limit(max_rows).toArrow()


def _extract_kinds_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = as_matrix(table["votes"]).astype(np.int64).reshape(-1, len(LABELERS))
    return table["kind"].to_numpy(), votes


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
