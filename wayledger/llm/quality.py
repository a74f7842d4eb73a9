"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's Bradley-Terry *strength* is a weighted sum of its features. The probability that one
document is preferred to another is the sigmoid of the difference in their strengths. Preferences
only determine a ranking, so the decision threshold is set at a quantile of the corpus strengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    row_number,
    when,
    xxhash64,
)

from wayledger.llm.batches import to_list_array, as_matrix, make_text_udf
from wayledger.llm.corpus import store, sanitize_text
from wayledger.llm.logistic import fit_logistic
from wayledger.llm.text_features import FEATURES, extract_text_features

# Number of piecewise-linear segments per feature, split at quantiles, to model nonlinear effects.
_RAMPS_PER_FEATURE = 6
_PENALTY = 1.0
# Number of opposite-class documents that a labelled document is paired with.
_PAIRS_PER_DOCUMENT = 4
# Quantiles are computed from a histogram of all strengths. Bins widen with distance from 0, so
# there are at most a few tens of thousands, regardless of corpus size.
_BINS_PER_UNIT = 1024


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model with `weights` for the segments between each feature's `knots`."""

    knots: np.ndarray
    weights: np.ndarray

    def strength(self, features: Column) -> Column:
        """Compute strength from `extract_features` output, or -inf for a text with no words."""

        @arrow_udf("double")
        def compute_strength(batch: pa.Array) -> pa.Array:
            rows = as_matrix(batch).reshape(-1, len(FEATURES))
            sums = (_encode_piecewise_linear(rows, self.knots) * self.weights).sum(
                axis=1
            )
            return pa.array(
                np.where(rows[:, FEATURES.index("log_words")] > 0, sums, -np.inf)
            )

        return compute_strength(features)


def extract_features(text: Column) -> Column:
    """Return the `extract_text_features` array for a non-null text column."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    return make_text_udf(featurize_batch, "array<double>")(text)


def build_preference_pairs(labels: DataFrame, max_pairs: int = 20_000) -> DataFrame:
    """Pair documents labelled `quality` 1 (`better`) with documents labelled 0 (`worse`).

    Both classes are ordered by hash, and each majority-class document is paired with a few from
    the minority class, up to `max_pairs` in total. Null and conflicting labels are ignored.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    order = [xxhash64("doc_id"), "doc_id"]
    per_class = -(-max_pairs // _PAIRS_PER_DOCUMENT)
    negatives, positives = (
        mean_labels.filter(col("quality") == q).orderBy(*order).limit(per_class)
        for q in (0, 1)
    )
    row_index = row_number().over(Window.partitionBy("quality").orderBy(*order)) - 1
    sample = store(negatives.union(positives).withColumn("place", row_index))
    counts = dict(sample.groupBy("quality").count().collect())
    n_minor, n_major = sorted(counts.get(label, 0) for label in (0, 1))

    pairs = labels.sparkSession.range(
        min(n_major * min(n_minor, _PAIRS_PER_DOCUMENT), max_pairs)
    )
    majority_index = col("id") % n_major
    offset = floor(col("id") / n_major)
    majority_label = int(counts.get(1, 0) == n_major)
    for label, side in ((1, "better"), (0, "worse")):
        docs = sample.filter(col("quality") == label).select(
            "place", col("doc_id").alias(side)
        )
        join_key = (
            majority_index
            if label == majority_label
            else (majority_index + offset) % n_minor
        )
        pairs = pairs.withColumn("place", join_key).join(docs, "place")
    return pairs.select("better", "worse")


def fit_ranker(
    features: DataFrame, pairs: DataFrame, max_pairs: int = 20_000
) -> Ranker:
    """Fit a ranker to id `pairs` (`better`, `worse`) using logistic loss on feature differences.

    `features` has columns `doc_id` and `features`. At most `max_pairs` pairs are sampled by hash
    and collected to the driver. With no pairs, all texts containing words get the same strength.
    """
    for side in ("better", "worse"):
        matched = features.join(
            pairs.select(col(side).alias("doc_id")), "doc_id", "left_semi"
        )
        by_doc_id = matched.groupBy(col("doc_id").alias(side))
        pairs = pairs.join(by_doc_id.agg(F.max("features").alias(f"of_{side}")), side)
    sample = pairs.orderBy(xxhash64("better", "worse"), "better", "worse").limit(
        max_pairs
    )
    pair_features = sample.select("of_better", "of_worse").toArrow()
    if not len(pair_features):
        return Ranker(
            np.zeros((len(FEATURES), _RAMPS_PER_FEATURE + 1)),
            np.zeros(len(FEATURES) * _RAMPS_PER_FEATURE),
        )

    better, worse = map(as_matrix, pair_features.columns)
    knots = np.quantile(
        np.vstack([better, worse]),
        np.linspace(0.01, 0.99, _RAMPS_PER_FEATURE + 1),
        axis=0,
    ).T
    diffs = _encode_piecewise_linear(better, knots) - _encode_piecewise_linear(
        worse, knots
    )
    return Ranker(
        knots, fit_logistic(diffs.dot, diffs.T.dot, np.ones(len(diffs)), _PENALTY)
    )


def quantile_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> float:
    """Return the threshold at the `reject_share` quantile of the finite `strengths`.

    By default, use the quantile that misclassifies the fewest `labels`, breaking ties by the
    widest margin. Documents of equal strength always fall on the same side of the threshold.
    """
    strength = col("strength")
    quality = col("quality")
    mean_labels = labels.groupBy("doc_id").agg(
        avg(when(quality.isin(0, 1), quality)).alias("quality")
    )
    histogram = (
        strengths.filter(strength > -np.inf)
        .join(mean_labels, "doc_id", "left")
        .groupBy(floor(asinh(strength) * _BINS_PER_UNIT).alias("bin"))
        .agg(
            F.min(strength),
            F.max(strength),
            count("*"),
            *(count_if(quality == q) for q in (0, 1)),
        )
        .toArrow()
        .sort_by("bin")
    )
    if not len(histogram):
        return 0.0
    _, bin_min, bin_max, n_docs, n_neg, n_pos = (
        column.to_numpy() for column in histogram.columns
    )

    # Split i rejects the first i bins.
    lower = np.append(bin_min[0] - 1, bin_max)
    upper = np.append(bin_min, bin_max[-1] + 1)
    if reject_share is None and n_neg.any() and n_pos.any():
        cost = np.cumulative_sum(n_pos - n_neg, include_initial=True)
    else:
        n_rejected = np.cumulative_sum(n_docs, include_initial=True)
        cost = np.abs(n_rejected - (reject_share or 0.0) * n_docs.sum())
    best_split = np.lexsort((lower - upper, cost))[0]
    return float(lower[best_split] + upper[best_split]) / 2


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` (1 if the score is >= 0.5).

    The score is the probability that the text is preferred to one exactly at the threshold. The
    model is trained on at most `max_pairs` pairs of documents from `labels` (`doc_id`, `quality`)
    and uses only the full text as input. See `quantile_threshold` for `reject_share`.

    Null or blank texts score 0. All other texts pass if either class has no labels. Every row is
    scored, including rows with null or duplicate ids. Other columns are ignored.
    """
    strengths, _, threshold = _train(docs, labels, reject_share, max_pairs)
    score = _strength_to_score(col("strength"), threshold)
    return strengths.select(
        "doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = 20_000,
) -> DataFrame:
    """Return the rows that `score_quality` accepts, preserving all columns.

    Features are recomputed within each partition, which is cheaper than shuffling the texts to
    join them with their scores.
    """
    _, ranker, threshold = _train(docs, labels, reject_share, max_pairs)
    return docs.filter(
        _strength_to_score(
            ranker.strength(extract_features(sanitize_text())), threshold
        )
        >= 0.5
    )


def _train(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_pairs: int
) -> tuple[DataFrame, Ranker, float]:
    features = store(
        docs.select("doc_id", extract_features(sanitize_text()).alias("features"))
    )
    has_id = col("doc_id").isNotNull()
    labels = labels.select("doc_id", "quality").filter(has_id)
    valid_labels = labels.join(features.filter(has_id), "doc_id", "left_semi")
    ranker = fit_ranker(
        features, store(build_preference_pairs(valid_labels, max_pairs)), max_pairs
    )
    strengths = features.select(
        "doc_id", ranker.strength(col("features")).alias("strength")
    )
    strengths = store(strengths)
    return strengths, ranker, quantile_threshold(strengths, labels, reject_share)


def _strength_to_score(strength: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold - strength))


def _encode_piecewise_linear(rows: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as ramp functions that rise from 0 to 1 between consecutive knots."""
    scaled = (rows[:, :, None] - knots[:, :-1]) / np.maximum(np.diff(knots), 1e-3)
    return scaled.clip(0, 1).reshape(len(rows), knots[:, 1:].size)
