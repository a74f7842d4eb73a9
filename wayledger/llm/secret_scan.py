"""Credential scanning with a random forest to filter out false positives.

A high-recall regex finds candidates: long tokens and assigned values. The model classifies them
by length, character transitions, dictionary coverage, document path and surrounding words.
Everything runs in the JVM, and only the candidates are shuffled, never the full texts.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    floor,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    substr,
    xxhash64,
)

from wayledger.llm.corpus import deduplicate_by_id, store, sanitize_text
from wayledger.llm.secret_features import secret_features

_ASSIGNMENT_PREFIX = r"""[=:] ?["']?"""
_ASSIGNED_VALUE = rf"""{_ASSIGNMENT_PREFIX}(?!//)[^\s"'`,;&<>()\[\]]{{8,}}+"""
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}+(?:==?(?![\w\"'=]))?"
_CANDIDATE = f"{_ASSIGNED_VALUE}|{_LONG_TOKEN}"
_CONTEXT_CHARACTERS = 40


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Find candidate secrets in each document's full `text`, using `path_col` as its location.

    Each finding has `doc_id`, `path`, `start` and `end` (code points, end exclusive), the `value`,
    and context `before` and `after` it, truncated at adjacent candidates. Null or empty texts have
    no findings, and a null path carries no signal. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select("doc_id", col(path_col).cast("string").alias("path"), "text")
    )
    segments = texts.filter(sanitize_text().rlike(_CANDIDATE)).select(
        "doc_id",
        "path",
        regexp_extract_all(sanitize_text(), lit(_CANDIDATE), 0).alias("match"),
        split(sanitize_text(), _CANDIDATE).alias("gap"),
    )
    contexts = segments.withColumn("next_gap", F.slice("gap", 2, size("gap")))
    prefix = regexp_extract("match", f"^{_ASSIGNMENT_PREFIX}", 0)
    matches = (
        contexts.select(
            "doc_id", "path", posexplode(arrays_zip("gap", "match", "next_gap"))
        )
        .select("doc_id", "path", "pos", "col.*")
        .filter(col("match").isNotNull())
        .select(
            "doc_id",
            "path",
            "pos",
            (length("gap") + length("match")).alias("advance"),
            substr("match", length(prefix) + 1).alias("value"),
            right(concat("gap", prefix), lit(_CONTEXT_CHARACTERS)).alias("before"),
            left("next_gap", lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("pos"))
    start = (col("end") - length("value")).alias("start")
    return matches.withColumn("end", end).select(
        "doc_id", "path", start, "end", "value", "before", "after"
    )


def train_secret_filter(
    labelled: DataFrame,
    max_findings: int = 20_000,
    n_trees: int = 40,
    depth: int = 9,
    seed: int = 0,
) -> RandomForestClassificationModel | None:
    """Train a random forest on labelled findings (`value`, `before`, `after`, `path`, `is_secret`).

    At most `max_findings` rows are sampled by hash. Rows with a null label are ignored.
    Returns None unless both classes are present.
    """
    examples = labelled.filter(col("is_secret").isNotNull()).select(
        "value",
        "before",
        "after",
        "path",
        col("is_secret").cast("double").alias("label"),
    )
    sample = store(
        examples.orderBy(xxhash64(*examples.columns), *examples.columns).limit(
            max_findings
        )
    )
    if not sample.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
    )
    return classifier.fit(
        store(sample.select("label", _feature_vector().alias("features")))
    )


def score_findings(
    findings: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add or replace `score`: the probability that a finding is a secret, or 1 without a model."""
    if model is None:
        return findings.withColumn("score", lit(1.0))
    features = findings.select(
        struct("*").alias("finding"), _feature_vector().alias("features")
    )
    scored = col("finding").withField("score", vector_to_array("probability")[1])
    return model.transform(features).select(scored.alias("finding")).select("finding.*")


def scan_for_secrets(
    docs: DataFrame,
    labelled: DataFrame,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return candidates classified as secrets by a random forest trained on `labelled` findings.

    The result has `doc_id`, `path`, `start`, `end`, `score` and a `hint`, redacted to the first few
    characters so that the report does not leak secrets. Without usable labels, every candidate is
    reported. See `find_candidates` for edge cases and `train_secret_filter` for the label schema.
    """
    scored = score_findings(
        find_candidates(docs, path_col), train_secret_filter(labelled)
    )
    hint = concat(left("value", least(floor(length("value") / 4), lit(4))), lit("..."))
    redacted = store(
        scored.select("doc_id", "path", "start", "end", "score", hint.alias("hint"))
    )
    return redacted.filter(col("score") >= threshold)


def _feature_vector() -> Column:
    return array_to_vector(array(*secret_features().values()))
