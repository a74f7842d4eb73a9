"""Mix data sources according to target weights.

Each source gets a word budget. Its documents are ordered by a seeded hash and sampled, for as many
epochs as needed, until the prefix sum of their sizes reaches the budget exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from wayledger.llm.corpus import (
    NON_SPACE,
    SPACE,
    deduplicate_by_id,
    store,
    sanitize_text,
    word_count,
)
from wayledger.llm.prefix_sums import prefix_sums
from wayledger.operators.joins import lookup
from wayledger.operators.ranking import number_rows


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `scale` times the corpus word count, allocated to sources by weight.

    `weights` maps sources to weights; unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. No source is read more than
    `max_epochs` times; any shortfall is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document, summed over all epochs.

    The result has `doc_id`, `size`, `source_size`, `target` (per source), `taken` and `source`.
    Within a source, `taken` sums to the target rounded to whole words, so at most one document is
    truncated. The plan depends on the ids and the seed, not on partitioning or row order.

    Null is treated as its own source. Null or blank text has size 0 and is never sampled. Null ids
    are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    return _build_plan(
        deduplicate_by_id(docs.select("doc_id", "source", "text")), config
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs` once for every epoch in which `plan_mix` samples it.

    If a budget runs out within a document, that copy's `text` is truncated after the last sampled
    word. All other columns pass through unchanged, regardless of their names.
    """
    docs = deduplicate_by_id(docs)
    sampled = (
        _build_plan(docs, config)
        .filter(col("taken") > 0)
        .select("doc_id", "size", "taken")
    )
    exploded = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(sampled, "doc_id")
        .withColumn("words_left", explode(sequence("taken", lit(1), -col("size"))))
    )
    row = col("row")
    words_left = col("words_left")
    truncated_row = row.withField("text", _truncate_to_words(row["text"], words_left))
    output_row = when(words_left >= col("size"), row).otherwise(truncated_row)
    return exploded.select(output_row.alias("row")).select("row.*")


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    sizes = store(
        docs.select("doc_id", "source", word_count(sanitize_text()).alias("size"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_word_budgets(
        _with_source_weights(sources, config.weights), config
    )
    keyed = sizes.withColumn("random_key", xxhash64("doc_id", lit(config.seed)))
    with_offsets = prefix_sums(
        keyed, "source", ["random_key", "doc_id"], "size", targets
    )

    size = col("size")
    source_size = col("source_size")
    budget = least(
        F.round("target").cast("bigint"), floor(source_size * config.max_epochs)
    )
    epoch_size = greatest(source_size, lit(1))
    last_epoch_words = greatest(
        least(budget % epoch_size - col("before"), size), lit(0)
    )
    n_sampled = call_function("div", budget, epoch_size) * size + last_epoch_words
    return with_offsets.select(
        "doc_id", size, source_size, "target", n_sampled.alias("taken"), "source"
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weighted = lookup(sources, weights_df, "source", "left", match_nulls=True)
        return store(weighted.fillna({"weight": 0.0}))
    round_robin_weight = get(
        lit([float(weight) for weight in weights]), col("place") % len(weights)
    )
    numbered = number_rows(sources, [asc_nulls_last("source")], "place", start=0)
    return numbered.withColumn("weight", round_robin_weight)


def _allocate_word_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate words by weight, iteratively redistributing the shortfall of exhausted sources."""
    weight = col("weight")
    capacity = col("source_size") * float(config.max_epochs)
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity < weight * words_per_weight
        n_exhausted, total_words, exhausted_words, remaining_weight = sources.agg(
            count_if(is_exhausted),
            F.sum("source_size"),
            F.sum(when(is_exhausted, col("source_size")).otherwise(0)),
            # Decimal sums are order-independent, so reruns are bit-for-bit identical.
            F.sum(when(~is_exhausted, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if n_exhausted <= prev_n_exhausted or not remaining_weight:
            target = least(capacity, weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        remaining_words = (
            config.scale * total_words - config.max_epochs * exhausted_words
        )
        words_per_weight = remaining_words / remaining_weight
        prev_n_exhausted = n_exhausted


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    word_segments = split(text, f"(?<={NON_SPACE})(?={SPACE})")
    return array_join(F.slice(word_segments, 1, n_words.cast("int")), "")
