"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

The documents in each candidate block (keyed by `witness`) form a tree whose nodes hold the OR of
their shingle bitmaps and the range of their sizes. Node pairs are pruned by the resulting upper
bound on overlap, and the remaining document pairs are compared on their 64-bit shingle hashes.

A typical block is processed as one tree in one task. A larger one, up to a third of the corpus,
is never loaded into a single task:

1. It is randomly partitioned twice, and each partition (`lot`) is joined like a small block. The
   two partitionings overlap, which connects a large cluster of duplicates in linear time.
2. If it still has multiple components, it is sorted by component and size and split into subtrees.
   The levels above them are DataFrames, traversed from the root with one join per level, and each
   remaining pair of subtrees is sent to a task.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    reduce,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wayledger.llm.batches import Columns, map_groups
from wayledger.llm.corpus import prepare_documents, deduplicate_by_id, store
from wayledger.llm.neighbourhoods import (
    build_candidate_blocks,
    build_shingle_sets,
    compute_shingle_stats,
)
from wayledger.llm.prefix_sums import prefix_sums
from wayledger.llm.signature_tree import TreeJoin, token_bitmap
from wayledger.operators.graph import connected_components
from wayledger.operators.joins import salted_lookup

# Added to a document's shingle count to get its weight, which also caps documents per subtree.
_DOCUMENT_WEIGHT = 2_000
# Nodes above the subtrees have up to 2**4 children and a bitmap of `_UPPER_BITMAP_BITS` bits.
_FAN_OUT_BITS = 4
_UPPER_BITMAP_BITS = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match if their shingles' Jaccard similarity is at least `threshold`.

    `subtree_shingles` is the target weight of a tree held by a task; it doesn't affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    subtree_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.subtree_shingles) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)


def similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`.

    `component_id` is the smallest id in the document's connected component of the similarity graph.
    Documents are compared on the distinct shingles of their full text, with A-Z lowercased; a text
    shorter than the shingle width is a single shingle. Null or blank text has no shingles and never
    matches. Null ids are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = prepare_documents(docs)
    shingle_stats = compute_shingle_stats(texts, config.shingle_words)
    members = store(
        build_candidate_blocks(texts, shingle_stats, config.shingle_words, config.ratio)
    )
    candidates = store(texts.join(_assign_block_partitions(members, config), "doc_id"))
    block_docs = candidates.select(
        "doc_id", "text", "n_shingles", "n_shared", inline("seats")
    )

    components = _resolve_components(_find_edges_within_partitions(block_docs, config))
    unresolved = store(_find_unresolved_members(block_docs, components))
    if not unresolved.isEmpty():
        extra_edges = store(_find_edges_across_subtrees(unresolved, candidates, config))
        if not extra_edges.isEmpty():
            components = _resolve_components(components.union(extra_edges))
    return _with_component(shingle_stats.select("doc_id", "n_shingles"), components)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each component from `similarity_components`."""
    components = similarity_components(docs, config)
    duplicates = store(
        components.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return deduplicate_by_id(docs).join(duplicates, "doc_id", "left_anti")


def _document_weight() -> Column:
    return col("n_shingles") + _DOCUMENT_WEIGHT


def _assign_block_partitions(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """List each document's non-singleton blocks along with their partition counts."""
    n_partitions = ceil(F.sum(_document_weight()) / config.subtree_shingles).alias(
        "lots"
    )
    sizes = members.groupBy("witness").agg(n_partitions, count("*").alias("members"))
    return (
        salted_lookup(
            members, sizes.filter(col("members") > 1), "witness", spread_by="doc_id"
        )
        .groupBy("doc_id", "n_shingles", "n_shared")
        .agg(collect_list(struct("witness", "lots")).alias("seats"))
    )


def _find_edges_within_partitions(
    block_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    n_partitions = col("lots")
    first, second = (
        pmod(xxhash64("doc_id", "witness", lit(salt)), n_partitions)
        + salt * n_partitions
        for salt in (0, 1)
    )
    partitioned = block_docs.select(
        "witness",
        explode(
            when(n_partitions > 1, array(first, second)).otherwise(array(first))
        ).alias("lot"),
        col("doc_id").alias("component_id"),
        lit(0).alias("node"),
        "text",
    )
    return _join_trees_by_group(partitioned, ["witness", "lot"], config)


def _join_trees_by_group(
    rows: DataFrame, keys: list[str], config: SimilarityConfig
) -> DataFrame:
    """Build one tree per `node` in each group, then self-join a single tree or join the two."""
    join_fn = partial(_join_trees, width=config.shingle_words, threshold=config.ratio)
    return map_groups(
        rows.groupBy(*keys), join_fn, "doc_id bigint, component_id bigint"
    )


def _join_trees(rows: pa.RecordBatch, width: int, threshold: Fraction) -> Columns:
    join = TreeJoin(
        build_shingle_sets(rows["text"], width),
        rows["component_id"].to_pylist(),
        threshold,
    )
    nodes = rows["node"].to_numpy()
    trees = [
        join.tree(np.flatnonzero(nodes == node).tolist())
        for node in set(nodes.tolist())
    ]
    if len(trees) == 1:
        join.link_within(*trees)
    else:
        join.link_between(*trees)
    component_map = join.renamed()
    return {"doc_id": list(component_map), "component_id": list(component_map.values())}


def _resolve_components(edges: DataFrame) -> DataFrame:
    labelled = store(connected_components(edges))
    min_ids = labelled.groupBy("component").agg(F.min("node").alias("component_id"))
    joined = salted_lookup(labelled, min_ids, "component", spread_by="node")
    return store(joined.select(col("node").alias("doc_id"), "component_id"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_unresolved_members(block_docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-partition blocks that still span multiple components."""
    members = _with_component(
        block_docs.filter(col("lots") > 1).drop("text", "lots"), components
    )
    is_mixed = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    unresolved_blocks = (
        members.groupBy("witness").agg(is_mixed).filter("is_mixed").select("witness")
    )
    return salted_lookup(members, unresolved_blocks, "witness", spread_by="doc_id")


def _find_edges_across_subtrees(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    order_by = ["component_id", "n_shingles", "doc_id"]
    with_offsets = prefix_sums(
        members.withColumn("weight", _document_weight()), "witness", order_by, "weight"
    )
    node = floor(col("before") / config.subtree_shingles).alias("node")
    subtrees = store(
        with_offsets.join(candidates.select("doc_id", "text"), "doc_id").select(
            "witness", node, "component_id", "n_shared", "text"
        )
    )
    pairs = _find_candidate_pairs(_build_upper_levels(subtrees, config), config.ratio)
    pair_nodes = pairs.withColumn(
        "node", explode(array_distinct(array("one", "other")))
    )
    pair_docs = subtrees.drop("n_shared").join(pair_nodes, ["witness", "node"])
    return _join_trees_by_group(pair_docs, ["witness", "one", "other"], config)


def _build_upper_levels(
    subtrees: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Build the signatures of the subtrees and of their ancestors, up to the roots."""
    level = map_groups(
        subtrees.groupBy("witness", "node"),
        partial(_build_subtree_signature, width=config.shingle_words),
        """witness bigint, node bigint, bitmap array<bigint>, slack bigint, shared bigint,
        smallest bigint, largest bigint, first_component bigint, last_component bigint""",
    )
    levels = [store(level)]
    max_node = levels[0].agg(F.max("node")).first()[0]
    union_bitmap = reduce(
        collect_list("bitmap"),
        array_repeat(lit(0).cast("bigint"), _UPPER_BITMAP_BITS // 64),
        lambda acc, bitmap: zip_with(acc, bitmap, lambda a, b: a.bitwiseOR(b)),
    )
    for _ in range(0, max_node.bit_length(), _FAN_OUT_BITS):
        parents = levels[-1].groupBy("witness", _parent("node").alias("node"))
        level = parents.agg(
            union_bitmap.alias("bitmap"),
            *(F.min(name).alias(name) for name in ("smallest", "first_component")),
            *(
                F.max(name).alias(name)
                for name in ("slack", "shared", "largest", "last_component")
            ),
        )
        levels.append(store(level))
    return levels


def _parent(node_col: str) -> Column:
    return shiftright(node_col, _FAN_OUT_BITS)


def _build_subtree_signature(subtree: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = build_shingle_sets(subtree["text"], width)
    union_bitmap = np.zeros(_UPPER_BITMAP_BITS // 64, np.uint64)
    slack = 0
    for tokens in np.split(shingle_sets.names, shingle_sets.bounds[1:-1]):
        bitmap = token_bitmap(tokens, _UPPER_BITMAP_BITS).view(np.uint64)
        union_bitmap |= bitmap
        slack = max(slack, len(tokens) - int(np.bitwise_count(bitmap).sum()))
    sizes = np.diff(shingle_sets.bounds)
    components = subtree["component_id"].to_numpy()
    return {
        "witness": subtree["witness"][:1],
        "node": subtree["node"][:1],
        "bitmap": [union_bitmap.view(np.int64)],
        "slack": [slack],
        "shared": [subtree["n_shared"].to_numpy().max()],
        "smallest": [sizes.min()],
        "largest": [sizes.max()],
        "first_component": [components.min()],
        "last_component": [components.max()],
    }


def _find_candidate_pairs(levels: list[DataFrame], threshold: Fraction) -> DataFrame:
    """Traverse down from each root's self-pair to find subtree pairs that may contain an edge."""
    pairs = levels[-1].select(
        "witness", col("node").alias("one"), col("node").alias("other")
    )
    for level in reversed(levels):
        for side in ("one", "other"):
            children = level.select(
                "witness",
                _parent("node").alias(side),
                struct("*").alias(f"{side}_child"),
            )
            pairs = pairs.join(children, ["witness", side])
        left = col("one_child")
        right = col("other_child")
        pairs = store(
            pairs.filter(
                (left.node <= right.node) & _may_add_edge(left, right, threshold)
            ).select("witness", left.node.alias("one"), right.node.alias("other"))
        )
    return pairs


def _may_add_edge(left: Column, right: Column, threshold: Fraction) -> Column:
    """Build the upper-level equivalent of the pruning checks that `TreeJoin` runs within a task."""
    min_id = least(left.first_component, right.first_component)
    max_id = greatest(left.last_component, right.last_component)
    bit_counts = zip_with(
        left.bitmap, right.bitmap, lambda a, b: bit_count(a.bitwiseAND(b))
    )
    common_bits = reduce(bit_counts, lit(0), lambda acc, bits: acc + bits)
    overlap = least(
        common_bits + least(left.slack, right.slack),
        *(node[field] for node in (left, right) for field in ("shared", "largest")),
    )
    union = greatest(
        left.smallest + right.smallest - overlap, left.smallest, right.smallest
    )
    return (min_id < max_id) & (
        overlap * threshold.denominator >= union * threshold.numerator
    )
