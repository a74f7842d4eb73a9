"""Approximate nearest neighbours using shifted space-filling curves (Liao et al., ICDE 2001).

Vectors are range-sorted along several Hilbert curves, and each ordering is split into equal-sized
blocks. A query searches the blocks within a window around its position on each curve. The
resulting candidates are merged and ranked by exact distance.

The required window size depends on the data: small when the vectors lie near a low-dimensional
manifold, large when their intrinsic dimensionality is high. It is calibrated by running brute-force
search on a bounded sample of queries and choosing the smallest window that meets the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from wayledger.llm.arrays import concat_ranges, run_offsets
from wayledger.llm.batches import (
    Columns,
    to_list_array,
    as_matrix,
    map_batches,
    map_groups,
)
from wayledger.llm.corpus import deduplicate_by_id, store
from wayledger.llm.hilbert import fit_curves
from wayledger.operators.joins import salted_lookup
from wayledger.operators.ranking import number_rows, top_per_group

_log = logging.getLogger(__name__)
_NEIGHBOUR_SCHEMA = "origin bigint, point bigint, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the number of `curves`, `dimensions` per curve and target `recall`.

    Curves are fitted on at most `fit_sample` vectors, and recall is measured on at most
    `probe_queries` queries. A task compares `block_size` points with a batch of queries at a time.
    """

    curves: int = 16
    dimensions: int = 12
    recall: float = 0.96
    block_size: int = 1024
    fit_sample: int = 4096
    probe_queries: int = 128
    seed: int = 0


def nearest_neighbours(
    embeddings_df: DataFrame,
    is_query: Column,
    k: int = 10,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the `k` nearest neighbours of each row matching `is_query`, excluding the row itself.

    `embeddings_df` must have `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`,
    `vec_id` and `score`, the double-precision Euclidean distance. Ties go to the smaller id.

    Vectors that are null, empty or all zero, or contain a null or non-finite component, are
    dropped. Shorter vectors are zero-padded. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Identical vectors are indexed and searched
    as a single point, so duplicates add no search cost.
    """
    valid_df = _filter_valid_embeddings(embeddings_df, is_query)
    points_df = store(_deduplicate_vectors(valid_df, k))
    n_points = points_df.count()
    if not n_points:
        return valid_df.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    index_df = store(_with_curve_positions(points_df, n_points, config))
    window = _calibrate_window(index_df, k, config)
    neighbours_df = _select_top_neighbours(
        _search_windows(index_df, n_points, window, k, config.block_size), k
    )

    vec_ids_df = points_df.select("point", explode("first_ids").alias("vec_id"))
    nearest = F.slice(sort_array(collect_list(struct("score", "vec_id"))), 1, k + 1)
    results_df = (
        neighbours_df.join(vec_ids_df, "point")
        .groupBy("origin")
        .agg(nearest.alias("nearest"))
    )
    results_df = results_df.join(
        points_df.select(col("point").alias("origin"), "digest"), "origin"
    )
    queries_df = valid_df.filter("is_query").select(
        col("vec_id").alias("query_id"), "digest"
    )
    non_self_hits = F.slice(
        F.filter("nearest", lambda hit: hit.vec_id != col("query_id")), 1, k
    )
    return (
        salted_lookup(queries_df, results_df, "digest", spread_by="query_id")
        .select("query_id", posexplode(non_self_hits).alias("place", "hit"))
        .select("query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def _filter_valid_embeddings(embeddings_df: DataFrame, is_query: Column) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < np.inf, lit(False)))
    valid_df = embeddings_df.filter(
        is_finite & exists(vector, lambda x: x != 0)
    ).select(
        col("vec_id").cast("bigint").alias("vec_id"),
        coalesce(is_query, lit(False)).alias("is_query"),
        vector,
    )
    valid_df = deduplicate_by_id(valid_df, "vec_id", "embedding")
    max_dim = valid_df.agg(F.max(size(vector))).first()[0] or 0
    zero = lit(0).cast(valid_df.schema["embedding"].dataType.elementType)
    padded_df = valid_df.withColumn(
        "embedding", concat(vector, array_repeat(zero, max_dim - size(vector)))
    )
    hashes = (xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    return padded_df.withColumn("digest", struct(*hashes))


def _deduplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Deduplicate vectors. Only the `k + 1` smallest ids of each can appear in a result."""
    top_ids_df = top_per_group(
        rows.drop("is_query"), ["digest"], [col("vec_id")], k + 1
    )
    points_df = top_ids_df.groupBy("digest").agg(
        F.min("vec_id").alias("point"),
        collect_list("vec_id").alias("first_ids"),
        first("embedding").alias("embedding"),
    )
    query_digests_df = rows.filter("is_query").select("digest", "is_query").distinct()
    return points_df.join(query_digests_df, "digest", "left")


def _with_curve_positions(
    points_df: DataFrame, n_points: int, config: SearchConfig
) -> DataFrame:
    """Add `positions`, each point's 0-based position in the sort order of every curve."""
    sample = (
        points_df.orderBy("digest")
        .limit(config.fit_sample)
        .select("embedding")
        .toArrow()
    )
    curves = fit_curves(
        as_matrix(sample[0]), config.curves, config.dimensions, config.seed
    )

    @arrow_udf("array<bigint>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(as_matrix(vectors))
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    keys_df = store(
        points_df.select(
            "point", posexplode(compute_keys("embedding")).alias("curve", "key")
        )
    )
    numbered_df = number_rows(keys_df, ["curve", "key", "point"], "number", start=0)
    positions = transform(
        sort_array(collect_list("number")), lambda row_number: row_number % n_points
    )
    positions_df = numbered_df.groupBy("point").agg(positions.alias("positions"))
    return points_df.select("point", "is_query", "embedding").join(
        positions_df, "point"
    )


def _calibrate_window(index_df: DataFrame, k: int, config: SearchConfig) -> int:
    """Size the window from the gaps between queries and true neighbours on their closest curve."""
    shuffled_queries_df = index_df.filter("is_query").orderBy(
        xxhash64("point"), "point"
    )
    probes = (
        shuffled_queries_df.limit(config.probe_queries)
        .select("point", "embedding")
        .toArrow()
    )
    query_ids = probes["point"].to_numpy()
    query_vectors = as_matrix(probes["embedding"])

    def search_brute_force(batch: pa.RecordBatch) -> Iterator[Columns]:
        if len(query_ids):
            yield _exact_knn(query_ids, query_vectors, batch, k + 1)

    ground_truth_df = _select_top_neighbours(
        map_batches(
            index_df.select("point", "embedding"), search_brute_force, _NEIGHBOUR_SCHEMA
        ),
        k,
    )
    positions_df = index_df.select("point", "positions")
    min_gap = array_min(zip_with("positions", "from", lambda x, y: F.abs(x - y)))
    gaps = (
        ground_truth_df.filter(col("origin") != col("point"))
        .join(positions_df, "point")
        .join(positions_df.toDF("origin", "from"), "origin")
        .select(min_gap)
        .toArrow()[0]
        .to_numpy()
    )
    if not len(gaps):
        return 0
    window = max(int(np.quantile(gaps, config.recall, method="inverted_cdf")), k)
    _log.info(
        "window of %d places, recall %.3f or more", window, np.mean(gaps <= window)
    )
    return window


def _search_windows(
    index_df: DataFrame, n_points: int, window: int, k: int, block_size: int
) -> DataFrame:
    """Compare the points in each block with the queries whose window overlaps it."""

    def get_block_id(position: Column) -> Column:
        clamped = least(greatest(position, lit(0)), lit(n_points - 1))
        return call_function("div", clamped, lit(block_size))

    # A wide window sends many queries to each block. Salt them and replicate the block per salt.
    query_fraction = index_df.filter("is_query").count() / n_points
    n_salts = (
        int(query_fraction * min(2 * window + block_size, n_points) / (4 * block_size))
        + 1
    )
    position = col("position")
    exploded_df = index_df.select(
        "*", posexplode("positions").alias("curve", "position")
    )
    points_df = exploded_df.withColumns(
        {"block": get_block_id(position), "is_query": lit(False)}
    )
    block_ids = sequence(
        get_block_id(position - window), get_block_id(position + window)
    )
    queries_df = exploded_df.filter("is_query").withColumn("block", explode(block_ids))
    salted_df = (
        points_df.withColumn("lot", explode(sequence(lit(0), lit(n_salts - 1))))
        .unionByName(queries_df.withColumn("lot", pmod(F.hash("point"), lit(n_salts))))
        .drop("positions", "position")
    )
    return map_groups(
        salted_df.groupBy("curve", "block", "lot"),
        partial(_search_block, k=k),
        _NEIGHBOUR_SCHEMA,
    )


def _search_block(rows: pa.RecordBatch, k: int) -> Columns:
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    if not is_query.any():
        return {"origin": [], "point": [], "score": []}
    queries = rows.filter(is_query)
    points = rows.filter(~is_query)
    return _exact_knn(
        queries["point"].to_numpy(), as_matrix(queries["embedding"]), points, k + 1
    )


def _exact_knn(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    points: pa.RecordBatch,
    n_neighbours: int,
) -> Columns:
    """Return the exact `n_neighbours` nearest points for each query.

    A matrix product computes all squared distances up to rounding error. Candidates that could be
    among the nearest within that tolerance are recomputed from the vector differences.
    """
    point_ids = points["point"].to_numpy()
    vectors = as_matrix(points["embedding"])
    sq_norm_sums = np.square(query_vectors).sum(axis=1)[:, None] + np.square(
        vectors
    ).sum(axis=1)
    approx_sq_dist = sq_norm_sums - 2 * query_vectors @ vectors.T
    tolerance = sq_norm_sums * 1e-11
    kth = min(n_neighbours, len(point_ids)) - 1
    upper_bound = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
    query_idx, point_idx = np.nonzero(~(approx_sq_dist - tolerance > upper_bound))

    distances = np.sqrt(
        np.square(query_vectors[query_idx] - vectors[point_idx]).sum(axis=1)
    )
    order = np.lexsort((point_ids[point_idx], distances, query_idx))
    top_idx = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < n_neighbours]
    return {
        "origin": query_ids[query_idx[top_idx]],
        "point": point_ids[point_idx[top_idx]],
        "score": distances[top_idx],
    }


def _select_top_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` nearest points per query, which include the query point itself."""
    deduplicated_df = candidates_df.groupBy("origin", "point").agg(
        F.min("score").alias("score")
    )
    return top_per_group(
        deduplicated_df, ["origin"], [col("score"), col("point")], k + 1
    ).drop("place")
