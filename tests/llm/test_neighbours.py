import logging
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted
from wayledger.llm.hilbert import compute_hilbert_index
from wayledger.llm.neighbours import SearchConfig, nearest_neighbours


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


def recall(spark, vectors, query_stride, config):
    """Run the nearest-neighbour search, verify distances and ranks, and return recall@10."""
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours = collect_sorted(
        nearest_neighbours(embeddings_df, col("vec_id") % query_stride == 0, 10, config)
    )
    query_ids = range(0, len(vectors), query_stride)
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        ranks, ids, scores = zip(*(row[1:] for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and len(set(ids)) == 10
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx(distances[list(ids)], rel=1e-14)
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = compute_hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_recall_meets_target_for_unprobed_queries_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 32))
    assert (
        recall(spark, vectors, 10, SearchConfig(block_size=64, probe_queries=40)) >= 0.9
    )


def test_low_intrinsic_dimension_uses_narrow_search_window(spark, caplog):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6_000, 3)) @ rng.normal(size=(3, 32))
    with caplog.at_level(logging.INFO, "wayledger.llm.neighbours"):
        assert (
            recall(spark, vectors, 30, SearchConfig(8, block_size=64, probe_queries=40))
            >= 0.9
        )
    assert int(re.search(r"window of (\d+)", caplog.text)[1]) < 60


def test_block_with_many_queries_is_searched_in_batches(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 16))
    assert (
        recall(
            spark,
            vectors,
            1,
            SearchConfig(2, recall=1.0, block_size=16, probe_queries=200),
        )
        == 1
    )


def test_ties_among_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    assert recall(spark, vectors, 20, SearchConfig(curves=2)) == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [3.0, 0.0]),
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3.0]),
        (3, [3.0, -4.0]),
    ]
    rows += [
        (None, [3.0, 1.0]),
        *((100 * i, v) for i, v in enumerate(invalid_vectors, start=1)),
    ]
    is_query = col("vec_id") % 100 == 0
    neighbours_df = nearest_neighbours(
        with_conflicting_columns(embeddings(spark, rows)), is_query
    )
    assert collect_sorted(neighbours_df) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, 4.0),
        (0, 3, 3, 4.0),
    ]
    for subset in ([], rows[:1], rows[1:4]):
        empty_df = nearest_neighbours(embeddings(spark, subset), is_query)
        assert empty_df.dtypes == neighbours_df.dtypes and empty_df.isEmpty()
