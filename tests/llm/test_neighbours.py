"""Tests for vantage-point tree search, validated against brute-force k-NN."""

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.neighbours import (
    TARGET_RECALL,
    build_index,
    nearest_neighbours,
    recall,
)
from gaugeline.llm.vantage_tree import BatchTreeSearch, VantageTree
from tests.compare import assert_same_rows
from tests.llm.corpus import get_dataset_dir, collect_rows, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<float>, shard string"


def brute_force_knn(vectors, query_ids, k):
    pairs = []
    for query_id in query_ids:
        scores = [
            (-float(vectors[query_id] @ vector), vec_id)
            for vec_id, vector in enumerate(vectors)
        ]
        pairs += [
            (query_id, vec_id) for _, vec_id in sorted(scores) if vec_id != query_id
        ][:k]
    return pairs


def make_clustered_vectors(count, dim):
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(20, dim))[rng.integers(20, size=count)]
    return (centres + rng.normal(0, 0.3, (count, dim))) * rng.uniform(
        0.9, 1.1, (count, 1)
    )


@pytest.mark.parametrize(
    "count, width", [(1, 3), (3, 1), (700, 2), (700, 8), (300, 64)]
)
def test_pruning_factor_one_is_exact_with_varying_norms_and_ties(count, width):
    vectors = np.random.default_rng(0).choice([-9.0, -1, 1, 2, 30], (count, width))
    query_ids = np.arange(0, count, 9)
    tree = VantageTree.from_bytes(
        VantageTree.build(np.arange(count), vectors, 8).to_bytes()
    )
    result_query_ids, neighbour_ids, _ = tree.search(
        query_ids, vectors[query_ids], 7, 1.0
    )
    assert list(zip(result_query_ids, neighbour_ids)) == brute_force_knn(
        vectors, query_ids, 7
    )


def test_larger_pruning_factor_reduces_comparisons():
    vectors = make_clustered_vectors(4000, 6)
    query_ids = np.arange(100)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    tree = VantageTree.build(np.arange(4000), vectors, 16)
    comparison_counts = []
    for factor in (1, 2, 8):
        search = BatchTreeSearch(tree, query_ids, vectors[query_ids], 10)
        search.run(factor)
        comparison_counts.append(search.comparisons)
    assert (
        4000 * 100 / 4
        > comparison_counts[0]
        > comparison_counts[1]
        > comparison_counts[2]
    )


@pytest.mark.parametrize("width", [3, 16, 64])
def test_tuned_factor_reaches_90_percent_recall_on_held_out_queries(width):
    vectors = make_clustered_vectors(2000, width)
    query_ids = np.arange(40)
    tree = VantageTree.build(np.arange(2000), vectors, 32)
    tuning_ids = np.arange(100, 2000)
    factor = tree.tuned_factor(tuning_ids, vectors[tuning_ids], 20, TARGET_RECALL)
    result_query_ids, neighbour_ids, _ = tree.search(
        query_ids, vectors[query_ids], 20, factor
    )
    assert (
        len(
            set(zip(result_query_ids, neighbour_ids))
            & set(brute_force_knn(vectors, query_ids, 20))
        )
        >= 0.9 * 40 * 20
    )


def test_search_across_shards_and_query_blocks_matches_sql(session):
    expected = run_sql(queries.EXACT_NEIGHBOURS_SQL, get_dataset_dir(), "embeddings")
    vectors_df = session.read.parquet(f"{get_dataset_dir()}/embeddings.parquet")
    index = build_index(vectors_df, shard_rows=120, leaf_rows=8)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert_same_rows(
        nearest_neighbours(index, queries_df, 20, factor=1, block_rows=10), expected
    )
    approximate_df = queries.embedding_neighbours(session, get_dataset_dir())
    assert recall(approximate_df, session.createDataFrame(expected)) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(session):
    valid_rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (9, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    vectors_df = session.createDataFrame(
        [(*row, "clash") for row in rows], VECTOR_SCHEMA
    )
    neighbour_rows = collect_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df, 20)
    )
    assert sorted(tuple(row.values()) for row in neighbour_rows) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, -2.0),
    ]


def test_empty_input_returns_no_neighbours(session):
    vectors_df = session.createDataFrame([], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df, 3).count() == 0
