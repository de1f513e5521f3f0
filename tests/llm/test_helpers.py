"""Tests for the batch helpers against plain Python reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit

from gaugeline.llm.arrays import reduce_to_star_edges
from gaugeline.llm.documents import materialize_for_join, deduplicate_by_id
from gaugeline.llm.groups import (
    compare_in_tiles,
    connect_in_tiles,
    linked_groups,
    compute_chunk_size,
    assign_chunks,
)
from gaugeline.llm.words import WordBatch, slice_by_bytes
from gaugeline.session import SHUFFLE_PARTITIONS_SETTING
from gaugeline.sources.folders import scratch_tables
from tests.llm.corpus import (
    create_documents_df,
    connected_component_roots,
    collect_rows,
    tokenize_words,
)

TEXT_LISTS = st.lists(st.none() | st.text("aB3é_ \n.\0漢", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXT_LISTS)
def test_word_batch_matches_regex_tokenizer_without_hash_collisions(texts):
    batch = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [
        batch.phrase(index, index + 1).decode() for index in range(len(batch.starts))
    ]
    assert words == [word for text in texts for word in tokenize_words(text)]
    assert batch.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    hashes = batch.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(TEXT_LISTS)
def test_slices_cover_each_row_exactly_once(texts):
    slices = slice_by_bytes(pa.array(texts, pa.string()), 16)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_star_edges_point_to_smallest_node_in_component(edges):
    nodes, roots = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = connected_component_roots(range(-9, 21), edges).items()
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected if node != root
    }


@pytest.mark.parametrize("edges_per_task", [1000, 8])
def test_connected_components_are_independent_of_block_count(session, edges_per_task):
    edges = [(node, node + 1) for node in range(12)] + [
        (node, 50) for node in range(51, 60)
    ]
    edges_df = session.createDataFrame(edges, "id long, other long")
    actual = sorted(
        tuple(row.values())
        for row in collect_rows(linked_groups(edges_df, edges_per_task))
    )
    assert actual == sorted(
        connected_component_roots(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_small_tiles_cover_all_pairs_in_large_group(session):
    members_df = session.range(130).withColumn("group", floor(col("id") / 120))
    chunked_df, _ = assign_chunks(members_df, lit(1 / 20))
    tiles = compare_in_tiles(
        chunked_df, lambda tile: [[tile["id"].to_pylist()]], "ids array<long>"
    )
    tiles = [sorted(row["ids"]) for row in collect_rows(tiles)]
    assert max(map(len, tiles)) < 60
    compared_pairs = {pair for tile in tiles for pair in combinations(tile, 2)}
    assert compared_pairs == {
        *combinations(range(120), 2),
        *combinations(range(120, 130), 2),
    }


def test_connects_large_duplicate_group_with_linear_edge_count(session):
    def build_edges(tile):
        ids = tile["id"].to_numpy()
        return [ids, np.where(ids < 5, ids.min(), ids.max())]

    members_df = session.range(2000).withColumn("group", lit(0))
    with scratch_tables(session) as materialize:
        edges_df = materialize(
            connect_in_tiles(members_df, lit(1 / 20), build_edges, materialize)
        )
        group_by_id = {
            row["id"]: row["group"] for row in collect_rows(linked_groups(edges_df))
        }
        assert edges_df.count() < 5 * 2000
    assert group_by_id == {member: 0 if member < 5 else 5 for member in range(2000)}


def test_materialize_for_join_keeps_all_rows_above_broadcast_limit(session):
    assert materialize_for_join(session.range(0), 5) is None
    assert [
        materialize_for_join(session.range(count), 5).count() for count in (5, 9)
    ] == [5, 9]


def test_deduplicate_by_id_keeps_max_text(session):
    rows = [
        (1, None),
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
    actual = [
        tuple(row.values())
        for row in collect_rows(deduplicate_by_id(create_documents_df(session, rows)))
    ]
    assert sorted(actual, key=str) == [(1, "b"), (2, None), (None, "c"), (None, "c")]


def test_chunk_size_is_rows_per_partition_clamped_to_bounds(session):
    members_df = session.range(1000 * int(session.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    assert compute_chunk_size(members_df, most=5000) == 1000
    assert compute_chunk_size(members_df, most=300) == 300
    assert 1 < compute_chunk_size(members_df.limit(0), most=5000) < 1000
