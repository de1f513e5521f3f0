"""Tests that the shuffle preserves every row, balances shards exactly and is uniformly random."""

import zlib
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.sharding import (
    assign_source_blocks,
    sample_hypergeometric,
    sample_contingency_rows,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    create_edge_case_df,
    edge_case_rows,
    get_dataset_dir,
    read_dataset_rows,
    collect_rows,
)


def assert_round_robin_positions(rows, num_shards):
    positions = sorted((row["slot"], row["shard"]) for row in rows)
    assert positions == [divmod(index, num_shards) for index in range(len(rows))]


def test_contingency_table_matches_marginals_and_rows_can_be_sampled_individually():
    source_sizes = np.array([40, 0, 7, 300, 13])
    target_sizes = np.array([120, 120, 0, 120])
    matrix = dict(
        sample_contingency_rows(source_sizes, target_sizes, np.arange(5), seed=3)
    )
    assert [matrix[row].sum() for row in range(5)] == source_sizes.tolist()
    assert sum(matrix.values()).tolist() == target_sizes.tolist()
    ((row, row_counts),) = sample_contingency_rows(
        source_sizes, target_sizes, np.array([3]), seed=3
    )
    assert (row, row_counts.tolist()) == (3, matrix[3].tolist())


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    samples = [sample_hypergeometric(np.array([4, 6]), 5, rng)[0] for _ in range(6000)]
    expected_pmf = np.array([6, 60, 120, 60, 6]) / 252
    np.testing.assert_allclose(np.bincount(samples) / 6000, expected_pmf, atol=0.02)


def test_hypergeometric_sampling_scales_to_a_trillion_rows():
    group_sizes = np.full(1000, 10**9)
    rng = np.random.default_rng(0)
    sampled_counts = sample_hypergeometric(group_sizes, 5 * 10**11, rng)
    assert sampled_counts.sum() == 5 * 10**11
    assert sampled_counts.std() == pytest.approx((10**9 / 4) ** 0.5, rel=0.1)


def test_shuffle_order_is_random_and_independent_of_partitioning(session):
    def compute_positions(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            session.range(0, 6001, 1, num_partitions), 4, ["id"], seed
        )
        return sharded_df.toPandas().sort_values("id", ignore_index=True)

    baseline_pdf = compute_positions(1, seed=0)
    assert_round_robin_positions(baseline_pdf.to_dict("records"), 4)
    assert baseline_pdf.equals(compute_positions(5, seed=0))
    assert (
        baseline_pdf.shard == compute_positions(1, seed=1).shard
    ).mean() == pytest.approx(0.25, abs=0.03)
    assert (baseline_pdf.shard == baseline_pdf.shard.shift()).mean() == pytest.approx(
        0.25, abs=0.03
    )
    assert abs(baseline_pdf.id.corr(baseline_pdf.slot)) < 0.05


def test_skewed_random_keys_are_spread_across_blocks(session):
    skewed_df = session.range(6000).selectExpr("id", "if(id < 2000, 0, id) AS draw")
    assigned, block_sizes = assign_source_blocks(skewed_df, blocks=60, most_rows=200)
    assigned = assigned.toPandas()
    assert sorted(assigned.id) == list(range(6000))
    assert (
        np.bincount(assigned.source).tolist() == block_sizes.tolist()
        and block_sizes.max() <= 200
    )


def test_rows_with_null_keys_are_shuffled_uniformly(session):
    input_df = session.range(6000).selectExpr("id", "if(id < 2000, NULL, id) AS doc_id")
    sharded_pdf = shuffle_into_shards(input_df, 4, block_rows=20).toPandas()
    assert sorted(sharded_pdf.id) == list(range(6000))
    assert_round_robin_positions(sharded_pdf.to_dict("records"), 4)
    null_key_pdf = sharded_pdf[sharded_pdf.id < 2000]
    np.testing.assert_allclose(np.bincount(null_key_pdf.shard), 500, atol=80)
    assert abs(null_key_pdf.id.corr(null_key_pdf.slot)) < 0.1


def test_edge_case_rows_round_trip_through_parquet(session, tmp_path):
    sharded_df = shuffle_into_shards(
        create_edge_case_df(session, "Shard", "source", "rank"), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = collect_rows(session.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        edge_case_rows()
    )
    assert preserves_extra_columns(rows)
    assert_round_robin_positions(rows, 3)


def test_empty_input_returns_no_rows(session):
    assert collect_rows(shuffle_into_shards(create_documents_df(session, []), 16)) == []


def test_assigns_shard_and_slot_to_every_document_in_dataset(session):
    rows = collect_rows(queries.shuffled_shards(session, get_dataset_dir()))
    assert_round_robin_positions(rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_dataset_rows("documents")
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
