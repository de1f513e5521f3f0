"""Tests that the window network is a valid probability model and training improves held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.masked_model import MaskedLanguageModel
from gaugeline.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    preserves_extra_columns,
    create_edge_case_df,
    edge_case_rows,
    get_dataset_dir,
    read_dataset_rows,
    collect_rows,
    tokenize_words,
)

SMALL_SHAPE = NetworkShape(classes=4, class_tokens=8, embedding=8, hidden=16)


def random_network():
    num_weights = len(WindowNetwork(SMALL_SHAPE).weights)
    return WindowNetwork(
        SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.5, num_weights)
    )


def counting(seed):
    """Generate synthetic text in which every word is predictable from its neighbours."""
    start = random.Random(seed).randrange(20)
    return " ".join(f"w{(start + step) % 20}" for step in range(60))


def test_context_windows_are_bidirectional_and_stop_at_document_boundaries():
    pad_id = SMALL_SHAPE.tokens
    assert SMALL_SHAPE.windows(
        np.array([1, 2, 3, 4]), np.array([3, 0, 1])
    ).tolist() == [
        [1, pad_id, pad_id, 2, 3],
        [2, pad_id, 1, 3, pad_id],
        [3, 1, 2, pad_id, pad_id],
        [4, pad_id, pad_id, pad_id, pad_id],
    ]


def test_token_probabilities_sum_to_one():
    windows = np.array(
        [[token, 5, 32, 0, 17] for token in range(SMALL_SHAPE.tokens)], np.uint16
    )
    assert np.exp(
        random_network().log_probabilities(windows[::-1])
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    windows = rng.integers(SMALL_SHAPE.tokens, size=(50, 5)).astype(np.uint16)
    for direction in rng.normal(size=(5, len(network.weights))):
        perturbed_networks = (
            WindowNetwork(SMALL_SHAPE, network.weights + step * direction)
            for step in (-1e-6, 1e-6)
        )
        loss_minus, loss_plus = (
            -perturbed.log_probabilities(windows).mean()
            for perturbed in perturbed_networks
        )
        directional_derivative = network.gradient(windows) @ direction
        assert directional_derivative == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-4
        )


def test_shard_averaging_learns_word_order_regardless_of_partitioning(session):
    def fit_model(num_partitions):
        docs_df = create_documents_df(
            session, [(row, counting(row)) for row in range(300)], num_partitions
        )
        return MaskedLanguageModel.fit(
            docs_df, SMALL_SHAPE, mask_rate=1.0, rounds=2, shard_windows=5000
        )

    model = fit_model(1)
    np.testing.assert_array_equal(model.weights, fit_model(3).weights)
    shuffled_text = " ".join(random.Random(0).sample(counting("new").split(), 60))
    held_out_df = create_documents_df(
        session, [(1, counting("new")), (2, shuffled_text)]
    )
    perplexities = collect_by_doc_id(model.score(held_out_df), "pseudo_perplexity")
    assert perplexities[1] < 3 and perplexities[2] > 20


def test_trained_model_beats_unigram_baseline_on_held_out_documents(session):
    docs_df = session.read.parquet(f"{get_dataset_dir()}/documents.parquet")
    unigram_score, trained_score = (
        MaskedLanguageModel.fit(docs_df.filter("doc_id % 5 > 0"), rounds=rounds)
        .score(docs_df.filter("doc_id % 5 = 0"))
        .selectExpr("sum(pseudo_log_likelihood) / sum(n_tokens)")
        .first()[0]
        for rounds in (0, 3)
    )
    assert trained_score > unigram_score + 0.3


@pytest.mark.parametrize("broadcast_bytes", [2**25, -1])
def test_untrained_model_scores_words_by_unigram_frequency(session, broadcast_bytes):
    session.conf.set("spark.gaugeline.broadcastBytes", str(broadcast_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(broadcast_bytes))
    rows = [
        (row["doc_id"], row["text"])
        for row in read_dataset_rows("documents", "sf0.001")
    ]
    rows += [*rows[:5], (None, rows[5][1])]
    word_counts = Counter(word for _, text in rows for word in tokenize_words(text))
    docs_df = create_documents_df(session, rows)
    total_words = word_counts.total()
    scored_rows = collect_rows(
        MaskedLanguageModel.fit(docs_df, rounds=0).score(docs_df)
    )
    assert len(word_counts) > NetworkShape().tokens and len(scored_rows) == len(rows)
    for row in scored_rows:
        expected = sum(
            math.log(word_counts[word] / total_words)
            for word in tokenize_words(row["text"])
        )
        assert row["pseudo_log_likelihood"] == pytest.approx(expected, rel=1e-3)


def test_rare_word_probability_is_proportional_to_frequency_in_same_context(session):
    texts = [*map(counting, range(100)), *(f"x{row % 20}" for row in range(400))]
    model = MaskedLanguageModel.fit(
        create_documents_df(session, enumerate([*texts, "seldom " * 9 + "once"])),
        SMALL_SHAPE,
        rounds=1,
    )
    probe_texts = (f"w1 w2 {word} w4 w5" for word in ("seldom", "once", "never"))
    log_likelihoods = collect_by_doc_id(
        model.score(create_documents_df(session, enumerate(probe_texts))),
        "pseudo_log_likelihood",
    )
    assert log_likelihoods[0] - log_likelihoods[1] == pytest.approx(math.log(9))
    assert log_likelihoods[1] - log_likelihoods[2] == pytest.approx(math.log(2))


def test_scores_every_token_in_edge_case_rows(session):
    docs_df = create_edge_case_df(session, "N_Tokens")
    rows = collect_rows(
        MaskedLanguageModel.fit(docs_df, SMALL_SHAPE, rounds=1).score(docs_df)
    )
    assert len(rows) == len(edge_case_rows()) and preserves_extra_columns(rows)
    for row in rows:
        assert row["n_tokens"] == len(tokenize_words(row["text"]))
        if row["n_tokens"]:
            assert 1 < row["pseudo_perplexity"] < np.inf
        else:
            assert (row["pseudo_log_likelihood"], row["pseudo_perplexity"]) == (0, None)


def test_model_fit_on_empty_corpus_is_uniform(session):
    model = MaskedLanguageModel.fit(create_documents_df(session, []), SMALL_SHAPE)
    assert collect_rows(model.score(create_documents_df(session, []))) == []
    scored_df = model.score(create_documents_df(session, [(1, "any words")]))
    assert collect_by_doc_id(scored_df, "pseudo_perplexity") == {
        1: pytest.approx(SMALL_SHAPE.tokens)
    }


def test_scores_every_token_in_dataset(session):
    token_counts = collect_by_doc_id(
        queries.pseudo_likelihoods(session, get_dataset_dir("sf0.001")), "n_tokens"
    )
    doc_rows = read_dataset_rows("documents", "sf0.001")
    assert token_counts == {
        row["doc_id"]: len(tokenize_words(row["text"])) for row in doc_rows
    }
