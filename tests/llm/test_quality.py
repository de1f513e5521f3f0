"""Tests for Bradley-Terry ranking and its quantile threshold. The corrupted texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from gaugeline.llm import quality, queries
from gaugeline.llm.learning import sample_ids_by_label, sigmoid
from gaugeline.llm.tables import read_training_labels
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    preserves_extra_columns,
    create_edge_case_df,
    edge_case_rows,
    random_text,
    get_dataset_dir,
    read_dataset_rows,
    collect_rows,
)

LABEL_SCHEMA = "doc_id long, label int"


def test_ranker_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 20_000, 3))
    first_wins = (rng.random(20_000) < sigmoid((first - second) @ true_weights))[
        :, None
    ]
    ranker = quality.Ranker.fit(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    )
    np.testing.assert_allclose(ranker.weights, true_weights, atol=0.08)


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.1, 1), (0.39, 1), (0.4, 4), (1, 10)]
)
def test_threshold_rejects_at_most_requested_fraction_without_splitting_ties(
    share, rejected
):
    distribution = quality.StrengthDistribution(
        np.array([-1.0, 0.5, 3.0]), np.array([1, 3, 6])
    )
    assert distribution.share_below(distribution.quantile(share)) == rejected / 10


def test_ranker_fit_on_preferences_generalizes_to_unseen_documents(session):
    texts = [
        random_text(row, 40).upper() if row % 4 == 0 else random_text(row, 40)
        for row in range(80)
    ]
    docs_df = create_documents_df(session, enumerate(texts))
    pairs = [(row + 1, row) for row in range(0, 40, 4)] + [(None, 1), (1, 999)]
    preferences_df = session.createDataFrame(pairs, "winner long, loser long")
    ranked_df = quality.fit_ranker_from_preferences(docs_df, preferences_df).rank(
        docs_df
    )
    classified_df = quality.apply_quality_threshold(
        ranked_df, quality.StrengthDistribution.of(ranked_df).quantile(0.25)
    )
    assert collect_by_doc_id(classified_df, "accepted") == {
        row: row % 4 != 0 for row in range(80)
    }


def test_held_out_documents_are_classified_accurately_and_excluded_from_training(
    session,
):
    scores = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(session, get_dataset_dir()))
    }
    assert len(scores) == len(read_dataset_rows("documents"))
    assert all(
        row["predicted"] == (0.3 <= row["score"] <= 1) for row in scores.values()
    )
    held_out_labels = [
        row for row in read_dataset_rows("labels") if scores[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_labels
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
    training_labels = collect_by_doc_id(
        read_training_labels(session, get_dataset_dir(), "quality"), "label"
    )
    assert not any(scores[doc_id]["held_out"] for doc_id in training_labels)


def test_sample_size_is_capped_per_label(session):
    labels_df = session.range(100).select(
        col("id").alias("doc_id"), expr("int(id < 25) AS label")
    )
    (negative_ids, positive_ids), positive_rate = sample_ids_by_label(labels_df, 10)
    assert (len(negative_ids), len(positive_ids), positive_rate) == (10, 10, 0.25)
    assert max(positive_ids) < 25 <= min(negative_ids)


def test_scores_all_edge_case_rows(session):
    docs_df = create_edge_case_df(session, "Strength", "score")
    labels_df = session.createDataFrame(
        [(1, 0), (3, 0), (4, 1), (6, 1), (None, 1), (8, None)], LABEL_SCHEMA
    )
    ranker, threshold = quality.fit_ranker_from_labels(docs_df, labels_df)
    rows = collect_rows(
        quality.apply_quality_threshold(ranker.rank(docs_df), threshold)
    )
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == len(edge_case_rows()) and preserves_extra_columns(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] < 0.5 < scores[4] == scores[5]


@pytest.mark.parametrize("rows", [[], [(1, "one"), (2, None)]])
def test_accepts_all_documents_without_labels(session, rows):
    docs_df = create_documents_df(session, rows)
    ranker, threshold = quality.fit_ranker_from_labels(
        docs_df, session.createDataFrame([], LABEL_SCHEMA)
    )
    distribution = quality.StrengthDistribution.of(ranker.rank(docs_df))
    classified_df = quality.apply_quality_threshold(
        ranker.rank(docs_df), distribution.quantile(distribution.share_below(threshold))
    )
    assert classified_df.filter("accepted").count() == len(rows)
