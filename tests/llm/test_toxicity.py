"""Tests for compression-based toxicity classification. All insults are synthetic."""

from itertools import product

import pytest

from gaugeline.llm import queries
from gaugeline.llm.dictionaries import (
    CompressionComparator,
    extract_fragments,
    preprocess_text,
    train_dictionary,
)
from gaugeline.llm.toxicity import ToxicityModel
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
INSULT = "you Grobnik snarfle"
NON_TOXIC_TEXTS = [f"{random_text(row, 60)} kind regards".encode() for row in range(60)]
TOXIC_TEXTS = [
    f"{random_text(-row, 30)} {INSULT}! {random_text(row / 7, 30)}".encode()
    for row in range(1, 61)
]


def test_each_dictionary_compresses_its_own_class_better():
    toxic_fragments = [extract_fragments(preprocess_text(text)) for text in TOXIC_TEXTS]
    non_toxic_fragments = [
        extract_fragments(preprocess_text(text)) for text in NON_TOXIC_TEXTS
    ]
    toxic_dictionary = train_dictionary(toxic_fragments, non_toxic_fragments, 64, 6)
    non_toxic_dictionary = train_dictionary(non_toxic_fragments, toxic_fragments, 64, 6)
    assert len(toxic_dictionary) == len(non_toxic_dictionary) == 64
    comparator = CompressionComparator(toxic_dictionary, non_toxic_dictionary)
    assert comparator.savings(preprocess_text(INSULT.encode())) > 0
    assert comparator.savings(preprocess_text(b"with kind regards")) < 0


def test_detects_single_insult_at_any_position():
    model = ToxicityModel.fit_texts(NON_TOXIC_TEXTS, TOXIC_TEXTS, toxic_share=0.1)
    words = random_text("unseen", 400).split()
    texts = [
        " ".join([*words[:position], INSULT, *words[position:]]).encode()
        for position in range(401)
    ]
    assert model.probabilities(texts).min() > 0.5
    assert model.probabilities([" ".join(words).encode(), b""]).max() < 0.1


def test_distinguishes_insult_from_benign_words_with_shared_syllables():
    insult, *benign_words = map(
        "".join, product(("gro", "bla"), ["snarfle"], ("nik", "dum"))
    )

    def make_text(seed, word):
        return f"{random_text(seed, 20)} {word} {random_text(-seed, 20)}".encode()

    non_toxic_texts = [make_text(row, benign_words[row % 3]) for row in range(1, 61)]
    model = ToxicityModel.fit_texts(
        non_toxic_texts, [make_text(row, insult) for row in range(61, 121)], 0.1
    )
    probabilities = model.probabilities(
        [make_text(200, word) for word in (insult, *benign_words)]
    )
    assert probabilities[0] > 0.5 and probabilities[1:].max() < 0.1


def test_scores_all_edge_case_rows(session):
    docs_df = create_edge_case_df(session, "Toxicity")
    labels = [
        (1, 0),
        (2, 1),
        (4, 0),
        (6, 1),
        (6, 1),
        (-7, 0),
        (None, 1),
        (8, None),
        (99, 1),
    ]
    model = ToxicityModel.fit(
        docs_df, session.createDataFrame(labels, LABEL_SCHEMA), bytes_per_class=1000
    )
    rows = collect_rows(model.score(docs_df))
    scores = {row["doc_id"]: row["toxicity"] for row in rows}
    assert len(rows) == len(edge_case_rows()) and preserves_extra_columns(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] and scores[4] == scores[5]


def test_toxicity_is_near_zero_without_toxic_examples(session):
    empty_df = create_documents_df(session, [])
    model = ToxicityModel.fit(empty_df, session.createDataFrame([], LABEL_SCHEMA))
    assert collect_rows(model.score(empty_df)) == []
    scores = collect_by_doc_id(
        model.score(create_documents_df(session, [(1, INSULT)])), "toxicity"
    )
    assert scores == {1: pytest.approx(0, abs=1e-5)}


def test_held_out_documents_meet_recall_and_false_positive_targets(session):
    scored_rows = collect_rows(
        queries.toxicity_scores(session, get_dataset_dir("sf0.1"))
    )
    assert all(row["predicted"] == (0.5 <= row["score"] <= 1) for row in scored_rows)
    held_out_predictions = {
        row["doc_id"]: row["predicted"] for row in scored_rows if row["held_out"]
    }
    labels = [
        row
        for row in read_dataset_rows("labels", "sf0.1")
        if row["doc_id"] in held_out_predictions
    ]
    non_toxic_predictions = [
        held_out_predictions[row["doc_id"]] for row in labels if not row["toxic"]
    ]
    toxic_predictions = [
        held_out_predictions[row["doc_id"]] for row in labels if row["toxic"]
    ]
    assert sum(toxic_predictions) >= 0.8 * len(toxic_predictions) and sum(
        non_toxic_predictions
    ) <= 0.02 * len(non_toxic_predictions)
