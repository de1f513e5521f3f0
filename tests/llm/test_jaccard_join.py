"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import queries
from gaugeline.llm.chosen_path import ChosenPathSearch
from gaugeline.llm.exact_links import ExactJaccardMatcher
from gaugeline.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from gaugeline.llm.shingles import Postings, shingle_hashes, minhash_signatures
from gaugeline.sources.folders import scratch_tables
from tests.llm.corpus import (
    create_documents_df,
    replace_words,
    preserves_extra_columns,
    connected_component_roots,
    create_edge_case_df,
    random_text,
    get_dataset_dir,
    read_dataset_rows,
    collect_rows,
    tokenize_words,
)


def shingles(text):
    words = tokenize_words((text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5)))) or {
        tuple(words) or text or ""
    }


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def brute_force_classes(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        pair
        for pair in candidate_pairs
        if jaccard_similarity(shingle_sets[pair[0]], shingle_sets[pair[1]]) >= 0.8
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (node, root, degrees[node])
        for node, root in connected_component_roots(shingle_sets, edges).items()
    )


def collect_sorted_classes(classes_df):
    return sorted(
        (row["doc_id"], row["class_id"], row["n_links"])
        for row in collect_rows(classes_df)
    )


def test_similarities_are_exact():
    base = random_text("base", 60)
    texts = [
        base,
        base + " " + base,
        "",
        "A b",
        "a, B!",
        *(replace_words(base, position) for position in range(20)),
    ]
    expected = [
        [jaccard_similarity(shingles(left), shingles(right)) for left in texts]
        for right in texts
    ]
    np.testing.assert_array_equal(Postings(pa.array(texts), 5).similarities(), expected)


def test_more_runs_increase_recall_at_threshold():
    full_texts = [random_text(seed, 104) for seed in range(300)]
    texts = full_texts + [" ".join(text.split()[:84]) for text in full_texts]
    signatures = minhash_signatures(*shingle_hashes(pa.array(texts)))

    def measure_recall(runs):
        paths = ChosenPathSearch().first_paths(signatures, runs).to_pylist()
        assert not set(paths[0]) & set(paths[1])
        return np.mean(
            [bool(set(paths[row]) & set(paths[row + 300])) for row in range(300)]
        )

    assert (
        ChosenPathSearch(recall=0.5).runs()
        < ChosenPathSearch().runs()
        < ChosenPathSearch(recall=0.999).runs()
    )
    assert measure_recall(1) < 0.9 and measure_recall(ChosenPathSearch().runs()) >= 0.99


def test_recorded_documents_match_brute_force(session):
    texts = {row["doc_id"]: row["text"] for row in read_dataset_rows("documents")}
    assert collect_sorted_classes(
        queries.near_duplicate_classes(session, get_dataset_dir())
    ) == brute_force_classes(texts)


def test_oversized_buckets_and_large_groups_match_brute_force(session):
    base = random_text("base", 150)
    template = random_text("template", 60)
    story_words = random_text("story", 200).split()
    texts = [base] * 25
    texts += [replace_words(base, position) for position in range(60)]
    texts += [
        replace_words(base, position, position + 40, position + 80)
        for position in range(30)
    ]
    texts += [f"{template} {random_text(seed, 25)}" for seed in range(40)]
    texts += [
        replace_words(f"{template} {random_text(seed, 25)}", 70) for seed in range(10)
    ]
    texts += [" ".join(story_words[start : start + 100]) for start in range(0, 100, 8)]
    session.conf.set("spark.gaugeline.broadcastBytes", "0")
    docs_df = create_documents_df(session, enumerate(texts))
    classes_df = cluster_near_duplicates(
        docs_df, ChosenPathSearch(bucket_sets=8), part_sets=12
    )
    assert collect_sorted_classes(classes_df) == brute_force_classes(
        dict(enumerate(texts))
    )


def test_links_highly_similar_group_without_pairwise_comparison(session):
    base = random_text("base", 200)
    docs_df = create_documents_df(
        session, [(position, replace_words(base, position)) for position in range(100)]
    )
    members_df = docs_df.selectExpr(
        "doc_id AS id", "0L AS group", "2L AS copies", "196L AS shingles"
    )
    with scratch_tables(session) as materialize:
        rows = collect_rows(
            ExactJaccardMatcher(0.8, 5, part_sets=10).among(
                members_df, docs_df, materialize
            )
        )
    assert sorted(tuple(row.values()) for row in rows) == [
        (doc_id, 0, 198) for doc_id in range(100)
    ]


def test_keeps_one_edge_case_row_per_duplicate_class(session):
    rows = collect_rows(drop_near_duplicates(create_edge_case_df(session, "class_id")))
    assert Counter(row["doc_id"] for row in rows) == Counter([1, 3, 4, 6, None, -7, 8])
    assert preserves_extra_columns(rows)


def test_empty_input_produces_no_classes(session):
    assert (
        collect_sorted_classes(
            cluster_near_duplicates(create_documents_df(session, []))
        )
        == []
    )


def test_rejects_invalid_recall():
    with pytest.raises(ValueError):
        ChosenPathSearch(recall=1.0)
