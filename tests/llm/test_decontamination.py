"""Tests for exact benchmark overlap detection and removal of contaminated spans or documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import decontamination, queries
from gaugeline.llm.decontamination import (
    find_contamination,
    drop_contaminated_documents,
    remove_contaminated_spans,
)
from gaugeline.llm.words import WordBatch
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    preserves_extra_columns,
    create_edge_case_df,
    edge_case_rows,
    random_text,
    get_dataset_dir,
    collect_rows,
    run_sql,
    tokenize_words,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        length = min(window_size, len(item))
        windows = [
            item[start : start + length] for start in range(len(item) - length + 1)
        ]
        for start in range(len(words) - length + 1):
            if length and words[start : start + length] in windows:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [10_000, 60])
def test_overlapping_and_short_items_match_brute_force(session, broadcast_bytes):
    rng = random.Random(1)

    def generate_text(word_count):
        separators = [" ", ", ", "\n"]
        return "".join(
            rng.choice("aAbcdé7") + rng.choice(separators) for _ in range(word_count)
        )

    items = [
        (9, generate_text(12)),
        (10, generate_text(15)),
        (9, generate_text(3)),
        (11, generate_text(2)),
        (None, generate_text(3)),
    ]
    items += [(12, None), (13, "?!"), (14, items[0][1])]
    texts = [
        generate_text(rng.randrange(60)) + items[doc_id % 4][1][: 2 * doc_id]
        for doc_id in range(40)
    ]
    actual = find_contamination(
        create_documents_df(session, enumerate(texts)),
        session.createDataFrame(items, ITEM_SCHEMA),
        window=4,
        broadcast_bytes=broadcast_bytes,
    )
    actual = {
        row["doc_id"]: (row["n_words"], row["n_hit"], row["items"])
        for row in collect_rows(actual)
    }
    assert actual == {
        doc_id: brute_force_contamination(text, items, 4)
        for doc_id, text in enumerate(texts)
    }


def test_hash_collisions_do_not_cause_false_matches():
    class CollidingWordBatch(WordBatch):
        def hashes(self):
            return np.zeros(len(self.starts), np.uint64)

    items = pa.table({"item_id": ["1"], "text": ["red green"]})
    window_index = decontamination._build_window_index(items, 13)
    window_index["sieve"][0] = True
    window_index["windows"][2][0][:] = 0
    matches = decontamination._find_window_matches(
        CollidingWordBatch(pa.array(["blue sky, Red green"])), window_index
    )
    assert matches == [(2, 4, {"1"})]


def test_drops_documents_at_five_percent_overlap_or_removes_spans(session):
    item = random_text("item", 13)
    prefix = random_text("before", 100)
    suffix = random_text("after", 147)
    texts = [
        f"{prefix} {item}. {suffix}",
        f"{prefix} {item}. {suffix} more",
        prefix,
        None,
    ]
    contamination_df = find_contamination(
        create_documents_df(session, enumerate(texts)),
        session.createDataFrame([(1, item)], ITEM_SCHEMA),
    )
    assert collect_by_doc_id(
        drop_contaminated_documents(contamination_df), "n_hit"
    ) == {1: 13, 2: 0, 3: 0}
    assert collect_by_doc_id(remove_contaminated_spans(contamination_df), "text") == {
        doc_id: text and text.replace(item, "") for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("broadcast_bytes", [10_000, 60])
def test_returns_one_result_per_edge_case_row(session, broadcast_bytes):
    benchmark_df = session.createDataFrame(
        [(1, random_text("repeated", 12))], ITEM_SCHEMA
    )
    docs_df = create_edge_case_df(session, "Spans", "n_hit")
    rows = collect_rows(
        find_contamination(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes)
    )
    assert len(rows) == len(edge_case_rows()) and preserves_extra_columns(rows)
    assert all(row["n_words"] == len(tokenize_words(row["text"])) for row in rows)
    assert [row["doc_id"] for row in rows if row["contaminated"]] == [6, 6]


def test_empty_inputs_produce_no_contamination(session):
    benchmark_df = session.createDataFrame([], ITEM_SCHEMA)
    assert collect_by_doc_id(
        find_contamination(create_documents_df(session, [(1, "a")]), benchmark_df),
        "n_hit",
    ) == {1: 0}
    assert (
        collect_rows(find_contamination(create_documents_df(session, []), benchmark_df))
        == []
    )


def test_recorded_documents_match_sql(session):
    expected = run_sql(
        queries.BENCHMARK_OVERLAP_SQL, get_dataset_dir(), "documents", "benchmark"
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(session, get_dataset_dir()), expected)
