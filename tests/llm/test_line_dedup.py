"""Tests for fuzzy line deduplication, validated against a reference edit distance."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import queries
from gaugeline.llm.arrays import mix64
from gaugeline.llm.edit_distance import are_similar, edit_distance
from gaugeline.llm.line_dedup import (
    LineMatchConfig,
    deduplicate_lines,
    drop_emptied_documents,
)
from gaugeline.llm.simhash import (
    block_masks,
    find_close_pairs_in_buckets,
    find_close_pairs,
    hamming_distances,
    simhash_fingerprints,
)
from gaugeline.llm.words import WordBatch
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    preserves_extra_columns,
    connected_component_roots,
    create_edge_case_df,
    edge_case_rows,
    random_text,
    get_dataset_dir,
    read_dataset_rows,
    collect_rows,
    tokenize_words,
)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("abé ", max_size=size) for size in (30, 9, 9)]), max_size=5
    )
)
def test_edit_distance_and_similarity_match_reference(segments):
    first, second = (
        "".join(parts[0] + parts[side] for parts in segments) for side in (1, 2)
    )
    distance = reference_edit_distance(first, second)
    assert edit_distance(first, second) == distance
    assert are_similar(first, second, 0.8) == (
        5 * distance <= max(len(first), len(second))
    )


@pytest.mark.parametrize("size, shared", [(20, 19), (21, 10), (600, 570), (40, 0)])
def test_simhash_hamming_distance_approximates_angular_distance(size, shared):
    base_elements = np.arange(200, dtype=np.uint64)[:, None] * 10_000 + np.arange(
        size, dtype=np.uint64
    )
    hash_sets = (mix64((base_elements + shift).ravel()) for shift in (0, size - shared))
    first, second = (
        simhash_fingerprints(hashes, np.full(200, size)) for hashes in hash_sets
    )
    expected = 128 * np.arccos(shared / size) / np.pi
    assert hamming_distances(first, second).mean() == pytest.approx(expected, abs=1.5)


def test_close_fingerprints_are_connected_in_small_and_large_buckets():
    rng = np.random.default_rng(0)
    buckets = rng.integers(8, size=300).clip(max=4)
    fingerprints = rng.integers(64, size=(300, 2))
    expected_pairs = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if buckets[i] == buckets[j]
        and hamming_distances(fingerprints[[i]], fingerprints[j]) <= 1
    ]
    actual_pairs = zip(*find_close_pairs_in_buckets(buckets, fingerprints, 1))
    assert connected_component_roots(
        range(300), actual_pairs
    ) == connected_component_roots(range(300), expected_pairs)


@pytest.mark.parametrize("copies", [0, 200])
def test_large_bucket_connects_all_close_pairs(copies):
    rng = np.random.default_rng(0)
    bits = rng.random((300, 128)) < 0.5
    perturbed_bits = bits[[*range(300), *[0] * copies]]
    flip_counts = np.append(np.full(300, 20), np.full(copies, 5))[:, None]
    perturbed_bits ^= rng.random(perturbed_bits.shape).argsort(axis=1) < flip_counts
    fingerprints = np.packbits(np.concatenate([bits, perturbed_bits]), axis=1).view(
        np.int64
    )
    pairs = zip(
        *find_close_pairs_in_buckets(np.zeros(len(fingerprints)), fingerprints, 20)
    )
    expected = dict(enumerate([*range(300), *range(300), *[0] * copies]))
    assert connected_component_roots(range(len(fingerprints)), pairs) == expected


def test_one_matching_block_is_enough_to_remove_near_duplicate_lines(session):
    originals = [random_text(row, 40) for row in range(400)]
    near_duplicates = [replace_words(line, 5, 15, 25) for line in originals]
    words = WordBatch(pa.array(originals + near_duplicates))
    first, second = np.split(simhash_fingerprints(words.hashes(), words.counts), 2)
    block_differs = ((first ^ second)[:, None] & block_masks(8, range(3, 5))).any(
        axis=2
    )
    expected_ids = np.flatnonzero(
        ~block_differs.all(axis=1) & (hamming_distances(first, second) <= 20)
    )
    deduplicated_df = deduplicate_lines(
        create_documents_df(session, enumerate(originals + near_duplicates))
    )
    removed_ids = {
        doc_id - 400
        for doc_id, lines in collect_by_doc_id(deduplicated_df, "removed_lines").items()
        if lines
    }
    assert len(expected_ids) > 200 and removed_ids == set(expected_ids.tolist())


@pytest.mark.parametrize("blocks", [3, 8])
def test_fingerprints_are_always_paired_when_distance_is_below_block_count(blocks):
    rng = np.random.default_rng(0)
    bits = rng.random((500, 128)) < 0.5
    flip_mask = rng.random(bits.shape).argsort(axis=1) < blocks - 1
    fingerprints = np.packbits(np.concatenate([bits, bits ^ flip_mask]), axis=1).view(
        np.int64
    )
    pairs = zip(*find_close_pairs(fingerprints, block_masks(blocks, range(1)), 20))
    assert set(map(frozenset, pairs)) == {
        frozenset((row, row + 500)) for row in range(500)
    }


@pytest.mark.parametrize("part_lines, broadcast_bytes", [(100_000, 2**25), (5, 0)])
def test_keeps_first_occurrence_of_similar_lines(session, part_lines, broadcast_bytes):
    footer = random_text("footer", 80)
    notice = "Última visita el {} a las {}, gracias por volver"
    reordered_footer = " ".join(sorted(footer.split()))
    texts = [f"{random_text(0, 9)}\n\n{footer}\n---\n{notice.format(17, 10)}\n{footer}"]
    texts += [
        f"{replace_words(footer, row)}\n{random_text(row, 9)}" for row in range(1, 50)
    ]
    texts += [f"{notice.format(28, 23).upper()}!\n---", reordered_footer]
    session.conf.set("spark.gaugeline.broadcastBytes", str(broadcast_bytes))
    docs_df = create_documents_df(session, enumerate(texts))
    actual = collect_by_doc_id(
        deduplicate_lines(docs_df, LineMatchConfig(part_lines=part_lines)), "text"
    )
    expected = {
        0: texts[0].removesuffix(f"\n{footer}"),
        50: "---",
        51: reordered_footer,
    }
    assert actual == expected | {row: random_text(row, 9) for row in range(1, 50)}


def test_deduplication_handles_edge_case_rows(session):
    deduplicated_df = deduplicate_lines(create_edge_case_df(session, "Kept_Lines"))
    rows = collect_rows(deduplicated_df)
    assert len(rows) == len(edge_case_rows()) - 1 and preserves_extra_columns(rows)
    assert {row["doc_id"]: row["text"] for row in rows} == dict(edge_case_rows()) | {
        5: ""
    }
    assert set(
        collect_by_doc_id(drop_emptied_documents(deduplicated_df), "removed_lines")
    ) == set(dict(edge_case_rows())) - {5}


def test_empty_input_returns_no_rows(session):
    assert collect_rows(deduplicate_lines(create_documents_df(session, []))) == []


def test_removes_most_near_duplicates_in_dataset_without_false_positives(session):
    def extract_normalized_lines(texts):
        lines = (
            " ".join(tokenize_words(line.lower()))
            for text in texts
            for line in text.split("\n")
        )
        return [line for line in lines if line]

    input_lines = list(
        set(
            extract_normalized_lines(
                row["text"] for row in read_dataset_rows("documents", "sf0.001")
            )
        )
    )
    deduplicated_df = queries.deduplicated_texts(session, get_dataset_dir("sf0.001"))
    output_lines = extract_normalized_lines(
        collect_by_doc_id(deduplicated_df, "text").values()
    )
    assert len(output_lines) == len(set(output_lines)) and set(output_lines) <= set(
        input_lines
    )
    words_by_line = {line: set(line.split()) for line in input_lines}
    similar_pairs = [
        (first, second)
        for first, second in combinations(input_lines, 2)
        if 2 * len(words_by_line[first] & words_by_line[second])
        >= len(words_by_line[first])
        and are_similar(first, second, 0.8)
    ]
    root_by_line = connected_component_roots(input_lines, similar_pairs)
    assert {root_by_line[line] for line in output_lines} == set(root_by_line.values())
    assert (
        len(input_lines) - len(output_lines)
        >= 0.75 * (len(input_lines) - len(set(root_by_line.values())))
        > 0
    )
