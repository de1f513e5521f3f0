"""Tests that sequence packing preserves every document's token IDs with little padding."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import queries
from gaugeline.llm.packing import Packer, Piece, pack_documents, build_padded_sequences
from gaugeline.llm.tokens import Encoder
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_df,
    edge_case_rows,
    random_text,
    get_dataset_dir,
    read_dataset_rows,
    collect_rows,
)

TEXT_FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    ".",
    ",",
    "7",
    "é",
    "à",
    "🙂",
    "\0",
]
TEXT_FRAGMENTS += [" ", "\u0085", " ", "　", "\x1c", "<|endoftext|>"]


@cache
def encoder(name=queries.TOKENIZER_FILENAME):
    return Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))


def encode_token_ids(text, name=queries.TOKENIZER_FILENAME):
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(rows):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (
            row["offset"] == sequence_lengths[row["sequence_id"]] and row["length"] > 0
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    return sorted(sequence_lengths.values())


def packed_lengths(packer, lengths):
    pieces = (
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        ([piece.length for piece in window], is_leftover)
        for window, is_leftover in packer.windows(pieces)
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    actual = [
        ids.tolist() for ids in encoder(name).encode(pa.array(texts, pa.string()))
    ]
    assert actual == [encode_token_ids(text, name) for text in texts]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(length=10, open_windows=2, max_padding=10)
    assert packed_lengths(packer, [5, 7, 2, 6, 4, 23]) == [
        ([7, 2], False),
        ([6, 4], False),
        ([10], False),
        ([10], False),
        ([5, 3], True),
    ]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    packer = Packer(length=10, open_windows=1, max_padding=1)
    assert packed_lengths(packer, [6, 7, 6, 5]) == [
        ([6, 4], False),
        ([3, 6], False),
        ([5], True),
    ]


def test_merges_leftover_windows_across_partitions(session):
    texts = [random_text(row, row % 17) for row in range(150)]
    docs_df = create_documents_df(session, enumerate(texts), partitions=3)
    pieces_df = pack_documents(
        docs_df, queries.resolve_tokenizer_path(), 1, Packer(64, 4, 2), merged_windows=8
    )
    rows = collect_rows(pieces_df)
    assert 62 <= get_sequence_lengths(rows)[1] and get_sequence_lengths(rows)[-1] == 64
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(build_padded_sequences(pieces_df, 64, 9))
    }
    assert {len(ids) for ids in sequences.values()} == {4 * 64}
    reconstructed_ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["start"]):
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")[row["offset"] :][
            : row["length"]
        ]
        reconstructed_ids[row["doc_id"]] += ids.tolist()
    assert reconstructed_ids == {
        doc_id: [*encode_token_ids(text), 1] for doc_id, text in enumerate(texts)
    }


def test_packs_all_edge_case_rows(session):
    rows = collect_rows(
        pack_documents(
            create_edge_case_df(session, "ids"), queries.resolve_tokenizer_path(), 1
        )
    )
    packed_counts = Counter()
    expected_counts = Counter()
    for row in rows:
        packed_counts[row["doc_id"]] += row["length"]
    for doc_id, text in edge_case_rows():
        expected_counts[doc_id] += len(encode_token_ids(text)) + 1
    assert packed_counts == expected_counts and get_sequence_lengths(rows)[-1] == 2048


def test_empty_input_returns_no_pieces(session):
    assert (
        collect_rows(
            pack_documents(
                create_documents_df(session, []), queries.resolve_tokenizer_path(), 1
            )
        )
        == []
    )


def test_packing_preserves_all_tokens_in_dataset(session):
    rows = collect_rows(queries.packed_pieces(session, get_dataset_dir("sf0.001")))
    doc_rows = read_dataset_rows("documents", "sf0.001")
    token_ids_by_doc = {
        row["doc_id"]: np.array([*encode_token_ids(row["text"]), 1], "<u4")
        for row in doc_rows
    }
    packed_counts = Counter()
    for row in sorted(rows, key=lambda row: row["start"]):
        token_ids = token_ids_by_doc[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            packed_counts[row["doc_id"]],
            len(token_ids),
        )
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] :][: row["length"]]
        )
        packed_counts[row["doc_id"]] += row["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        2048 - 16 <= get_sequence_lengths(rows)[1]
        and get_sequence_lengths(rows)[-1] <= 2048
    )
