"""Sequence packing for training data using bounded-space best fit (Csirik and Johnson, 2001).

Each partition streams its documents through a fixed number of open windows (bins). A piece goes
into the window where it leaves the least free space; if it fits in none, the fullest window is
emitted. Windows still open at the end are merged across partitions, and only these are shuffled.

A null or empty text becomes a document containing only the end token. Every row is packed
regardless of its id, including duplicates, and long texts are split into as many pieces as needed.
Other columns are ignored, and an empty input gives no pieces.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from gaugeline.llm.documents import arrow_schema
from gaugeline.llm.memory import release_memory
from gaugeline.llm.tokens import Encoder
from gaugeline.llm.words import slice_by_bytes
from gaugeline.session import materialise

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
MAX_PADDING = 16
MERGED_WINDOWS = 512
PIECE_SCHEMA = (
    "doc_id long, start long, doc_tokens long, ids binary, length long, "
    "sequence_id long, offset long, open boolean"
)
_ID_BYTES = 4
_BATCH_BYTES = 32 * 2**20
_ROWS_PER_BATCH = 2048
# Sequence id layout, from low to high bits: counter, packer id, merge level.
_COUNTER_BITS, _PACKER_BITS = 32, 26


class Piece(NamedTuple):
    """Consecutive token ids from one document, stored as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        """Return the slice of this piece from token ``begin`` up to, but excluding, ``end``."""
        ids = self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.start + begin, self.doc_tokens, ids)


class Packer(NamedTuple):
    """Best-fit packer with a given sequence length, number of open windows and padding limit.

    Before a window with more than ``max_padding`` free tokens is evicted, it is filled with a prefix
    of the incoming piece. Set ``max_padding`` to ``length`` to split only documents that are longer
    than a sequence.
    """

    length: int = SEQUENCE_TOKENS
    open_windows: int = OPEN_WINDOWS
    max_padding: int = MAX_PADDING

    def windows(self, documents: Iterable[Piece]) -> Iterator[tuple[list[Piece], bool]]:
        """Yield each window's pieces, and whether it was still open at the end of the input."""
        open_bins: list[tuple[int, list[Piece]]] = []
        for document in documents:
            for start in range(0, document.length, self.length):
                yield from self._place(
                    document.part(start, start + self.length), open_bins
                )
        for _, pieces in open_bins:
            yield pieces, True

    def rows(
        self, documents: Iterable[Piece], level: int, packer_id: int
    ) -> Iterator[tuple]:
        """Pack the documents and yield ``PIECE_SCHEMA`` rows for this merge level and packer id."""
        sequence_ids = count((level << _PACKER_BITS | packer_id) << _COUNTER_BITS)
        for sequence_id, (pieces, is_open) in zip(
            sequence_ids, self.windows(documents)
        ):
            offset = 0
            for piece in pieces:
                yield *piece, piece.length, sequence_id, offset, is_open
                offset += piece.length

    def _place(
        self, piece: Piece, open_bins: list
    ) -> Iterator[tuple[list[Piece], bool]]:
        at_capacity = len(open_bins) == self.open_windows
        if at_capacity and open_bins[-1][0] < piece.length < self.length:
            free_space, fullest = open_bins.pop(0)
            if free_space > self.max_padding:
                fullest.append(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest, False
        best_index = bisect_left(open_bins, piece.length, key=itemgetter(0))
        free_space, pieces = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (self.length, [])
        )
        pieces.append(piece)
        if free_space == piece.length:
            yield pieces, False
        else:
            insort(open_bins, (free_space - piece.length, pieces), key=itemgetter(0))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packer: Packer = Packer(),
    merged_windows: int = MERGED_WINDOWS,
) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with ``ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. ``start`` is the piece's token
    offset in the document, and ``doc_tokens`` is the document's total token count. The tokenizer
    file only needs to exist on the driver. The result is materialised so that all readers see the
    same packing even if an executor is lost. Leftover windows are combined in a tree merge, with
    about ``merged_windows`` per task.
    """
    if min(packer.length, packer.open_windows) < 1:
        raise ValueError("packing needs a length and an open window")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = arrow_schema(PIECE_SCHEMA)
    end_token_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for chunk in slice_by_bytes(batch["text"], _BATCH_BYTES):
                encoded = encoder.encode(batch["text"][chunk])
                for doc_id, ids in zip(
                    batch["doc_id"][chunk].to_pylist(), encoded, strict=True
                ):
                    yield Piece(
                        doc_id, 0, len(ids) + 1, ids.tobytes() + end_token_bytes
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = packer.rows(
            tokenize_batches(batches), 0, TaskContext.get().partitionId()
        )
        yield from _to_record_batches(rows, schema)
        release_memory()

    texts = docs.select(col("doc_id").cast("long"), "text")
    pieces = materialise(texts.mapInArrow(pack_partition, PIECE_SCHEMA), "pieces")
    closed_pieces = []
    packer_id = shiftright("sequence_id", _COUNTER_BITS) % 2**_PACKER_BITS
    (max_packer_id,) = pieces.agg(zeroifnull(F.max(packer_id))).first()
    merge_packer = packer
    for level in count(1):
        closed_pieces.append(pieces.filter(~col("open")))
        fan_in = max(merged_windows // merge_packer.open_windows, 2)
        leftovers = pieces.filter("open").withColumn(
            "packer", floor(packer_id / fan_in)
        )
        if packer.max_padding < packer.length:
            # When pieces can be split, one open window is enough to fill every sequence.
            merge_packer = packer._replace(open_windows=1)
        pieces = materialise(
            _repack_leftovers(leftovers, merge_packer, level), "pieces"
        )
        max_packer_id //= fan_in
        if not max_packer_id:
            return reduce(DataFrame.union, closed_pieces, pieces).drop("open")


def build_padded_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its ids padded to ``length`` and its pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, length * _ID_BYTES, lit(np.array(pad_id, "<u4").tobytes()))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded_ids.alias("ids"), offsets)


def _repack_leftovers(leftovers: DataFrame, packer: Packer, level: int) -> DataFrame:
    """Repack the pieces of open windows, grouped by the ``packer`` column."""
    schema = arrow_schema(PIECE_SCHEMA)

    def repack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = map(Piece, *(group[name].to_pylist() for name in Piece._fields))
        rows = packer.rows(pieces, level, group["packer"][0].as_py())
        return pa.Table.from_batches(_to_record_batches(rows, schema), schema)

    return leftovers.groupBy("packer").applyInArrow(repack_group, PIECE_SCHEMA)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema)
