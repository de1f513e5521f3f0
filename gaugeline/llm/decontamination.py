"""Detect and remove benchmark contamination in training documents.

The normalized word n-grams (windows) of all benchmark items are broadcast as a hash index. Each
task scans its documents with a rolling hash and verifies every hash match against the actual
words. Documents are never shuffled.

Null and empty texts have no words and are never contaminated. Every row gets its own result,
regardless of its id. Items that share an id count as one, and an item with a null id produces
spans but is not listed in ``items``. An empty benchmark matches nothing. Output columns replace
existing columns with the same names.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gaugeline.llm.arrays import GOLDEN_GAMMA, concat_ranges
from gaugeline.llm.documents import BatchColumns, add_text_columns
from gaugeline.llm.words import WordBatch, window_hashes
from gaugeline.session import materialise
from gaugeline.sources.folders import scratch_tables

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is in a matched span.
WORDS_PER_HIT = 20
# The hash index is about five times the size of the benchmark text.
BROADCAST_TEXT_BYTES = 32 * 2**20

_SPAN_TYPE = "struct<first_word long, end_word long, first_byte long, end_byte long>"
_FINDINGS_SCHEMA = f"n_words long, spans array<{_SPAN_TYPE}>, items array<string>"
_PREFILTER_SHIFT = np.uint64(64 - 20)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``items``, ``n_hit`` and ``contaminated`` to each document.

    A window is ``window`` consecutive words of an item's ``text``, or all words of a shorter item.
    ``spans`` holds the ranges covered by matching windows, as word and UTF-8 byte offsets, and
    ``items`` the sorted ``item_id`` values that those windows come from. A benchmark with more
    text than ``broadcast_bytes`` is split into chunks, each needing one pass over the documents.
    """
    items_df = benchmark_df.select(col("item_id").cast("string"), "text")
    (total_bytes,) = items_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    if total_bytes <= broadcast_bytes:
        findings_df = _scan(docs_df, items_df, window)
    else:
        findings_df = _scan_in_chunks(
            docs_df,
            items_df.distinct(),
            window,
            math.ceil(total_bytes / broadcast_bytes),
        )
    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    is_contaminated = (col("n_hit") > 0) & (
        words_per_hit * col("n_hit") >= col("n_words")
    )
    return findings_df.withColumn("n_hit", hit_count).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated_documents(findings_df: DataFrame) -> DataFrame:
    """Filter contaminated documents out of the output of ``find_contamination``."""
    return findings_df.filter(~col("contaminated"))


def remove_contaminated_spans(findings_df: DataFrame) -> DataFrame:
    """Remove every matched span from ``text`` in the output of ``find_contamination``."""
    text_bytes = col("text").cast("binary")
    starts = array_prepend("spans.end_byte", lit(0).cast("long"))
    ends = array_append("spans.first_byte", F.length(text_bytes).cast("long"))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return findings_df.withColumn(
        "text", when(text_bytes.isNotNull(), array_join(clean_segments, ""))
    )


def _scan(docs_df: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    items_table = items_df.filter(col("text") != "").toArrow()
    broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
        _build_window_index(items_table, window)
    )
    return add_text_columns(
        docs_df, lambda texts: _findings(texts, broadcast_index.value), _FINDINGS_SCHEMA
    )


def _scan_in_chunks(
    docs_df: DataFrame, items_df: DataFrame, window: int, num_chunks: int
) -> DataFrame:
    """Scan for one chunk of the items at a time, so that no task holds two hash indexes."""
    findings_df = docs_df.drop("n_words", "spans", "items").select(
        struct("*").alias("row"),
        array().cast(f"array<{_SPAN_TYPE}>").alias("all_spans"),
        array().cast("array<string>").alias("all_items"),
    )
    with scratch_tables(docs_df.sparkSession) as checkpoint:
        for chunk in range(num_chunks):
            chunk_df = items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk
            )
            scanned_df = _scan(
                (checkpoint(findings_df) if chunk else findings_df).select(
                    "*", "row.text"
                ),
                chunk_df,
                window,
            )
            findings_df = scanned_df.select(
                "row",
                "n_words",
                concat("all_spans", "spans").alias("all_spans"),
                array_union("all_items", "items").alias("all_items"),
            )
        merged_spans = _merge_spans("all_spans").alias("spans")
        sorted_items = sort_array("all_items").alias("items")
        return materialise(
            findings_df.select("row.*", "n_words", merged_spans, sorted_items),
            "contamination",
        )


def _merge_spans(spans_col: str) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField(
            "end_byte", greatest(last.end_byte, span.end_byte)
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        overlaps_or_adjacent = span.first_word <= last.end_word
        return when(overlaps_or_adjacent, merged).otherwise(array_append(acc, span))

    return aggregate(
        sort_array(spans_col), array().cast(f"array<{_SPAN_TYPE}>"), merge_span
    )


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Index the items' windows by length, using plain arrays that an executor can unpickle.

    Each length maps to the sorted hashes and, for each hash, its item and byte range in ``text``.
    """
    words = WordBatch(items["text"].combine_chunks())
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window)
    prefilter = np.zeros(2 ** (64 - int(_PREFILTER_SHIFT)), bool)
    windows = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        has_length = lengths == length
        starts = concat_ranges(
            words.bounds[:-1][has_length], words.counts[has_length] - length + 1
        )
        keys = window_hashes(hashes, length)[starts]
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        locations = [
            words.text_of(starts),
            words.starts[starts],
            words.ends[starts + length - 1],
        ]
        windows[length] = keys, np.column_stack(locations).astype(np.int32)
        prefilter[keys >> _PREFILTER_SHIFT] = True
    ids = items["item_id"].to_pylist()
    return {"sieve": prefilter, "windows": windows, "text": words.folded, "ids": ids}


def _find_window_matches(
    words: WordBatch, index: dict
) -> list[tuple[int, int, frozenset]]:
    """Return the start word, end word and item ids of every verified window match."""
    hashes = words.hashes()
    rolling_hashes = np.zeros_like(hashes)
    matches, item_ids_by_phrase = [], {}
    for length in range(1, min(max(index["windows"], default=0), len(hashes)) + 1):
        rolling_hashes = rolling_hashes[: len(hashes) - length + 1]
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[length - 1 :]
        if length not in index["windows"]:
            continue
        keys, locations = index["windows"][length]
        starts = np.flatnonzero(
            index["sieve"][(rolling_hashes >> _PREFILTER_SHIFT).view(np.int64)]
        )
        low, high = (
            np.searchsorted(keys, rolling_hashes[starts], side)
            for side in ("left", "right")
        )
        is_candidate = (low < high) & (
            words.text_of(starts) == words.text_of(starts + length - 1)
        )
        for start, key_start, key_end in np.column_stack([starts, low, high])[
            is_candidate
        ].tolist():
            phrase = words.phrase(start, start + length)
            if phrase not in item_ids_by_phrase:
                item_ids_by_phrase[phrase] = frozenset(
                    index["ids"][item_idx]
                    for item_idx, start_byte, end_byte in locations[
                        key_start:key_end
                    ].tolist()
                    if index["text"][start_byte:end_byte].split() == phrase.split()
                )
            if item_ids_by_phrase[phrase]:
                matches.append((start, start + length, item_ids_by_phrase[phrase]))
    return sorted(matches, key=lambda match: match[:2])


def _findings(texts: pa.Array, index: dict) -> BatchColumns:
    words = WordBatch(texts)
    matches = _find_window_matches(words, index)
    match_rows = words.text_of(np.array([start for start, _, _ in matches], np.int64))
    ranges_by_row = defaultdict(list)
    item_ids_by_row = defaultdict(set)
    for row, (start, end, item_ids) in zip(match_rows.tolist(), matches):
        item_ids_by_row[row] |= item_ids
        if ranges_by_row[row] and start <= ranges_by_row[row][-1][1]:
            ranges_by_row[row][-1][1] = max(ranges_by_row[row][-1][1], end)
        else:
            ranges_by_row[row].append([start, end])

    def to_span(row: int, start: int, end: int) -> tuple[int, ...]:
        word_offset = words.bounds[row]
        byte_offset = words.byte_bounds[row]
        return (
            start - word_offset,
            end - word_offset,
            words.starts[start] - byte_offset,
            words.ends[end - 1] - byte_offset,
        )

    rows = range(len(texts))
    spans = [
        [to_span(row, *word_range) for word_range in ranges_by_row[row]] for row in rows
    ]
    return [
        words.counts,
        spans,
        [sorted(item_ids_by_row[row] - {None}) for row in rows],
    ]
