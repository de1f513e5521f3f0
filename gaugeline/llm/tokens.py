"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from gaugeline.llm.arrays import counts_to_offsets, concat_ranges
from gaugeline.llm.words import slice_by_bytes, utf8_bytes

_CHUNKS_PER_TEXT = 128
# Limit the input per call: the tokenizer uses about 100 bytes of memory per token.
_BYTES_PER_CALL = 2**16
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without special tokens or truncation.

    A byte-level BPE tokenizer never merges across a word boundary. For these tokenizers, texts are
    split into chunks at word boundaries and each distinct chunk in a batch is encoded only once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._token_bytes = _token_bytes(self.tokenizer)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids as a uint32 array, which is empty for a null text."""
        if self._token_bytes is None:
            return (
                np.array(ids, "<u4") for ids in self._encode_whole(texts.fill_null(""))
            )
        return self._encode_by_chunks(texts)

    def _encode_whole(self, texts: pa.Array) -> Iterator[list[int]]:
        for batch in slice_by_bytes(texts, _BYTES_PER_CALL):
            batch_texts = texts[batch].to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_by_chunks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks, text_offsets = [], []
        for batch in slice_by_bytes(texts):
            data, offsets = utf8_bytes(texts[batch])
            is_boundary = _word_boundary_mask(data)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            chunks.append(_to_string_array(data, boundaries))
            text_offsets.append(np.searchsorted(boundaries, offsets))
        dict_encoded = pa.chunked_array(
            [*chunks, [""]], pa.string()
        ).dictionary_encode()
        chunks.clear()
        # Arrow's pool would otherwise retain the freed memory while the tokenizer allocates more.
        pa.default_memory_pool().release_unused()
        chunk_tokens, token_offsets = self._encode_distinct(
            dict_encoded.chunk(0).dictionary
        )
        lengths = np.diff(token_offsets)
        indices = pa.chunked_array([batch.indices for batch in dict_encoded.chunks])
        for offsets in text_offsets:
            batch, indices = indices[: offsets[-1]].to_numpy(), indices[offsets[-1] :]
            ids = chunk_tokens[concat_ranges(token_offsets[batch], lengths[batch])]
            yield from np.split(ids, counts_to_offsets(lengths[batch])[offsets[1:-1]])

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the offset of each chunk.

        Adjacent chunks that meet at a word boundary are encoded together, then split by byte length.
        """
        data, offsets = utf8_bytes(chunks)
        is_split = ~_word_boundary_mask(data)[offsets]
        is_split[::_CHUNKS_PER_TEXT] = True
        encoded = self._encode_whole(_to_string_array(data, offsets[is_split]))
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over byte offsets 0 to ``len(data)``."""
    prev_byte, next_byte = data[:-1], data[1:]
    starts_space = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    non_ascii = np.flatnonzero(starts_space & (prev_byte >= 0x80))
    starts_space[non_ascii[np.isin(data[non_ascii - 1], _UNICODE_SPACE_BYTES)]] = False
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = starts_space | (
        after_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    return mask


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(token.content.isascii() for token in added_tokens)
        and all(set(token.content).isdisjoint(" \n.,") for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes
