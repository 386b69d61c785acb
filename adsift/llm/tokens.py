"""Batch tokenization with a cache, so that each frequent word is encoded only once per worker.

Columns store token ids *packed*, as a binary value of little-endian unsigned 32-bit integers. This passes between
Spark and Python without conversion, and can be read with ``numpy.frombuffer(value, TOKEN_ID_DTYPE)``.
"""

import os
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adsift.llm.batches import (
    WorkerCachedFunction,
    binary_array_from_offsets,
    string_array_from_offsets,
    flatten_bytes,
    to_python_strings,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maximum total size of the chunks cached per worker: about 700,000 words, or 25 MB including their token ids.
_CACHED_BYTES = 8 << 20

_WORDS_PER_TEXT = 100

# Covers every type of chunk boundary, to check that chunked and whole-text encoding agree.
_PROBE_TEXT = (
    "One two,  three.\nIt's 3.14, x1 \t é è\r\n\n (ΟΔΟΣ) 中文 e\u0301 \u0301a... end. "
)

_BYTE_VALUES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTE_VALUES, list(b" \n"))
_IS_PUNCTUATION = np.isin(_BYTE_VALUES, list(b".,!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class ChunkEncoder:
    """Encode texts chunk by chunk, caching the results of an expensive encoding function.

    A chunk ends where whitespace follows a visible character, or punctuation follows a letter or digit. Common
    pre-tokenizers never merge across these boundaries, so the ids match those from encoding the whole text.
    """

    def __init__(self, encode_chunks: Callable[[pa.StringArray], pa.BinaryArray]):
        self._encode_chunks = encode_chunks
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        data, text_offsets = flatten_bytes(texts)
        chunk_starts = _find_chunk_starts(data, text_offsets)
        chunks = string_array_from_offsets(data, chunk_starts).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return binary_array_from_offsets(
            ids, id_offsets[np.searchsorted(chunk_starts, text_offsets[:-1])]
        )

    def _ids_of(self, chunks: pa.StringArray) -> pa.BinaryArray:
        chunk_idx = pc.index_in(self._known, chunks)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[chunk_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_idx.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        cached_chunks = pa.concat_arrays(
            [self._known, new_chunks := chunks.take(cache_misses)]
        )
        cached_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(new_chunks)]
        )
        # Frequent chunks tend to appear early, so evict the newest entries first.
        _, offsets = flatten_bytes(cached_chunks)
        num_retained = (
            len(cached_chunks)
            if offsets[-1] <= _CACHED_BYTES
            else np.searchsorted(offsets, 0.8 * _CACHED_BYTES) - 1
        )
        self._known, self._known_ids = (
            cached_chunks[:num_retained],
            cached_ids[:num_retained],
        )
        return cached_ids.take(cache_idx)


def pack_ids(id_lists: Iterable[list[int]]) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value."""
    id_lists = list(id_lists)
    starts = np.cumsum([0, *map(len, id_lists)])[:-1]
    return binary_array_from_offsets(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE).view(np.uint8),
        starts * TOKEN_ID_DTYPE.itemsize,
    )


def _find_chunk_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    delimiter_idx = np.flatnonzero((_IS_WHITESPACE | _IS_PUNCTUATION)[data[3:]]) + 3
    delimiter, prev_byte, two_byte_lead, three_byte_lead = (
        data[delimiter_idx - lag] for lag in range(4)
    )
    # No whitespace character starts with these UTF-8 lead bytes.
    follows_visible = (
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((two_byte_lead >= 0xC3) & (two_byte_lead <= 0xDF))
        | ((three_byte_lead >= 0xE4) & (three_byte_lead <= 0xED))
        | (three_byte_lead == 0xE0)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[delimiter_idx] = np.where(
        _IS_WHITESPACE[delimiter], follows_visible, _IS_ALPHANUMERIC[prev_byte]
    )
    is_start[text_offsets] = True
    return np.flatnonzero(is_start[:-1])


class DocumentTokenizer:
    """Tokenize batches of texts using a ``tokenizers`` JSON file, appending ``end_id`` to each text's ids.

    Only the driver reads the file. Special tokens are not added, and any that appear in a text are encoded as
    ordinary text. Tokenizers that depend on context across words are given whole texts instead of chunks.
    """

    def __init__(self, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer_json = tokenizer.to_str()
        self.id_count = max(tokenizer.get_vocab_size(), end_id + 1)
        self._end_id = end_id
        self._encode = WorkerCachedFunction(
            lambda: _build_tokenizers_encoder(tokenizer_json)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of the text boundaries."""
        packed, offsets = flatten_bytes(self._encode(texts))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            packed.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


def _build_tokenizers_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], pa.BinaryArray]:
    # Spark allocates one core per task, but the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    chunk_encoder = ChunkEncoder(partial(_encode_chunks, tokenizer))
    text_encoder = partial(_encode_batch, tokenizer)
    return (
        chunk_encoder
        if chunk_encoder(pa.array([_PROBE_TEXT]))
        == text_encoder(pa.array([_PROBE_TEXT]))
        else text_encoder
    )


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    return pack_ids(
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            to_python_strings(texts), add_special_tokens=False
        )
    )


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.StringArray) -> pa.BinaryArray:
    """Encode words concatenated and split the ids by offset, as the per-text overhead costs as much as a word."""
    is_word = pc.match_substring_regex(chunks, r"^[ \n]\pL+$").to_numpy(
        zero_copy_only=False
    )
    words = chunks.filter(is_word)
    non_words = chunks.filter(~is_word)
    text = flatten_bytes(words)[0].tobytes().decode()
    word_starts = np.append(0, np.cumsum(pc.utf8_length(words)))
    ids, token_ends = [], [np.empty(0, int)]
    for start, end in pairwise([*word_starts[:-1:_WORDS_PER_TEXT], len(text)]):
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        ids += encoding.ids
        token_ends.append(
            start + np.fromiter(map(itemgetter(1), encoding.offsets), int)
        )
    first_token_idx = np.searchsorted(
        np.concatenate(token_ends), word_starts[:-1], side="right"
    )
    word_ids = binary_array_from_offsets(
        np.array(ids, TOKEN_ID_DTYPE).view(np.uint8),
        first_token_idx * TOKEN_ID_DTYPE.itemsize,
    )
    original_order = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return pa.concat_arrays([word_ids, _encode_batch(tokenizer, non_words)]).take(
        original_order
    )
