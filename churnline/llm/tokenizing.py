"""Tokenize batches of texts, caching token ids so each distinct word is encoded only once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from churnline.llm.batches import sizes_to_offsets, concat_ranges, utf8_bytes

ID_TYPE = np.dtype("<u4")

# The cache is cleared when its words exceed this size.
_MEMORY_BYTES = 24 << 20
_WORDS_PER_CALL = 32
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer always starts a token at a space that is followed by a visible
    character, so the words between such spaces can be encoded independently and cached. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._visible = np.arange(256) > 0x20
        self._visible[list(_SPACE_LEAD_BYTES)] = False
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._visible[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_words:
            return self._encode_whole(texts)
        data, offsets = utf8_bytes(texts)
        is_word_start = self._word_starts(data)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _cut(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(word_offsets, offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == 0x20)
        is_word_start[space_indices] = self._visible[data[space_indices + 1]]
        return is_word_start

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, adding any that are missing."""
        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        positions = pc.index_in(self._words, words)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._remember(words.take(cache_misses))
        return cache_indices

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache words, concatenating them to save calls and splitting by byte length."""
        data, offsets = utf8_bytes(words)
        joins_previous = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(_cut(data, offsets[~joins_previous]))
        ends = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        # Encode one text at a time so the tokenizer uses only this task's core.
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
