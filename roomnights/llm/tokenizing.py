"""Tokenize texts with a word-level cache to avoid re-encoding recently seen words."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomnights.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    kept_between_tasks,
    concat_ranges,
    mix_bits,
)

Encode = Callable[[list[str]], Sequence[Sequence[int]]]

ID_TYPE = np.dtype("<u4")

# An Encoding object is many times larger than its token ids, so limit how many are in memory at once.
_TEXTS_PER_BATCH = 2048

# Unicode whitespace, plus the metaspace marker used by some vocabularies.
_SPACES = [
    character.encode()
    for character in map(chr, range(0x3001))
    if character.isspace() or character == "▁"
]
_MAY_END_SPACE = np.isin(np.arange(256), [space[-1] for space in _SPACES])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Sample texts for detecting tokenizers whose output depends on context across word boundaries.
_PROBE_TEXTS = [
    "It's one of the 12 345 words, isn't it ? See www.example.com, e.g.,it.\nThen:\n\nstop...\n",
    " in the  end \n of a\tline ",
    "É è ΟΔΟΣ 中 文 - - a . b",
]


class TokenIds(NamedTuple):
    """Flattened token ids for a batch of texts. Text ``i`` maps to ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, id_lists: Sequence[Sequence[int]]) -> TokenIds:
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return cls(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets
        )

    def ended_with(self, end_id: int) -> TokenIds:
        return TokenIds(
            np.insert(self.ids, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )


class WordEncoder:
    """Splits texts into words, keeping leading whitespace, and concatenates their cached token ids.

    ``encode`` handles full texts and ``encode_word`` handles words within a text. Falls back to encoding full
    texts if ``encode_word`` is None or the two disagree on the probe texts.
    """

    def __init__(self, encode: Encode, encode_word: Encode | None) -> None:
        self._encode = encode
        self._cache = WordCache(encode_word) if encode_word else None
        if not np.array_equal(
            self(pa.array(_PROBE_TEXTS)).ids, TokenIds.of(encode(_PROBE_TEXTS)).ids
        ):
            self._cache = None

    def __call__(self, texts: pa.Array) -> TokenIds:
        if self._cache is None:
            return TokenIds.of(self._encode(texts.to_pylist()))
        data, text_offsets = to_bytes_and_offsets(texts)
        word_starts = _find_word_starts(data, text_offsets)
        insert_indices = np.searchsorted(word_starts, text_offsets)
        segments = to_binary_array(
            data, np.insert(word_starts, insert_indices, text_offsets)
        ).view(pa.large_string())
        segment_offsets = insert_indices + np.arange(len(insert_indices))

        # Tokenizers may treat the start of a text specially, so each first segment bypasses the cache.
        first_indices = segment_offsets[:-1]
        words = segments.dictionary_encode()
        codes = words.indices.to_numpy().copy()
        codes[first_indices] = len(words.dictionary) + np.arange(len(first_indices))
        prefix_ids = to_binary_array(
            *TokenIds.of(self._encode(segments.take(first_indices).to_pylist()))
        )
        packed, offsets = to_bytes_and_offsets(
            pa.concat_arrays([self._cache.look_up(words.dictionary), prefix_ids]).take(
                codes
            )
        )
        return TokenIds(
            packed.view(ID_TYPE), offsets[segment_offsets] // ID_TYPE.itemsize
        )


class WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words. Key bytes are compared to detect collisions."""

    _KEY_BYTES = 24

    def __init__(
        self, encode: Encode, slots: int = 1 << 21, max_ids: int = 1 << 23
    ) -> None:
        self._encode = encode
        self._keys = np.zeros((slots, self._KEY_BYTES // 8), np.uint64)
        self._spans = np.zeros((slots, 2), np.int32)
        self._ids = np.zeros(max_ids, ID_TYPE)
        self._used = 0

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding any cache misses."""
        keys, is_cacheable = self._keys_of(words)
        slots = mix_bits(
            mix_bits(mix_bits(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
        ) % np.uint64(len(self._keys))
        is_hit = is_cacheable & (self._keys[slots] == keys).all(axis=1)
        starts, lengths = self._spans[slots[is_hit]].T
        cached = to_binary_array(
            self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

        misses = np.flatnonzero(~is_hit)
        encoded = TokenIds.of(
            self._encode(words.take(misses).to_numpy(zero_copy_only=False).tolist())
        )
        self._remember(slots[misses], keys[misses], is_cacheable[misses], encoded)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, to_binary_array(*encoded)]).take(indices)

    def _keys_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and a cacheability mask. Padding with 0xFF (invalid UTF-8) distinguishes keys from empty slots."""
        data, offsets = to_bytes_and_offsets(words)
        keys = sliding_window_view(np.pad(data, (0, self._KEY_BYTES)), self._KEY_BYTES)[
            offsets[:-1]
        ]
        lengths = np.diff(offsets)
        keys[np.arange(self._KEY_BYTES) >= lengths[:, None]] = 0xFF
        return keys.view(np.uint64), lengths < self._KEY_BYTES

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        is_cacheable: np.ndarray,
        encoded: TokenIds,
    ) -> None:
        if self._used + len(encoded.ids) > len(self._ids):
            self._keys[:], self._used = 0, 0
            return
        unique_slots, first_indices = np.unique(slots[is_cacheable], return_index=True)
        selected = np.flatnonzero(is_cacheable)[first_indices]
        self._keys[unique_slots] = keys[selected]
        self._spans[unique_slots] = np.column_stack(
            [self._used + encoded.bounds[selected], np.diff(encoded.bounds)[selected]]
        )
        self._ids[self._used : self._used + len(encoded.ids)] = encoded.ids
        self._used += len(encoded.ids)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so executors do not need a local copy."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def make_batch_encoder(tokenizer: Tokenizer, threads: int = 1) -> Encode:
    """Return an encoder that adds no special tokens. The thread pool is sized once per process, on first use."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    return lambda texts: [
        encoding.ids
        for batch in batched(texts, _TEXTS_PER_BATCH)
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]


@kept_between_tasks
def load_encoder(definition: bytes) -> WordEncoder:
    """Load an encoder from a ``tokenizers`` JSON definition. Workers cache it across consecutive encoding tasks."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = make_batch_encoder(tokenizer)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    needs_context = any(
        token.rstrip or token.single_word or set(token.content) & set(" \n.,")
        for token in added_tokens
    )
    return WordEncoder(encode, None if needs_context else encode)


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split offsets within texts: a space or newline after definite non-whitespace, or . or , after a letter."""
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_start = is_whitespace | (data == ord(".")) | (data == ord(","))
    is_start[text_offsets[text_offsets < len(data)]] = False
    starts = np.flatnonzero(is_start)
    prev_bytes = data[starts - 1]
    # All two-byte UTF-8 whitespace characters start with 0xC2.
    may_follow_space = _MAY_END_SPACE[prev_bytes] & (
        (prev_bytes < 0x80) | (data[starts - 2] <= 0xC2)
    )
    return starts[
        np.where(is_whitespace[starts], ~may_follow_space, _IS_LETTER[prev_bytes])
    ]
