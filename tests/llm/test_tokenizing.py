from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomnights.llm.batches import slice_by_text_size, rebatch_by_key
from roomnights.llm.tokenizing import (
    WordCache,
    WordEncoder,
    load_encoder,
    resolve_tokenizer_path,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "The",
]
TEXT_FRAGMENTS += [
    "é",
    "́",
    "Σ",
    "中",
    "😀",
    "12",
    "!",
    "\x00",
    "▁",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "k" * 30,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


def as_lists(tokens):
    return [ids.tolist() for ids in np.split(tokens.ids, tokens.bounds[1:-1])]


@cache
def encoders(name):
    return load_encoder(
        Path(resolve_tokenizer_path(name)).read_bytes()
    ), Tokenizer.from_file(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert as_lists(encoder(pa.array(texts))) == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    def encode_as_lengths(texts):
        return [[len(text)] for text in texts]

    assert as_lists(
        WordEncoder(encode_as_lengths, encode_as_lengths)(pa.array(["two words", ""]))
    ) == [[9], [0]]


def test_small_word_cache_handles_collisions_and_resets():
    words = [f"w{n}" * (1 + n % 9) for n in range(40)] + ["", "\x00"]
    word_cache = WordCache(
        lambda batch: [list(word.encode()) for word in batch], slots=8, max_ids=200
    )
    for start in [*range(len(words))] * 2:
        batch = words[start : start + 7]
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in word_cache.look_up(pa.array(batch)).to_pylist()
        ]
        assert actual == [list(word.encode()) for word in batch]


def test_batches_are_sliced_by_size_and_regrouped_by_key():
    batch = pa.record_batch({"text": ["aa", "aa", "b" * 9, "", "", "c"]})
    assert [
        len(chunk) for chunk in slice_by_text_size([batch, batch[:0]], max_bytes=4)
    ] == [2, 1, 3]
    chunks = [batch[:1], batch[1:3], batch[:0], batch[3:4], batch[4:]]
    assert [len(group) for group in rebatch_by_key(chunks, "text")] == [2, 1, 2, 1]
