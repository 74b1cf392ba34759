import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomnights.llm import sentence_pieces
from roomnights.llm.batches import map_batches
from roomnights.llm.packing import tokenize_and_split
from roomnights.llm.tokenizing import (
    make_batch_encoder,
    load_encoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import create_documents_df, generate_text


def run_on_workers(spark, probe):
    """Return the worker PID and ``probe`` result for each task, running enough tasks to reuse every worker."""

    def run_probe(batches):
        for _ in batches:
            yield pa.record_batch({"pid": [os.getpid()], "answer": [probe()]})

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    return map_batches(
        spark.range(num_tasks, numPartitions=num_tasks),
        run_probe,
        "pid long, answer long",
    ).collect()


@pytest.mark.parametrize(
    "encode",
    [
        lambda df: tokenize_and_split(
            df, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=64
        ),
        lambda df: sentence_pieces.encode_documents(
            df, resolve_tokenizer_path("piece_bpe_32k.model")
        ),
    ],
    ids=["packing", "sentence_pieces"],
)
def test_worker_evicts_cached_tokenizers_when_operation_changes(spark, encode):
    def count_cached_tokenizers():
        return (
            load_encoder.cache_info().currsize
            + sentence_pieces._load_codec.cache_info().currsize
        )

    assert encode(
        create_documents_df(spark, [(n, generate_text(30, seed=n)) for n in range(9)])
    ).collect()
    assert {count for _, count in run_on_workers(spark, count_cached_tokenizers)} == {0}


def test_worker_loads_tokenizer_once_across_tasks_of_same_operation(spark):
    path = Path(resolve_tokenizer_path("word_bpe_49k.json"))

    def load_and_count_cache_misses():
        misses_before = load_encoder.cache_info().misses
        load_encoder(path.read_bytes())
        return load_encoder.cache_info().misses - misses_before

    results = run_on_workers(spark, load_and_count_cache_misses)
    assert (
        sum(count for _, count in results)
        == len({pid for pid, _ in results})
        < len(results)
    )


def test_batch_encoder_limits_tokenizer_batch_size():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    batch_sizes = []

    def encode_batch_spy(texts, **kwargs):
        batch_sizes.append(len(texts))
        return tokenizer.encode_batch_fast(texts, **kwargs)

    words = [f" word{n}" for n in range(10_000)]
    encode = make_batch_encoder(SimpleNamespace(encode_batch_fast=encode_batch_spy))
    assert encode(words) == [
        tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]
    assert max(batch_sizes) <= 2048
    assert encode([]) == []
