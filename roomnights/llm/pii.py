"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger scans each text in full for what they miss:
national-format phone numbers, obfuscated addresses, IPv6, and numbers not clearly delimited from adjacent ones.
The tagger has only a few thousand weights and is serialised with the task closure; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    left,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from roomnights.llm.batches import Batches, map_batches, slice_by_text_size
from roomnights.llm.corpus import sample_by_hash, select_id_and_text, text_or_empty
from roomnights.llm.pii_examples import generate_synthetic_examples
from roomnights.llm.pii_patterns import KINDS, is_plausible, find_pattern_spans
from roomnights.llm.span_tagger import Example, Span, SpanTagger

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_SLICE_BYTES = 8 << 20
_EXCERPT_LENGTH = 80


def train_pii_tagger(
    documents: DataFrame, annotated: Sequence[Example] = (), n_examples: int = 6000
) -> SpanTagger:
    """Train a tagger on ``n_examples`` synthetic examples plus any ``annotated`` ones, which may add new kinds.

    Context words for the synthetic spans come from short excerpts of at most ``n_examples`` documents. Sampling is
    hash-based, so training is deterministic for a given corpus. An empty corpus is also supported.
    """
    start = (
        pmod(
            xxhash64(text_or_empty()),
            greatest(length(text_or_empty()) - _EXCERPT_LENGTH, lit(1)),
        )
        + 1
    )
    excerpts_df = documents.select(
        substring(text_or_empty(), start.cast("int"), _EXCERPT_LENGTH).alias("excerpt")
    )
    sampled_rows = sample_by_hash(excerpts_df, "excerpt", n_examples).collect()
    context_words = [
        word
        for (excerpt,) in sampled_rows
        for word in excerpt.split()
        if set(word).isdisjoint("0123456789@")
    ]
    return SpanTagger.train(
        [*generate_synthetic_examples(context_words, n_examples), *annotated]
    )


def find_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, with spans sorted by start, then ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern`` flag. All pattern
    spans are reported. A predicted span is added if it passes validation for its kind and is not fully covered by
    pattern spans, for example when the pattern matches only the part of an address after an accented letter.

    Texts are never truncated, and a null or empty text has no spans. Duplicate rows and null ids are processed
    normally, other columns are ignored, and empty input produces an empty result.
    """

    def detect_spans(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            detections = _spans(batch["text"].to_pylist(), tagger)
            spans = [
                [(*span, by_pattern) for span, by_pattern in doc_spans.items()]
                for doc_spans in detections
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            )

    schema = "doc_id long, spans array<struct<kind string, start long, end long, by_pattern boolean>>"
    return map_batches(select_id_and_text(documents), detect_spans, schema)


def redact_pii(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that ``find_pii`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. A null text stays null, and all other columns are unchanged.
    """

    def redact_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            redacted = pa.array(
                map(_redact_text, texts, _spans(texts, tagger)), batch["text"].type
            )
            yield pa.record_batch({"row": batch["row"], "text": redacted})

    # Empty the text field in the pass-through struct, preserving whether the original was null.
    passthrough_row = struct("*").withField("text", left("text", lit(0)))
    input_df = documents.select(
        passthrough_row.alias("row"), text_or_empty().alias("text")
    )
    row = col("row").withField("text", concat("row.text", "text"))
    return (
        map_batches(input_df, redact_batches, input_df.schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def _spans(texts: Sequence[str], tagger: SpanTagger) -> Iterator[dict[Span, bool]]:
    """For each text, yield a dict mapping its spans, in sorted order, to whether a pattern matched them."""
    kind_rank = {
        kind: i for i, kind in enumerate(dict.fromkeys([*KINDS, *tagger.kinds]))
    }
    for text, predicted_spans in zip(texts, tagger.find(texts), strict=True):
        spans, pattern_mask = dict.fromkeys(find_pattern_spans(text), True), np.zeros(
            len(text), bool
        )
        for span in spans:
            pattern_mask[span.start : span.end] = True
        for span in predicted_spans:
            if not pattern_mask[span.start : span.end].all() and is_plausible(
                span.kind, text[span.start : span.end]
            ):
                spans[span] = False
        yield {
            span: spans[span]
            for span in sorted(
                spans, key=lambda span: (span.start, kind_rank[span.kind])
            )
        }


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
