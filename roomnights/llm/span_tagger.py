"""Tag spans in texts of any length with a character-level LSTM-CRF: decode sliding windows, then resolve overlaps."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from roomnights.llm import lstm_crf
from roomnights.llm.batches import runs

_PADDING = ord("\n")
_WINDOWS_PER_BATCH = 1024
_NUM_LENGTH_BUCKETS = 4


class Span(NamedTuple):
    """A labeled range of code points with an exclusive end."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A span predicted in one window, with its score and whether the window boundary truncated it."""

    span: Span
    evidence: float
    is_cut: bool = False


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class SpanTagger:
    """A character-level span tagger. Model tag ``n`` corresponds to ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    weights: lstm_crf.Weights
    window: int = 1024
    overlap: int = 64

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        steps: int = 1400,
        hidden_size: int = 16,
        seq_len: int = 80,
        seed: int = 0,
    ) -> SpanTagger:
        """Train a tagger for the span kinds in ``examples``, using sequences of ``seq_len`` characters."""
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        if not kinds:
            raise ValueError("The examples have no span to learn from.")
        char_ids, tags = [], []
        for text, spans in examples:
            labels = np.zeros(len(text), np.uint8)
            for kind, start, end in spans:
                labels[start:end] = kinds.index(kind) + 1
            char_ids.append(
                _make_sliding_windows(
                    _encode_characters(text), seq_len, seq_len // 2, _PADDING
                )
            )
            tags.append(_make_sliding_windows(labels, seq_len, seq_len // 2, 0))
        rng = np.random.default_rng(seed)
        weights = lstm_crf.init_weights(
            len(kinds) + 1, hidden_size, embedding=7, random=rng
        )
        return cls(
            kinds,
            lstm_crf.fit(
                weights, np.concatenate(char_ids).T, np.concatenate(tags).T, steps, rng
            ),
        )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the non-overlapping spans of each text, ordered by position."""
        candidates = defaultdict(list)
        for text_idx, candidate in self._candidates(texts):
            candidates[text_idx].append(candidate)
        return [reconcile(candidates[text_idx]) for text_idx in range(len(texts))]

    def _candidates(self, texts: Sequence[str]) -> Iterator[tuple[int, Candidate]]:
        stride = self.window - self.overlap
        by_text = [
            _make_sliding_windows(
                _encode_characters(text), self.window, stride, _PADDING
            )
            for text in texts
        ]
        origins = [
            (text_idx, i * stride)
            for text_idx, chunks in enumerate(by_text)
            for i in range(len(chunks))
        ]
        windows = np.concatenate(by_text) if by_text else []
        del by_text
        remaining_lengths = np.array(
            [len(texts[text_idx]) - offset for text_idx, offset in origins]
        )
        for length, rows in _batches_by_length(remaining_lengths, self.window):
            emissions = lstm_crf.compute_emissions(
                self.weights, windows[rows, :length].T.copy()
            )
            paths = lstm_crf.viterbi_decode(emissions, self.weights["transitions"])
            for column in np.flatnonzero(paths.any(axis=0)):
                text_idx, offset = origins[rows[column]]
                remaining = len(texts[text_idx]) - offset
                for start, end in runs(paths[:remaining, column]):
                    if tag := paths[start, column]:
                        span = Span(self.kinds[tag - 1], offset + start, offset + end)
                        score = float(
                            (
                                emissions[start:end, tag, column]
                                - emissions[start:end, 0, column]
                            ).sum()
                        )
                        yield text_idx, Candidate(
                            span,
                            score,
                            start == 0 < offset or end == self.window < remaining,
                        )
            # Emissions are the largest array here, so free them before allocating the next batch.
            del emissions


def reconcile(candidates: Sequence[Candidate]) -> list[Span]:
    """Select one text's non-overlapping spans with the highest total score (weighted interval scheduling)."""
    merged = sorted(
        _merge_truncated_spans(candidates), key=lambda candidate: candidate.span.end
    )
    ends = [candidate.span.end for candidate in merged]
    best_scores = [0.0]
    for span, score, _ in merged:
        best_scores.append(
            max(best_scores[-1], best_scores[bisect_right(ends, span.start)] + score)
        )
    selected, remaining = [], len(merged)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(merged[remaining - 1].span)
            remaining = bisect_right(ends, selected[-1].start)
        else:
            remaining -= 1
    return selected[::-1]


def _merge_truncated_spans(candidates: Sequence[Candidate]) -> list[Candidate]:
    """Merge each truncated span with the overlapping span of the same kind from the next window."""
    merged: list[Candidate] = []
    for candidate in sorted(candidates):
        (kind, start, end), last = candidate.span, merged[-1] if merged else None
        if (
            last
            and last.span.kind == kind
            and start < last.span.end
            and (last.is_cut or candidate.is_cut)
        ):
            span = Span(kind, last.span.start, max(end, last.span.end))
            merged[-1] = Candidate(
                span, max(last.evidence, candidate.evidence), candidate.is_cut
            )
        else:
            merged.append(candidate)
    return merged


def _batches_by_length(
    remaining_lengths: np.ndarray, window_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, window indices)`` batches, bucketed by length to reduce padding.

    A window's bucket depends only on the remaining length of its own text, so other texts cannot affect its tags.
    """
    bucket_width = -(-window_size // _NUM_LENGTH_BUCKETS)
    lengths = np.minimum(
        (remaining_lengths // bucket_width + 1) * bucket_width, window_size
    )
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for batch in np.array_split(indices, -(-len(indices) // _WINDOWS_PER_BATCH)):
            yield length, batch


def _encode_characters(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), lstm_crf.ALPHABET - 1
    ).astype(np.uint8)


def _make_sliding_windows(
    values: np.ndarray, length: int, stride: int, pad_value: int
) -> np.ndarray:
    """Return the fewest sliding windows that cover all values, one per row."""
    n_windows = max(0, -((length - len(values)) // stride)) + 1
    padded = np.full((n_windows - 1) * stride + length, pad_value, np.uint8)
    padded[: len(values)] = values
    return np.ndarray((n_windows, length), np.uint8, padded, strides=(stride, 1))
