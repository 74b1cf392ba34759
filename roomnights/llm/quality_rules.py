"""Rule-based quality filtering, with threshold rules compiled into a single projection of built-in functions.

Each document is evaluated independently, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roomnights.functions.binding import bind
from roomnights.llm.corpus import WHITE_SPACE, text_or_empty, remove_characters

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    au avec ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count ``per``. The rule passes if the denominator is zero."""

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return coalesce(~value.between(self.at_least, self.at_most), lit(False))


# Minimum quality requirements that apply to any language.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("repetition", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.25),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("line_length", "n_words", per="n_lines", at_least=3),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, violated rule names (``broken_rules``) and ``kept`` flag.

    Rules reference the following counts by name, all computed over the full text:

    - ``n_words`` and ``word_chars``: whitespace-delimited words, and the code points they contain
    - ``n_symbols`` and ``n_exclamations``: characters in ``SYMBOLS``, and exclamation marks
    - ``n_stop_words``: words that are in ``stop_words``, as listed or capitalised
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence

    A null text is treated as empty, so all its counts are zero. Duplicate rows and null ids are evaluated
    normally, other columns are ignored, and empty input returns an empty result.
    """

    def evaluate_rules(counts: Column) -> Column:
        return struct(
            counts.alias("counts"),
            _find_violated_rules(counts, rules).alias("broken_rules"),
        )

    return documents.select(
        "doc_id",
        bind(_compute_text_counts(stop_words), evaluate_rules).alias("verdict"),
    ).select(
        "doc_id",
        "verdict.counts.*",
        "verdict.broken_rules",
        (size("verdict.broken_rules") == 0).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, preserving all input columns regardless of name."""
    return documents.filter(
        bind(
            _compute_text_counts(stop_words),
            lambda counts: size(_find_violated_rules(counts, rules)) == 0,
        )
    )


def _find_violated_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    names = [when(rule.is_broken(counts), rule.name) for rule in rules]
    return F.filter(array(*names).cast("array<string>"), lambda name: name.isNotNull())


def _compute_text_counts(stop_words: Sequence[str]) -> Column:
    text = text_or_empty()
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def count_occurrences(characters: str) -> Column:
        return octet_length(text) - octet_length(remove_characters(text, characters))

    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(remove_characters(text, WHITE_SPACE)),
            "n_symbols": count_occurrences(SYMBOLS),
            "n_exclamations": count_occurrences("!"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    normalised_text = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")),
        WHITE_SPACE.lstrip(" "),
        text,
    )
    all_words = array_remove(split(normalised_text, " "), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    return bind(
        all_words,
        lambda words: bind(
            non_blank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, found by sorting. The sort is skipped if all window hashes are distinct."""

    def build_window_struct(window: Column, start: Column) -> Column:
        return struct(concat_ws(" ", window).alias("text"), start.alias("start"))

    word_hashes = transform(words, lambda word: xxhash64(word))
    window_hashes = bind(
        word_hashes,
        lambda hashes: _map_sliding_windows(hashes, lambda window, _: xxhash64(window)),
    )
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = bind(
        sort_array(_map_sliding_windows(words, build_window_struct)),
        _find_repeated_window_starts,
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(window_hashes)) == n_windows, 0)
        .otherwise(bind(starts, _count_covered_words))
    )


def _map_sliding_windows(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    starts = sequence(lit(1), size(items) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: func(F.slice(items, start, REPEAT_WINDOW), start)
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            get(windows, index - 1)["text"], get(windows, index + 1)["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the next start to avoid double counting."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
