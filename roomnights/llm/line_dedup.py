"""Deduplicate repeated runs of lines across the corpus.

Each text is split by content-defined chunking, using a rolling hash over line hashes. A boundary depends only on
the few preceding lines, so duplicate content is chunked identically wherever it appears, except at its edges. To
cover those edges, and duplicates too short to contain a chunk, every pair of adjacent lines is checked as well.
Both kinds of passage (chunks and line pairs) are first counted by hash. Only those with a duplicate hash are
shuffled and compared byte by byte.

Both stages are aggregations that return the passages to keep. Passages are never used as a join key, which avoids
skew: even one that occurs in a third of the corpus is partially aggregated to a single row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lit,
    ltrim,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roomnights.functions.binding import bind
from roomnights.llm.corpus import WHITE_SPACE, document_key, text_or_empty
from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize


def remove_repeated_chunks(
    documents: DataFrame, window: int = 2, divisor: int = 2
) -> DataFrame:
    """Deduplicate each row's ``text`` and add ``n_lines``, ``n_chunks``, ``removed_lines`` and ``removed_chunks``.

    A line is a boundary candidate when the rolling hash of the last ``window`` lines is divisible by ``divisor``.
    A chunk ends at a candidate that follows a non-candidate. The defaults give chunks of four lines on average.
    A run of identical non-blank lines is instead split at both ends and every two lines from its start.

    Among byte-identical chunks, the first occurrence in the document with the smallest id is kept; null ids sort
    last. The same applies to pairs of adjacent lines, so a duplicate of two or more lines is removed entirely,
    regardless of chunk boundaries. Single lines and whitespace-only chunks or pairs do not count as duplicates on
    their own. ``removed_lines`` counts all removed lines, and ``removed_chunks`` counts the chunks removed as
    duplicates of an earlier chunk.

    Texts are never truncated, and a null text stays null. Rows with the same id and text are treated as one
    document and all get the same result. Other columns pass through unless a result column overwrites them.
    Empty input produces an empty result.
    """
    keyed_df = documents.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    passages = _chunks_and_line_pairs(text_or_empty(), window, divisor)
    # Hide this field access from column pruning so that both joins below read the same rows and reuse one shuffle.
    row_text = bind(col("row"), lambda row: row["text"])

    def flag_duplicate_candidates(retained_df: DataFrame) -> DataFrame:
        """Return each document with ``suspects``, the indices of its removable passages not in ``retained_df``."""
        retained_indices_df = retained_df.groupBy("document").agg(
            flatten(collect_list("numbers")).alias("spared")
        )
        removable_indices = F.filter("passages", lambda passage: passage["removable"])[
            "number"
        ]
        return (
            skew_join(keyed_df, retained_indices_df, ["document"], "left")
            .withColumn("text", row_text)
            .withColumn("passages", passages)
            .withColumn(
                "suspects", array_except(removable_indices, coalesce("spared", array()))
            )
        )

    # Compute the document key in a separate step to avoid rehashing the full text for every passage.
    texts_df = documents.select(document_key().alias("document"), "text")
    removable_df = texts_df.select("document", inline(passages)).filter("removable")
    hash_counts_df = removable_df.groupBy("is_chunk", _chunk_hash(col("content"))).agg(
        *_first_occurrence_and_count()
    )
    unique_df = materialize(
        _collect_indices_by_document(hash_counts_df.filter(col("copies") == 1)),
        "unique_passages",
    )

    candidates_df = flag_duplicate_candidates(unique_df).select(
        "document", inline(_elements_at(col("passages"), col("suspects")))
    )
    first_occurrences_df = _collect_indices_by_document(
        candidates_df.groupBy("is_chunk", "content").agg(*_first_occurrence_and_count())
    )
    return _remove_flagged_passages(
        flag_duplicate_candidates(unique_df.unionByName(first_occurrences_df))
    )


def _chunks_and_line_pairs(text: Column, window: int, divisor: int) -> Column:
    """Return a text's chunks followed by its line pairs, indexed in that order. Each covers lines ``[start, end)``."""

    def build_passage(
        lines: Column, start: Column, end: Column, number: Column, is_chunk: bool
    ) -> Column:
        def to_struct(content: Column) -> Column:
            is_removable = (end - start > 1) & _has_words(content)
            position_fields = {
                "number": number,
                "is_chunk": lit(is_chunk),
                "start": start,
                "end": end,
            }
            fields = position_fields | {"content": content, "removable": is_removable}
            return struct(*[value.alias(name) for name, value in fields.items()])

        return bind(
            concat_ws("\n", _elements_at(lines, sequence(start, end - 1))), to_struct
        )

    def split_into_passages(lines: Column, ends: Column) -> Column:
        def build_chunk(end: Column, i: Column) -> Column:
            return build_passage(lines, _chunk_start(ends, i), end, i, is_chunk=True)

        def build_line_pair(_: Column, i: Column) -> Column:
            return build_passage(lines, i, i + 2, size(ends) + i, is_chunk=False)

        return concat(
            transform(ends, build_chunk),
            transform(F.slice(lines, 1, size(lines) - 1), build_line_pair),
        )

    return bind(
        split(text, "\n"),
        lambda lines: bind(
            _chunk_ends(lines, window, divisor),
            lambda ends: split_into_passages(lines, ends),
        ),
    )


def _chunk_ends(lines: Column, window: int, divisor: int) -> Column:
    """Return the exclusive end line index of each chunk."""

    def is_boundary_candidate(hashes: Column, line_index: Column) -> Column:
        """Check if ``divisor`` divides the rolling hash (Buzhash), which rotates each line's hash by its lag."""
        rotated = [
            _rotate_left(coalesce(get(hashes, line_index - lag), lit(0)), lag)
            for lag in range(window)
        ]
        return (
            pmod(
                reduce(lambda left, right: left.bitwiseXOR(right), rotated),
                lit(divisor),
            )
            == 0
        )

    def find_boundaries(hashes: Column) -> Column:
        def is_chunk_end(offset: Column) -> Column:
            return (offset == size(hashes)) | (
                is_boundary_candidate(hashes, offset - 1)
                & ~is_boundary_candidate(hashes, offset - 2)
            )

        def find_boundaries_in_run(start: Column, end: Column) -> Column:
            """Split identical lines at fixed intervals, since their rolling hash is constant and gives no boundary."""
            is_repeated = (end - start > 1) & _has_words(get(lines, start))
            fixed_boundaries = array_append(sequence(start, end, lit(2)), end)
            return when(is_repeated, fixed_boundaries).otherwise(
                F.filter(sequence(start + 1, end), is_chunk_end)
            )

        def collect_boundaries(run_ends: Column) -> Column:
            return flatten(
                transform(
                    run_ends,
                    lambda end, i: find_boundaries_in_run(
                        _chunk_start(run_ends, i), end
                    ),
                )
            )

        def is_run_end(offset: Column) -> Column:
            return ~get(lines, offset - 1).eqNullSafe(get(lines, offset))

        run_ends = F.filter(sequence(lit(1), size(lines)), is_run_end)
        return array_distinct(array_remove(bind(run_ends, collect_boundaries), 0))

    return bind(transform(lines, lambda line: xxhash64(line)), find_boundaries)


def _chunk_start(ends: Column, number: Column) -> Column:
    return coalesce(get(ends, number - 1), lit(0))


def _has_words(text: Column) -> Column:
    return ltrim(text, lit(WHITE_SPACE)) != ""


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _chunk_hash(content: Column) -> Column:
    return xxhash64(content)


def _first_occurrence_and_count() -> tuple[Column, Column]:
    return F.min(struct("document", "number")).alias("first"), count("*").alias(
        "copies"
    )


def _collect_indices_by_document(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.select("first.*")
        .groupBy("document")
        .agg(collect_list("number").alias("numbers"))
    )


def _elements_at(items: Column, indices: Column) -> Column:
    return bind(
        items,
        lambda bound_items: transform(indices, lambda number: get(bound_items, number)),
    )


def _remove_flagged_passages(flagged_df: DataFrame) -> DataFrame:
    def get_indices_to_remove(lines: Column, duplicate: Column) -> Column:
        """Return a duplicate's line indices, except a line shared with an identical earlier pair, which may be kept."""
        previous, first, second = (
            get(lines, duplicate["start"] + offset) for offset in (-1, 0, 1)
        )
        overlaps = ~duplicate["is_chunk"] & (previous == first) & (first == second)
        return sequence(
            duplicate["start"] + when(overlaps, 1).otherwise(0), duplicate["end"] - 1
        )

    def drop_duplicate_lines(lines: Column) -> Column:
        removed_indices = flatten(
            transform(
                "copies", lambda duplicate: get_indices_to_remove(lines, duplicate)
            )
        )
        return _elements_at(
            lines, array_except(sequence(lit(0), size(lines) - 1), removed_indices)
        )

    flagged_df = (
        flagged_df.withColumn("lines", split(text_or_empty(), "\n"))
        .withColumn("copies", _elements_at(col("passages"), col("suspects")))
        .withColumn("remaining", bind(col("lines"), drop_duplicate_lines))
    )
    result_columns = {
        "text": when(col("text").isNotNull(), concat_ws("\n", "remaining")),
        "n_lines": size("lines").cast("long"),
        "n_chunks": size(array_remove("passages.is_chunk", False)).cast("long"),
        "removed_lines": (size("lines") - size("remaining")).cast("long"),
        "removed_chunks": size(array_remove("copies.is_chunk", False)).cast("long"),
    }
    row = reduce(
        lambda acc, field: acc.withField(*field), result_columns.items(), col("row")
    )
    return flagged_df.select(row.alias("row")).select("row.*")
