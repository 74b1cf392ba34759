"""Queries that run each corpus operator on the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from roomnights.llm.corpus import read_documents, read_labels
from roomnights.llm.exact_dedup import find_exact_duplicates
from roomnights.llm.jaccard_join import find_similarity_classes
from roomnights.llm.line_dedup import remove_repeated_chunks
from roomnights.llm.packing import tokenize_and_split, pack_pieces
from roomnights.llm.pii import find_pii, train_pii_tagger
from roomnights.llm.pii_patterns import KINDS
from roomnights.llm.quality_classifier import fit_neighbour_model, score_documents
from roomnights.llm.quality_rules import BASE_RULES, apply_quality_rules
from roomnights.llm.sentence_pieces import encode_documents
from roomnights.llm.sharding import (
    assign_shards,
    compute_document_sizes,
    build_group_edges,
)
from roomnights.llm.token_files import read_token_files, write_token_files
from roomnights.llm.tokenizing import resolve_tokenizer_path
from roomnights.scratch import materialize, new_scratch_path

SEQUENCE_LENGTH = 4096


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard reassigns all documents.
    """
    sizes = materialize(
        compute_document_sizes(read_documents(spark, data_dir)), "sizes"
    )
    return assign_shards(
        sizes.drop("digest"), build_group_edges(sizes, "digest"), n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token_files")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_path, end_id=0
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, and report how much was removed from each text."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with library parity and round-trip checks."""
    return encode_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, n_folds: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Score how likely each document is to be high quality, holding out one fold of labels for evaluation."""
    documents = read_documents(spark, data_dir)
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False)
    )
    labels = (
        read_labels(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    return score_documents(documents, fit_neighbour_model(documents, labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's position."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute ``packed_sequences`` for the given documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        documents, tokenizer_path, end_id=1, capacity=SEQUENCE_LENGTH
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it is too short or repetitive, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return find_similarity_classes(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_pattern_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    detected_pii = find_pii(documents, train_pii_tagger(documents))
    return detected_pii.select(
        "doc_id",
        *map(count_pattern_spans, KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
