"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, replace, struct, xxhash64

from roomnights.sources.dataset import table_path

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return a non-null key that sorts by id, nulls last, and uses a text hash to distinguish duplicate ids."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def remove_characters(text: Column, characters: str) -> Column:
    """Remove ``characters`` with literal replacements, which work on bytes and avoid the decoding a regex needs."""
    return reduce(lambda acc, character: replace(acc, lit(character)), characters, text)


def sample_by_hash(df: DataFrame, column: str, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by the hash of ``column``.

    Rows are prefiltered to about twice that many; otherwise every task would send ``size`` rows to one partition.
    """
    row_hash = xxhash64(column)
    stride = df.count() // (2 * size) + 1
    return (
        df.filter(pmod(row_hash, lit(stride)) == 0)
        .distinct()
        .orderBy(row_hash, column)
        .limit(size)
    )
