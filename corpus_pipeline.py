"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first so that the expensive stages process fewer documents. PII is redacted after
deduplication, since placeholders would make different texts look alike. Each stage's output is materialized to
shared storage, so losing an executor only reruns its tasks from the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from roomnights.llm.corpus import read_documents, text_or_empty
from roomnights.llm.exact_dedup import drop_exact_duplicates
from roomnights.llm.jaccard_join import drop_near_duplicates
from roomnights.llm.pii import redact_pii, train_pii_tagger
from roomnights.llm.quality_rules import drop_low_quality
from roomnights.llm.queries import build_packing_plan
from roomnights.scratch import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates linked by a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every document and update ``n_chars`` if present."""
    tagger = train_pii_tagger(docs)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return redact_pii(docs, tagger)
    # Adjust n_chars by the change in length, so documents without PII are left unchanged.
    n_chars = col("n_chars")
    text_length = length(text_or_empty())
    return redact_pii(
        docs.withColumn("n_chars", n_chars - text_length), tagger
    ).withColumn("n_chars", n_chars + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, passing each stage's full output to the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
