"""Schema drift reports and snapshot diffs between consecutive export batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    bool_or,
    col,
    get,
    inline,
    lit,
    sha2,
    size,
    stack,
    struct,
    to_json,
    unhex,
    when,
)

from roomnights.functions.json_lines import field_types, outline
from roomnights.ingest.records import (
    ALL_RAW_COLUMNS,
    parse_accepted_records,
    collect_batch_ids,
    declared_fields,
    is_record,
)
from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize
from roomnights.sources.schemas import RAW_ID


def profile_field_usage(lines: DataFrame) -> DataFrame:
    """Profile the fields and JSON types in each export, flagging those that are new or undeclared.

    Lines are pre-aggregated by JSON outline, so only an export's few distinct outlines need to be parsed.
    """
    export_key = ["batch_id", "entity"]
    field_type_key = ["entity", "field", "json_type"]
    outlines = (
        lines.filter(is_record())
        .groupBy(*export_key, outline(col("line")).alias("outline"))
        .count()
    )
    # Append a null sentinel so that every object line is counted, even if it has no fields.
    null_sentinel = lit(None).cast("struct<field: string, json_type: string>")
    counts = materialize(
        outlines.select(
            *export_key,
            "count",
            inline(array_append(field_types(col("outline")), null_sentinel)),
        )
        .groupBy(*export_key, "field", "json_type")
        .agg(F.sum("count").alias("line_count")),
        "field_counts",
    )
    object_lines = counts.filter(col("field").isNull()).select(
        *export_key, col("line_count").alias("object_lines")
    )
    first_seen = counts.groupBy(*field_type_key).agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return skew_join(
        counts.join(first_seen, field_type_key), object_lines, export_key
    ).select(
        *export_key,
        "field",
        "json_type",
        "line_count",
        (col("line_count") / col("object_lines")).alias("line_share"),
        array_contains(declared_fields(), col("field")).alias("declared"),
        (col("batch_id") == col("first_batch_id")).alias("is_new"),
    )


def diff_snapshots(lines: DataFrame) -> DataFrame:
    """Return the record ids that each batch adds, changes or removes. Rejected lines are treated as absent."""
    batch_ids = lit(collect_batch_ids(lines)).cast("array<bigint>")
    # Comparison n diffs batch n against batch n - 1 (zero-based), so each record appears in two comparisons.
    batch_index = (array_position(batch_ids, col("batch_id")) - 1).cast("int")
    sides = stack(lit(2), batch_index, lit(True), batch_index + 1, lit(False)).alias(
        "comparison", "is_newer"
    )
    content_hash = unhex(sha2(to_json(struct(*ALL_RAW_COLUMNS)), 256))
    diff_key = ["comparison", "entity", "record_id"]
    in_newer = col("in_newer")
    in_older = col("in_older")
    return (
        parse_accepted_records(lines)
        .select(
            "batch_id",
            "entity",
            col(RAW_ID).alias("record_id"),
            content_hash.alias("content"),
        )
        .select("entity", "record_id", "content", sides)
        .filter(col("comparison").between(1, size(batch_ids) - 1))
        .groupBy(*diff_key, "content")
        .agg(
            bool_or("is_newer").alias("in_newer"),
            bool_or(~col("is_newer")).alias("in_older"),
        )
        .groupBy(*diff_key)
        .agg(
            bool_or(in_newer != in_older).alias("differs"),
            when(~bool_or(in_older), "added")
            .when(~bool_or(in_newer), "removed")
            .otherwise("changed")
            .alias("change_type"),
        )
        .filter("differs")
        .select(
            get(batch_ids, col("comparison")).alias("batch_id"),
            get(batch_ids, col("comparison") - 1).alias("previous_batch_id"),
            "entity",
            "record_id",
            "change_type",
        )
    )
