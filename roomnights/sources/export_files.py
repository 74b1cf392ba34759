"""Read and write JSONL export files on any file system that Spark supports.

A directory holds either one export or several in ``batch_id=<n>`` subdirectories. A file's entity
comes from its name prefix (``rooms.jsonl``, ``rooms-00001.jsonl.gz``), falling back to the name of
its parent directory (``rooms/part-00001``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from roomnights.sources.schemas import ENTITIES, Entity


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read export files as unparsed lines matching ``EXPORT_LINE_SCHEMA``."""
    return to_export_lines(
        _with_file_metadata(spark.read.text(location, recursiveFileLookup=True))
    )


def stream_export_text(spark: SparkSession, location: str) -> DataFrame:
    """Stream the text of export files as they land. Each micro-batch can be passed to ``to_export_lines``."""
    return _with_file_metadata(
        spark.readStream.text(location, recursiveFileLookup=True)
    )


def to_export_lines(text_df: DataFrame) -> DataFrame:
    """Add the line number, batch ID and entity to each line. The input must contain complete files.

    Large files are still split across tasks. A line's number is its position within its split plus the
    line count of the file's preceding splits. Those counts come from a second scan, and the job fails
    rather than misnumbering lines if the two scans disagree.
    """
    lines = text_df.withColumn("position", monotonically_increasing_id())
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("lines")
    split_stats = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .withColumn("lines_before", lines_before)
    )
    position_in_split = col("position") - col("first_position") + 1
    line_no = when(
        position_in_split.between(1, col("lines")),
        col("lines_before") + position_in_split,
    )
    return lines.join(split_stats, ["file_name", "split"], "left").select(
        "file_name",
        line_no.otherwise(
            raise_error("Two scans split the export files differently.")
        ).alias("line_no"),
        _extract_batch_id(col("file_name")).alias("batch_id"),
        _extract_entity(col("file_name")).alias("entity"),
        "received_at",
        "line",
    )


def write_export_files(raw_tables: Mapping[Entity, DataFrame], location: str) -> None:
    """Write raw tables as a new JSONL export.

    Each entity's output ends with a blank line, to distinguish an empty table from a failed transfer.
    """
    for entity, df in raw_tables.items():
        documents = df.select(to_json(struct(*entity.raw_columns)))
        blank_line = df.sparkSession.range(1, numPartitions=1).select(lit(""))
        documents.union(blank_line).write.text(f"{location}/{entity.name}")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
    )


def _extract_batch_id(path: Column) -> Column:
    """Extract the batch ID from a file path, defaulting to 1.

    Only digits are cast, because this runs per line and each failed cast throws a costly exception inside Spark.
    """
    digits = get(regexp_extract_all(path, lit("/batch_id=([0-9]+)/"), 1), 0)
    return coalesce(
        when(path.contains("/batch_id="), digits.try_cast("bigint")), lit(1)
    )


def _extract_entity(path: Column) -> Column:
    """Extract the entity name from a file path. Avoids ``split`` and regexes because it runs per line."""
    name = substring_index(path, "/", -1)
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)

    def starts_with_word(word: str) -> Column:
        return name.startswith(word) & ~substring(name, len(word) + 1, 1).between(
            "a", "z"
        )

    return coalesce(
        *[when(starts_with_word(entity.name), entity.name) for entity in ENTITIES],
        parent_dir,
    )
