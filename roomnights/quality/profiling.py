"""Data profiling for the raw tables: column statistics and values that staging cannot parse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, struct, when

from roomnights.models.staging import staged_value_sql
from roomnights.operators.joins import union_all
from roomnights.quality.checks import find_rule_violations
from roomnights.sources.schemas import RAW_ID, Entity


def find_unparseable_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the dates and timestamps that staging parses to null. An unparseable deletion timestamp has no effect."""
    parse_rules = {
        field.raw: col(field.raw).isNotNull() & expr(staged_value_sql(field)).isNull()
        for field in entity.fields
        if field.kind in ("date", "timestamp")
    }
    return find_rule_violations(raw_df, parse_rules, "column_name").select(
        lit(entity.raw_table).alias("relation_name"),
        "column_name",
        col(RAW_ID).alias("record_id"),
        coalesce(
            *[when(col("column_name") == name, col(name)) for name in parse_rules]
        ).alias("raw_value"),
    )


def profile_columns(df: DataFrame, relation_name: str) -> DataFrame:
    """Compute exact statistics for every string column from its value counts.

    Each column is scanned and counted separately, so a task holds values from only one column and
    can aggregate them incrementally without first sorting by column.
    """
    value = col("value")
    frequency = col("frequency")
    most_common = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    statistics = [
        coalesce(F.sum(frequency), lit(0)).alias("row_count"),
        coalesce(F.sum(when(value.isNull(), frequency)), lit(0)).alias("null_count"),
        coalesce(F.sum(when(value == "", frequency)), lit(0)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_common["value"].alias("top_value"),
        coalesce(-most_common["rarity"], lit(0)).alias("top_count"),
    ]
    return union_all(
        df.groupBy(col(name).alias("value"))
        .agg(count("*").alias("frequency"))
        .agg(
            lit(relation_name).alias("relation_name"),
            lit(name).alias("column_name"),
            *statistics,
        )
        for name in df.columns
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the non-null values that make up at least ``min_share`` of a column, without shuffling the rest.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass counts
    only those, at most ``2 / min_share`` per column, and groups all other values into one bucket.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    masked_columns = [
        when(
            col(name).isin([value for value in values if value is not None]), col(name)
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(*masked_columns)
        .unpivot([], list(columns), "column_name", "id_value")
        .groupBy("column_name", "id_value")
        .agg(count("*").alias("row_estimate"))
        .withColumn(
            "share",
            col("row_estimate")
            / F.sum("row_estimate").over(Window.partitionBy("column_name")),
        )
        .filter(col("id_value").isNotNull() & (col("share") >= min_share))
        .drop("share")
    )
