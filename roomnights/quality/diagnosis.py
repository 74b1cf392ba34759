"""Root cause analysis and suggested fixes for failed tests and missing mart rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    unix_micros,
    when,
)

from roomnights.functions.dates import utc_date
from roomnights.functions.parsing import normalize_text_sql
from roomnights.operators.joins import skew_join, union_all
from roomnights.quality import checks
from roomnights.sources.schemas import PROPERTIES, ROOMS, Entity


def find_conflicting_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the conflicting columns for each duplicate key, with their distinct value counts (including null).

    Exact duplicates are harmless and are not reported. Conflicting versions all count in the mart, so
    a stale one can keep a deleted room available or a cancelled stay occupied.
    """
    columns = [name for name in df.columns if name != key]
    versions = df.groupBy(*df.columns).count()
    return (
        skew_join(versions, checks.find_duplicate_values(df, key), [key], "left_semi")
        .select(
            key,
            "count",
            *[_to_comparable_string(df, name).alias(name) for name in columns],
        )
        .unpivot([key, "count"], columns, "column_name", "value")
        .groupBy(key, "column_name", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(col(key).alias("id_value"), "column_name")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_values"))
        .filter(col("n_values") > 1)
    )


def find_repairable_references(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return orphaned foreign keys that match exactly one parent key, ignoring case and surrounding whitespace."""
    normalized_key = expr(normalize_text_sql(f"`{key}`")).alias("folded")
    orphaned_keys = checks.orphans(checks.value_counts(child_df, key), parent_df, key)
    unambiguous_keys = (
        parent_df.groupBy(normalized_key)
        .agg(
            F.min(key).alias("suggested_key"),
            (F.min(key) == F.max(key)).alias("is_alone"),
        )
        .filter("is_alone")
    )
    return skew_join(
        orphaned_keys.select("*", normalized_key), unambiguous_keys, ["folded"]
    ).select(col(key).alias("missing_key"), "suggested_key", "n_records")


def never_available(properties: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the properties and rooms that contribute no nights to the mart, with the exclusion reason.

    The reason is the first filter that a row fails. If an id has several rows, the one that passes
    the most filters before failing determines the result.
    """
    start = col("lease_start_date")
    end = col("lease_end_date")
    deleted_on = utc_date("deleted_at")
    lease_filters = {
        "missing_lease_date": start.isNull() | end.isNull(),
        "reversed_lease": end < start,
        "deleted_before_lease": deleted_on <= start,
    }
    room_filters = {
        "no_property": col("property_id").isNull(),
        "unknown_property": col("lease_progress").isNull(),
        "property_never_available": col("opens_on").isNull(),
        "deleted_before_lease": deleted_on <= col("opens_on"),
    }
    inventory_filters = {
        "no_rooms": lit(False),
        "rooms_deleted_before_lease": room_filters["deleted_before_lease"],
    }

    leases = properties.groupBy("property_id").agg(
        F.max(_count_passed_filters(lease_filters)).alias("lease_progress"),
        F.min(
            when(_count_passed_filters(lease_filters) == len(lease_filters), start)
        ).alias("opens_on"),
    )
    room_leases = skew_join(rooms, leases, ["property_id"], "left")
    lease_progress = leases.select(
        "property_id", col("lease_progress").alias("progress")
    )
    inventory_progress = room_leases.filter(col("opens_on").isNotNull()).select(
        "property_id",
        (len(lease_filters) + _count_passed_filters(inventory_filters)).alias(
            "progress"
        ),
    )
    return union_all(
        [
            _get_exclusion_reasons(
                lease_progress.unionByName(inventory_progress),
                PROPERTIES,
                [*lease_filters, *inventory_filters],
            ),
            _get_exclusion_reasons(
                room_leases.withColumn("progress", _count_passed_filters(room_filters)),
                ROOMS,
                list(room_filters),
            ),
        ]
    )


def _to_comparable_string(df: DataFrame, column: str) -> Column:
    """Cast a column to string, using epoch microseconds for timestamps because local times can be ambiguous."""
    return (
        unix_micros(column) if dict(df.dtypes)[column] == "timestamp" else col(column)
    ).cast("string")


def _count_passed_filters(filters: dict[str, Column]) -> Column:
    """Count the filters a row passes before the first one whose exclusion condition is true."""
    return coalesce(
        *[when(fails, index) for index, fails in enumerate(filters.values())],
        lit(len(filters)),
    )


def _get_exclusion_reasons(
    df: DataFrame, entity: Entity, reasons: list[str]
) -> DataFrame:
    return (
        df.groupBy(
            lit(entity.singular).alias("entity_type"),
            col(entity.key).alias("entity_id"),
        )
        .agg(get(lit(reasons), F.max("progress")).alias("reason"))
        .filter(col("reason").isNotNull())
    )
