"""Current warehouse statistics, computed from its stored tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from roomnights.models.mart import MART_NAME
from roomnights.operators.joins import union_all
from roomnights.sources.schemas import ENTITIES
from roomnights.sources.tables import DRAFT, PREVIOUS, create_report_df
from roomnights.sources.warehouse import Warehouse

STATUS_SCHEMA = (
    "raw_rows bigint, staged_rows bigint, mart_rows bigint, available_room_nights bigint, "
    "occupied_room_nights bigint, test_failures bigint, audit_rows bigint"
)


def get_warehouse_stats(warehouse: Warehouse) -> DataFrame:
    """Return one ``STATUS_SCHEMA`` row. A metric is null if its relation does not exist, and 0 if it is empty."""
    spark, one = warehouse.spark, lit(1)
    night_metrics = {
        name: name for name in ("available_room_nights", "occupied_room_nights")
    }
    sources = [
        (
            warehouse.raw,
            "|".join(entity.raw_table for entity in ENTITIES),
            {"raw_rows": one},
        ),
        (
            warehouse.staging,
            "|".join(entity.staging_view for entity in ENTITIES),
            {"staged_rows": one},
        ),
        (warehouse.marts, MART_NAME, {"mart_rows": one} | night_metrics),
        (warehouse.marts, "test_report", {"test_failures": "failures"}),
        (warehouse.marts, "validation_*", {"audit_rows": one}),
    ]
    empty_df = create_report_df(spark, [], STATUS_SCHEMA)
    totals = [
        spark.table(relation).agg(
            *[
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in metrics.items()
            ]
        )
        for namespace, pattern, metrics in sources
        for relation in _list_relations(warehouse, namespace, pattern)
    ]
    return union_all([empty_df, *totals], True).agg(
        *[F.sum(name).alias(name) for name in empty_df.columns]
    )


def _list_relations(warehouse: Warehouse, namespace: str, pattern: str) -> list[str]:
    if not warehouse.spark.catalog.databaseExists(namespace):
        return []
    tables = warehouse.spark.sql(
        f"SHOW TABLES IN {namespace} LIKE '{pattern}'"
    ).collect()
    names = [row.tableName for row in tables if not row.isTemporary]
    return [
        f"{namespace}.{name}"
        for name in names
        if DRAFT not in name and PREVIOUS not in name
    ]
