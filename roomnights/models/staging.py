"""Staging layer: rename and cast the raw columns. No rows are added, dropped or validated here."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roomnights.functions.parsing import date_sql, status_sql, text_sql, timestamp_sql
from roomnights.sources.dataset import read_changes, read_raw
from roomnights.sources.schemas import ENTITIES, Entity, Field
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse

# Columns that sort change feed records in arrival order.
ARRIVAL_ORDER = ("ingested_at", "change_id")

_PARSERS = {
    "text": text_sql,
    "date": date_sql,
    "timestamp": timestamp_sql,
    "status": status_sql,
}


class Portfolio(NamedTuple):
    """The three staged DataFrames from which all occupancy metrics are derived."""

    properties: DataFrame
    rooms: DataFrame
    tenancies: DataFrame

    def of(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def with_tenancies(self, tenancies: DataFrame) -> Portfolio:
        return self._replace(tenancies=tenancies)


def staged_value_sql(field: Field) -> str:
    return _PARSERS[field.kind](f"`{field.raw}`")


def stage(raw_df: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast an entity's raw columns, passing through the columns in ``keep``."""
    return raw_df.selectExpr(*_build_select_exprs(entity), *keep)


def stage_changes(changes: DataFrame, entity: Entity) -> DataFrame:
    """Stage change feed records, keeping the arrival order columns."""
    return stage(changes, entity, keep=ARRIVAL_ORDER)


def read_staged(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return stage(read_raw(spark, data_dir, entity), entity)


def read_staged_changes(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    return stage_changes(read_changes(spark, data_dir, entity), entity)


def read_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    return Portfolio(*[read_staged(spark, data_dir, entity) for entity in ENTITIES])


def publish_staging_view(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Define an entity's staging view over its raw table and return the view."""
    raw_table = Table(warehouse.spark, f"{warehouse.raw}.{entity.raw_table}")
    if not raw_table.exists():
        raise ValueError(f"There is no table {raw_table.name}. Load an export first.")
    query = f"SELECT {', '.join(_build_select_exprs(entity))} FROM {raw_table.name}"
    return warehouse.publish_view(warehouse.staging, entity.staging_view, query)


def publish_staging(warehouse: Warehouse) -> Portfolio:
    return Portfolio(*[publish_staging_view(warehouse, entity) for entity in ENTITIES])


def published_portfolio(warehouse: Warehouse) -> Portfolio:
    """Read the staging views published by an earlier build."""
    return Portfolio(
        *[
            warehouse.spark.table(f"{warehouse.staging}.{entity.staging_view}")
            for entity in ENTITIES
        ]
    )


def _build_select_exprs(entity: Entity) -> list[str]:
    return [f"{staged_value_sql(field)} AS {field.staged}" for field in entity.fields]
