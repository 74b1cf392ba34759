"""Manage the catalog namespaces that a deployment writes to."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomnights.scratch import to_absolute_path, new_scratch_namespace, new_scratch_path
from roomnights.session import to_sql_literal
from roomnights.sources.catalog_files import save_definition, load_definitions
from roomnights.sources.dataset import parse_namespace, read_raw, table_path
from roomnights.sources.schemas import ENTITIES, Entity
from roomnights.sources.tables import DRAFT, PREVIOUS, Table

_LAYERS = ("raw", "staging", "marts")


@dataclass(frozen=True)
class Warehouse:
    """Three catalog namespaces: raw tables, staging views and published tables.

    Namespaces are created on first use, under ``location`` if set, otherwise in the default warehouse directory.
    If ``saves_definitions`` is true, tables and views can be registered again from their files without a metastore.
    """

    spark: SparkSession
    raw: str
    staging: str
    marts: str
    location: str | None = None
    saves_definitions: bool = False

    def __post_init__(self) -> None:
        for layer in _LAYERS:
            if not re.fullmatch(r"\w+", getattr(self, layer) or "", re.ASCII):
                raise ValueError(
                    f"The {layer} namespace needs a name of letters, digits and underscores."
                )

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        raw: str | None = None,
    ) -> Self:
        """Open the warehouse with namespaces ``<name>_staging``, ``<name>_marts`` and ``raw`` (default ``<name>_raw``).

        If the session uses an in-memory catalog, tables and views saved by earlier processes are registered in it.
        """
        if not name:
            raise ValueError("The warehouse needs a name.")
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        warehouse = cls(
            spark,
            raw or f"{name}_raw",
            f"{name}_staging",
            f"{name}_marts",
            location,
            is_in_memory,
        )
        for namespace in (warehouse.raw, warehouse.staging, warehouse.marts):
            if is_in_memory and not spark.catalog.databaseExists(namespace):
                warehouse._register_saved(namespace)
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, for runs that do not publish results."""
        return cls(
            spark,
            *[new_scratch_namespace(layer) for layer in _LAYERS],
            new_scratch_path(spark, "warehouse"),
        )

    @classmethod
    def over_folder(
        cls, spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
    ) -> Self:
        """Create a scratch warehouse that reads its raw tables directly from ``data_dir`` without copying them."""
        warehouse = cls.scratch(spark)
        if namespace := parse_namespace(data_dir):
            return replace(warehouse, raw=namespace)
        for entity in entities:
            # Read first to fail on a missing path, which the catalog would treat as an empty table.
            schema = read_raw(spark, data_dir, entity).schema
            path = to_absolute_path(table_path(data_dir, entity.raw_table))
            spark.catalog.createTable(
                warehouse.raw_table(entity.raw_table).name, path, "parquet", schema
            )
        return warehouse

    def create_namespace(self, namespace: str) -> None:
        location_clause = (
            f" LOCATION {to_sql_literal(self._folder(namespace))}"
            if self.location
            else ""
        )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{location_clause}")

    def table(self, namespace: str, name: str, **layout) -> Table:
        self.create_namespace(namespace)
        namespace_dir = self._folder(namespace) if self.saves_definitions else None
        return Table(
            self.spark, f"{namespace}.{name}", namespace_folder=namespace_dir, **layout
        )

    def publish_view(self, namespace: str, name: str, query: str) -> DataFrame:
        self.create_namespace(namespace)
        self.spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")
        if self.saves_definitions:
            save_definition(
                self.spark, f"{self._folder(namespace)}/{name}", {"view": query}
            )
        return self.spark.table(f"{namespace}.{name}")

    def raw_table(self, name: str, **layout) -> Table:
        return self.table(self.raw, name, **layout)

    def read_raw(self, entity: Entity) -> DataFrame:
        return Table(self.spark, f"{self.raw}.{entity.raw_table}").read()

    def mart_table(self, name: str, **layout) -> Table:
        return self.table(self.marts, name, **layout)

    def _folder(self, namespace: str) -> str:
        if self.location:
            return f"{to_absolute_path(self.location).rstrip('/')}/{namespace}"
        return f"{self.spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{namespace.lower()}.db"

    def _register_saved(self, namespace: str) -> None:
        """Register a namespace's saved tables and views. Files are moved only to roll back an interrupted swap."""
        spark = self.spark
        namespace_dir = self._folder(namespace)
        loaded = load_definitions(spark, namespace_dir)
        # A partially dropped previous version may have lost its definition, so fall back to the current table's.
        defs = {
            name: loaded[name] or loaded.get(name.removesuffix(PREVIOUS))
            for name in loaded
            if DRAFT not in name
        }
        tables = {
            name: definition
            for name, definition in defs.items()
            if definition and "schema" in definition
        }
        views = {
            name: definition["view"]
            for name, definition in defs.items()
            if definition and "view" in definition
        }
        if not tables and not views:
            return
        # Managed tables cannot be created over existing files, so point the namespace at an empty directory first.
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {to_sql_literal(new_scratch_path(spark, 'namespace'))}"
        )
        for name, definition in tables.items():
            table = Table(spark, f"{namespace}.{name}", **definition["layout"])
            table.register(
                StructType.fromJson(definition["schema"]), f"{namespace_dir}/{name}"
            )
        spark.sql(
            f"ALTER NAMESPACE {namespace} SET LOCATION {to_sql_literal(namespace_dir)}"
        )
        for name in tables:
            Table(
                spark,
                f"{namespace}.{name.removesuffix(PREVIOUS)}",
                **tables[name]["layout"],
            ).exists()
        for name, query in views.items():
            spark.sql(f"CREATE VIEW {namespace}.{name} AS {query}")
