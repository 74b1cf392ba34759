"""Managed Parquet tables in the session catalog, with support for idempotent writes."""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomnights.session import (
    run_concurrently,
    get_shuffle_partitions,
    to_sql_literal,
    unique_name,
)
from roomnights.sources.catalog_files import save_definition

# Table name suffixes for the new version while it is being written, and for the old version during the swap.
DRAFT, PREVIOUS = "__draft", "__previous"

# Recluster a partition once its file count reaches this multiple of what a full write would produce.
_MAX_SCATTER = 8


@dataclass(frozen=True)
class Table:
    """A table's name and physical layout. The first write creates the table with the DataFrame's schema.

    Rows are partitioned by ``partition_by``. Within a partition they are range-clustered by
    ``cluster_by``, so that large partitions are written in parallel and filters can skip files.

    If ``bucket_by`` is set, rows are instead bucketed by that column and sorted by ``cluster_by`` within each bucket.
    The ``buckets`` property sets the bucket count. Joins and aggregations on that column then need no shuffle.

    If ``namespace_folder`` is set, the table definition is saved next to the data files whenever it changes.
    """

    spark: SparkSession
    name: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    properties: Mapping[str, object] = field(default_factory=dict)
    namespace_folder: str | None = None
    bucket_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists, first restoring its previous version if a swap was interrupted."""
        return self._is_in_catalog() or self._restore_previous()

    def read(self) -> DataFrame:
        self.exists()
        return self.spark.table(self.name)

    def read_partitions(self, values: Sequence[object]) -> DataFrame:
        return self.read().where(
            col(self.partition_by).isin([str(value) for value in values])
        )

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return [spec.partition.split("=", 1)[1] for spec in self._show("PARTITIONS")]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def stored_properties(self) -> dict[str, str]:
        return dict(self._show("TBLPROPERTIES"))

    def set_properties(self, **properties: object) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET {_properties_clause(properties)}")
        self._save_definition()

    def add_text_columns(self, names: Sequence[str]) -> None:
        """Add string columns without rewriting data files. Existing rows have nulls in the new columns."""
        if names:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(f'`{name}` string' for name in names)})"
            )
            self._save_definition()

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self._create(schema)
            self._save_definition()

    def register(self, schema: StructType, location: str) -> None:
        """Register the existing files at ``location`` as this table.

        Creating the table directly at that location would make it external and unsuitable for rename-based swaps.
        """
        self._create(schema)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(location)}"
        )
        self._find_partitions()

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def append_missing(
        self,
        df: DataFrame,
        key: Sequence[str],
        partitions: Sequence[object] | None = None,
    ) -> None:
        """Append only rows whose key is not already in the table, so that retries are idempotent.

        Pass the ``partitions`` that the rows belong to, to avoid a full table scan.
        """
        if self.exists():
            existing_df = (
                self.read() if partitions is None else self.read_partitions(partitions)
            )
            df = df.join(existing_df, list(key), "left_anti")
        self.append(df)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, committing once all of them are written."""
        self._insert(df, overwrite=True)

    def rewrite_partitions(
        self, values: Sequence[object], kept: DataFrame, added: DataFrame
    ) -> None:
        """Overwrite the given partitions with their rows from ``kept`` (read from this table) and ``added``.

        Existing rows are already clustered, so they are written back without a shuffle. New rows go to
        separate files, until a partition accumulates enough files to be worth reclustering in full.
        """
        file_counts = Counter(
            path.split("/")[-2].partition("=")[2] for path in self.read().inputFiles()
        )
        max_files = _MAX_SCATTER * max(
            1, get_shuffle_partitions(self.spark) / max(1, len(file_counts))
        )
        partition_col = col(self.partition_by)
        is_fragmented = partition_col.isin(
            [value for value, count in file_counts.items() if count >= max_files]
        )
        kept, added = [
            df.where(partition_col.isin([str(value) for value in values]))
            for df in (kept, added)
        ]
        merged_df = kept.where(~is_fragmented).unionByName(
            self.arrange(added.unionByName(kept.where(is_fragmented)))
        )
        sorted_df = merged_df.sortWithinPartitions(self.partition_by, *self.cluster_by)
        dataclasses.replace(self, cluster_by=()).overwrite_partitions(sorted_df)

    def drop_partitions(self, values: Iterable[object]) -> None:
        specs = ", ".join(
            f"PARTITION ({self.partition_by} = {to_sql_literal(value)})"
            for value in values
        )
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace the table as an all-or-nothing operation, using write-audit-publish.

        An in-place overwrite would truncate the table before writing. Instead, rows are written to a draft
        table, which is swapped in only after the write completes and ``verify`` returns without raising.
        """
        replace_in_order([Replacement(self, df, verify)])

    def publish(self, draft: Table) -> None:
        """Swap in a completed draft table, rolling back on failure."""
        previous = self._sibling(PREVIOUS)
        try:
            if self.exists():
                previous.drop()
                self._rename_to(previous)
            draft._rename_to(self)
        except Exception:
            self.exists()
            raise
        previous.drop()

    def new_draft(self) -> Table:
        return self._sibling(unique_name(DRAFT))

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Apply the table's bucketing or range clustering to ``df`` before writing."""
        if self.bucket_by:
            return self.into_buckets(df)
        if not self.cluster_by:
            return df
        sort_cols = (
            [self.partition_by, *self.cluster_by]
            if self.partition_by
            else list(self.cluster_by)
        )
        return df.repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_cols
        ).sortWithinPartitions(*sort_cols)

    def into_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so that a join with the table shuffles only ``df``."""
        num_buckets = self.stored_properties().get("buckets") or get_shuffle_partitions(
            self.spark
        )
        return df.repartition(int(num_buckets), self.bucket_by)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self.create_if_absent(df.schema)
        self.arrange(df).select(*self.spark.table(self.name).columns).write.insertInto(
            self.name, overwrite
        )
        # Micro-batches write through a separate session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _create(self, schema: StructType) -> None:
        columns = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in schema
        )
        statement = f"CREATE TABLE {self.name} ({columns}) USING parquet"
        if self.partition_by:
            statement += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.partition_by})"
        if self.bucket_by:
            sort_cols = ", ".join(self.cluster_by)
            num_buckets = self.properties["buckets"]
            statement += f" CLUSTERED BY ({self.bucket_by}) SORTED BY ({sort_cols}) INTO {num_buckets} BUCKETS"
        if self.properties:
            statement += f" {_properties_clause(self.properties)}"
        self.spark.sql(statement)

    def _save_definition(self) -> None:
        if self.namespace_folder:
            properties = {
                key: value
                for key, value in self._show("TBLPROPERTIES")
                if not key.startswith("option.")
            }
            layout = {"partition_by": self.partition_by, "properties": properties}
            if self.bucket_by and "buckets" in properties:
                layout |= {
                    "bucket_by": self.bucket_by,
                    "cluster_by": list(self.cluster_by),
                }
            table_dir = f"{self.namespace_folder}/{self.name.rpartition('.')[2]}"
            save_definition(
                self.spark,
                table_dir,
                {"schema": self.read().schema.jsonValue(), "layout": layout},
            )

    def _show(self, keyword: str) -> list[Row]:
        self.exists()
        return self.spark.sql(f"SHOW {keyword} {self.name}").collect()

    def _is_in_catalog(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _restore_previous(self) -> bool:
        previous = self._sibling(PREVIOUS)
        if not previous._is_in_catalog():
            return False
        previous._rename_to(self)
        return True

    def _sibling(self, suffix: str) -> Table:
        return dataclasses.replace(self, name=self.name + suffix)

    def _rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {target.name}")
        # Some catalogs do not update partition locations when a table is renamed.
        target._find_partitions()

    def _find_partitions(self) -> None:
        if self.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")


class Replacement(NamedTuple):
    table: Table
    rows: DataFrame
    verify: Callable[[DataFrame], None] | None = None


def replace_in_order(replacements: Sequence[Replacement]) -> None:
    """Replace several tables like ``Table.replace``: write the drafts concurrently, then publish them in order."""
    jobs = [
        (replacement, replacement.table.new_draft()) for replacement in replacements
    ]

    def write_draft(job: tuple[Replacement, Table]) -> None:
        (_, df, verify), draft = job
        draft.append(df)
        if verify:
            verify(draft.read())

    try:
        if jobs:
            run_concurrently(replacements[0].table.spark, write_draft, jobs)
        for replacement, draft in jobs:
            replacement.table.publish(draft)
    except Exception:
        for _, draft in jobs:
            draft.drop()
        raise


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job results, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _properties_clause(properties: Mapping[str, object]) -> str:
    pairs = ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"
