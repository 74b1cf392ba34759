"""End-to-end jobs, each exposed as a query over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomnights.models.mart import PARTITION_RETENTION_DAYS, expire_months
from roomnights.plans import build
from roomnights.sources.dataset import read_export_lines
from roomnights.sources.warehouse import Warehouse


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the mart of available, occupied and vacant room-nights per property and month."""
    return build.build_models(Warehouse.over_folder(spark, data_dir))


def exports_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSONL exports, build and test the models, and return the stored mart."""
    return build.load_build_and_test(
        read_export_lines(spark, data_dir), Warehouse.scratch(spark)
    ).mart


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each accepted export, replacing the mart only if its staging tests pass."""
    return build.run_gated_builds(
        read_export_lines(spark, data_dir), Warehouse.scratch(spark)
    )


def mart_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2027, 1, 1),
    retention_days: int = PARTITION_RETENTION_DAYS,
) -> DataFrame:
    """Build the mart, drop its expired monthly partitions and report which were retained."""
    return expire_months(
        build.build_from_folder(spark, data_dir), as_of, retention_days
    )
