"""Shared scratch storage and its cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from roomnights.scratch import materialize, scratch_scope, get_shared_dir
from roomnights.session import run_concurrently
from roomnights.sources.dataset import read_raw
from roomnights.sources.schemas import ROOMS
from roomnights.sources.warehouse import Warehouse
from tests.datasets import make_room


def stored_file(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    return Path(urlparse(file_uri).path)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert stored_file(spark).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    existing_file = stored_file(spark)
    with scratch_scope(spark):
        outer_file = stored_file(spark)
        with pytest.raises(RuntimeError), scratch_scope(spark):
            (inner_file,) = run_concurrently(spark, stored_file, [spark])
            raise RuntimeError
        assert outer_file.exists() and not inner_file.exists()
    assert existing_file.exists() and not outer_file.exists()


def test_scratch_scope_drops_warehouse_but_preserves_source_data(spark, folder_of):
    data_dir = folder_of(raw_rooms=[make_room()])
    with scratch_scope(spark):
        warehouse = Warehouse.over_folder(spark, data_dir)
    assert not spark.catalog.databaseExists(warehouse.raw)
    assert read_raw(spark, data_dir, ROOMS).count() == 1
