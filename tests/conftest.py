from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from roomnights.session import create_session
from roomnights.sources.change_log import ChangeLog
from roomnights.sources.tables import Table
from roomnights.sources.warehouse import Warehouse
from tests.datasets import EdgeCaseGenerator, write_dataset


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a large UTC offset, so every test also checks time zone independence."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "6g",
        # The test data is tiny, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=2).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new data directory."""
    counter = itertools.count()
    return lambda **tables: write_dataset(tmp_path / f"data_{next(counter)}", **tables)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def failing_renames(monkeypatch) -> Callable[[int], AbstractContextManager]:
    """Fail all table renames after a given number of successes, including rollbacks, and expect the block to raise."""

    @contextmanager
    def fail_after(max_successes: int) -> Iterator[None]:
        original_rename = Table._rename_to
        attempts = itertools.count()

        def rename_or_fail(table: Table, target: Table) -> None:
            if next(attempts) >= max_successes:
                raise OSError("rename failed")
            original_rename(table, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="rename failed"
        ):
            patch.setattr(Table, "_rename_to", rename_or_fail)
            yield

    return fail_after


@pytest.fixture
def frequent_compaction(monkeypatch) -> None:
    """Compact change logs every two steps, so that short feeds also trigger compaction."""
    in_warehouse = ChangeLog.in_warehouse
    monkeypatch.setattr(
        ChangeLog,
        "in_warehouse",
        lambda *args: replace(in_warehouse(*args), compact_after=2),
    )
