"""Streaming jobs under crashes, out-of-order input and a lagging feed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from roomnights.models.staging import read_portfolio
from roomnights.sources.dataset import read_changes, read_export_lines, read_raw
from roomnights.sources.schemas import ROOMS, TENANCIES
from roomnights.streaming import sql
from roomnights.streaming.alerts import DoubleBookingAlerts, OrphanAlerts
from roomnights.streaming.live_tables import ExportIngest, LiveMart
from roomnights.streaming.tenancy_feed import (
    DailyActivity,
    DistinctVersions,
    TenancyState,
)
from tests.comparison import assert_same_rows, rows_of, run_sql
from tests.datasets import make_room, make_stay, make_change_feed

pytestmark = pytest.mark.usefixtures("frequent_compaction")


@pytest.fixture
def feed(spark, tmp_path, failing_renames):
    """Append one chunk per stream and run a job until caught up, optionally injecting a crash or failed table swaps."""

    def run(make_job, *chunks, crash=False, failed_swaps=False):
        streams = []
        for index, chunk_df in enumerate(chunks):
            chunk_df.write.mode("append").parquet(str(tmp_path / f"landing_{index}"))
            streams.append(
                spark.readStream.schema(chunk_df.schema).parquet(
                    str(tmp_path / f"landing_{index}")
                )
            )
        checkpoint = str(tmp_path / "checkpoint")
        for successful_renames in (0, 1) if failed_swaps else ():
            with failing_renames(successful_renames):
                make_job().start(*streams, checkpoint=checkpoint).awaitTermination()
        if crash:
            with pytest.raises(StreamingQueryException, match="crashed"):
                crash_before_commit(make_job()).start(
                    *streams, checkpoint=checkpoint
                ).awaitTermination()
        job = make_job()
        job.start(*streams, checkpoint=checkpoint).awaitTermination()
        return job

    return run


def crash_before_commit(job):
    """Patch the job to crash at the worst point: after writing a micro-batch but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("crashed")

    job.store = store_and_crash
    return job


def live_mart(warehouse, data_dir):
    properties_df, rooms_df, _ = read_portfolio(warehouse.spark, data_dir)
    return LiveMart(
        warehouse,
        properties_df,
        rooms_df,
        read_raw(warehouse.spark, data_dir, TENANCIES),
    )


def booking_alerts(warehouse, data_dir):
    return DoubleBookingAlerts(
        warehouse, read_raw(warehouse.spark, data_dir, TENANCIES)
    )


# Job name -> (job factory, SQL for the expected result, micro-batch of the first log compaction).
JOBS = {
    "log": (
        lambda warehouse, _: DistinctVersions(warehouse),
        sql.STREAM_DEDUPLICATE_CHANGES_SQL,
        None,
    ),
    "state": (
        lambda warehouse, _: TenancyState(warehouse),
        sql.STREAM_TENANCY_STATE_SQL,
        2,
    ),
    "activity": (
        lambda warehouse, _: DailyActivity(warehouse),
        sql.STREAM_DAILY_ACTIVITY_SQL,
        2,
    ),
    "mart": (live_mart, sql.STREAM_MONTHLY_OCCUPANCY_SQL, 1),
    "alerts": (booking_alerts, sql.STREAM_DOUBLE_BOOKING_ALERTS_SQL, 1),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_out_of_order_input_crash_and_failed_swaps(
    spark, warehouse, awkward_dir, feed, name
):
    job_factory, expected_sql, compaction_batch_id = JOBS[name]
    changes_df = read_changes(spark, awkward_dir, TENANCIES)
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    expected_paths = {*shared_dir.iterdir(), Path(warehouse.location)}
    for batch_id in range(3):
        chunk_df = changes_df.filter(col("change_id") % 3 == batch_id)
        faults = {
            "crash": batch_id == 1,
            "failed_swaps": batch_id == compaction_batch_id,
        }
        job = feed(lambda: job_factory(warehouse, awkward_dir), chunk_df, **faults)
    assert_same_rows(job.read(), run_sql(expected_sql, awkward_dir))
    assert set(shared_dir.iterdir()) == expected_paths


def test_export_ingest_deduplicates_redelivered_files(
    spark, warehouse, awkward_dir, feed
):
    lines_df = read_export_lines(spark, awkward_dir)
    feed(
        lambda: ExportIngest(warehouse), lines_df.filter("line_no % 2 = 0"), crash=True
    )
    job = feed(lambda: ExportIngest(warehouse), lines_df.union(lines_df))
    assert_same_rows(job.read(), run_sql(sql.STREAM_EXPORT_INGEST_SQL, awkward_dir))


def test_alert_opens_on_overlap_and_clears_when_booking_moves(
    spark, warehouse, folder_of, feed
):
    data_dir = folder_of(
        raw_tenancies=[
            make_stay("old", "2028-02-01", "2028-02-10"),
            make_stay("older", "2028-02-01", "2028-02-05"),
        ],
        tenancy_changes=make_change_feed(
            ("2026-01-01", make_stay("new", "2028-02-05", "2028-02-20")),
            (
                "2026-01-02",
                make_stay("new", "2028-02-05", "2028-02-20", room="elsewhere"),
            ),
        ),
    )
    changes_df = read_changes(spark, data_dir, TENANCIES)
    job = feed(
        lambda: booking_alerts(warehouse, data_dir), changes_df.filter("change_id = 1")
    )
    assert rows_of(job.read().select("tenancy_id_a", "tenancy_id_b")) == [
        ("new", "old")
    ]
    assert (
        feed(
            lambda: booking_alerts(warehouse, data_dir),
            changes_df.filter("change_id = 2"),
        )
        .read()
        .isEmpty()
    )


def test_orphan_alerts_wait_for_lagging_room_feed(spark, warehouse, folder_of, feed):
    room_ids = ["exported", "long known", "just in time", "too late", "never", None]
    data_dir = folder_of(
        raw_rooms=[make_room("exported")],
        tenancy_changes=make_change_feed(
            *[
                ("2026-03-01T12:00", make_stay("t", None, None, room_id))
                for room_id in room_ids
            ],
            ("2026-03-09T12:00", make_stay("t", None, None, "at the end")),
        ),
        room_changes=make_change_feed(
            ("2015-01-01T00:00", make_room("long known")),
            ("2026-03-01T13:00", make_room("unrelated")),
            ("2026-03-01T13:00", make_room("just in time")),
            ("2026-03-01T13:00:00.000001", make_room("too late")),
        ),
    )
    tenancy_feed = read_changes(spark, data_dir, TENANCIES)
    room_feed = read_changes(spark, data_dir, ROOMS)

    def make_job():
        return OrphanAlerts(warehouse, read_raw(spark, data_dir, ROOMS))

    def get_alerted_room_ids(job):
        return sorted(row.room_id for row in job.read().collect())

    assert get_alerted_room_ids(feed(make_job, tenancy_feed, room_feed.limit(0))) == []
    assert (
        get_alerted_room_ids(
            feed(make_job, tenancy_feed.limit(0), room_feed.filter("change_id <= 2"))
        )
        == []
    )
    job = feed(
        make_job,
        tenancy_feed.limit(0),
        room_feed.filter("change_id > 2"),
        crash=True,
        failed_swaps=True,
    )
    assert get_alerted_room_ids(job) == ["never", "too late"]
    for _ in range(2):
        job.close()
        assert get_alerted_room_ids(job) == ["at the end", "never", "too late"]
