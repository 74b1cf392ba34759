"""Test the physical plan properties that queries need to run at scale."""

import re

import pytest
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from roomnights.analytics import queries as analytics
from roomnights.analytics import transfers
from roomnights.conflicts import queries as conflicts
from roomnights.history import queries as history
from roomnights.history.current import StayLog
from roomnights.history.refresh import IncrementalMart
from roomnights.ingest import queries as ingest
from roomnights.models import queries as models
from roomnights.models.mart import compute_mart
from roomnights.models.occupancy import get_valid_stays
from roomnights.models.staging import read_portfolio
from roomnights.operators import joins
from roomnights.operators.overlaps import sum_overlap_weights
from roomnights.plans.queries import monthly_occupancy
from roomnights.quality import checks, suite
from roomnights.quality import queries as quality
from roomnights.scratch import materialize
from roomnights.sources.dataset import read_changes, read_raw
from roomnights.sources.export_files import read_export_files
from roomnights.sources.schemas import ENTITIES, TENANCIES
from roomnights.streaming.alerts import DoubleBookingAlerts
from tests.comparison import rows_of
from tests.datasets import make_property, make_room, make_stay, make_change_feed


@pytest.fixture
def plan_of(capsys, set_conf):
    """Return a function that captures a physical plan, with auto-broadcast disabled to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        models.room_day_status,
        ingest.export_snapshot_diff,
        history.booking_pace,
        history.occupancy_by_historic_room_type,
        analytics.occupancy_rollup,
        analytics.daily_city_occupancy,
        analytics.tenant_residencies,
        conflicts.overlapping_tenancies,
        conflicts.double_booked_nights,
    ],
)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, small_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|Broadcast|EvalPython|InPandas", plan_of(query(spark, small_dir))
    )


def test_mart_scans_each_table_once_with_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(compute_mart(read_portfolio(spark, small_dir)))
    assert sorted(
        schema.replace(":string", "")
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ) == [
        "_id,name,city,lease_start_date,lease_end_date,deletedAt",
        "_id,propertyId,deletedAt",
        "roomId,checkInDate,checkOutDate,status",
    ]
    assert plan.count("RLIKE(checkInDate") == 1


def test_stored_mart_supports_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        monthly_occupancy(spark, awkward_dir).where(
            "month = '2025-03-01' AND property_id = 'p1'"
        )
    )
    assert re.search("PartitionFilters: .*month.* = 2025-03-01", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(property_id,p1\)", plan)


def test_exploded_rows_are_not_broadcast_even_with_small_source(
    spark, small_dir, capsys
):
    stays_df = get_valid_stays(read_portfolio(spark, small_dir).tenancies)
    sum_overlap_weights(stays_df, ["room_id"], overlaps=lit(1)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(analytics.city_property_ranking(spark, small_dir)),
    )


def test_single_export_read_prunes_other_files_and_skips_line_numbering(
    spark, tmp_path, plan_of
):
    (tmp_path / "rooms.jsonl").write_text("{}\n")
    lines_df = (
        read_export_files(spark, str(tmp_path))
        .where(col("entity") == "tenancies")
        .select("line")
    )
    assert "Join" not in plan_of(lines_df)
    assert lines_df.rdd.getNumPartitions() == 0


def test_mart_shuffles_stays_twice(spark, small_dir, plan_of):
    plan = plan_of(compute_mart(read_portfolio(spark, small_dir)))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    room_keys = [
        re.sub(r"#\d+", "", keys)
        for keys in shuffle_keys
        if "room_id" in keys and "property_id" not in keys
    ]
    expected_stay_and_window_keys = ["room_id, starts_on", "room_id", "room_id"]
    assert sorted(room_keys) == sorted(expected_stay_and_window_keys)


def test_staging_tests_scan_tenancies_twice(spark, small_dir, plan_of):
    assert (
        plan_of(suite.run_staging_tests(read_portfolio(spark, small_dir))).count(
            "raw_tenancies.parquet"
        )
        == 2
    )


def test_tenancy_lookups_by_id_and_room_use_predicate_pushdown(
    spark, warehouse, small_dir, plan_of
):
    stay_log = StayLog(warehouse, "test")
    stay_log.initialize(read_raw(spark, small_dir, TENANCIES))
    single_stay_df = get_valid_stays(stay_log.read()).limit(1)
    for result_df in (
        stay_log.log.history(near=single_stay_df),
        stay_log.touching(single_stay_df),
    ):
        assert re.search(
            r"PushedFilters: .*EqualTo\(lookup_bucket,", plan_of(result_df)
        )
    files_df = (
        stay_log.by_room.history(near=single_stay_df)
        .select(input_file_name())
        .distinct()
    )
    assert files_df.count() == 1 < len(stay_log.by_room.history().inputFiles())


def test_duplicate_orphan_rows_remain_distributed_across_partitions(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    child_df = spark.range(9_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    )
    for max_broadcast_rows in (1, 0):
        monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", max_broadcast_rows)
        partition_counts_df = (
            checks.orphans(child_df, spark.range(9_000), "id")
            .groupBy(spark_partition_id())
            .count()
        )
        counts = [count for _, count in rows_of(partition_counts_df)]
        assert sum(counts) == 3_000 and max(counts) < 1_500


def test_versions_are_reduced_before_shuffle_by_id(spark, small_dir, plan_of):
    plan = plan_of(history.booking_pace(spark, small_dir))
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(_id", plan
    )
    assert shuffle_inputs and not any(
        "checkInDate" in columns for columns in shuffle_inputs
    )


def test_second_large_account_pairs_properties_once_per_bitmask(spark, folder_of):
    rooms = [make_room(f"r{index}", f"p{index}") for index in range(5)]
    nightly_stays = [
        make_stay(
            "t",
            f"2028-02-{day:02}",
            f"2028-02-{day + 1:02}",
            room["_id"],
            tenant_id=account,
        )
        for account in ("first", "second")
        for room in rooms
        for day in range(1, 28)
    ]
    _, *tables = read_portfolio(
        spark, folder_of(raw_rooms=rooms, raw_tenancies=nightly_stays)
    )
    periods_df = transfers._build_period_bitmasks(
        transfers._get_transfer_day_visits(*tables)
    )
    assert periods_df.select("block", "period").distinct().count() <= 2
    assert transfers.transfer_links(*tables).count() == 10


@pytest.fixture
def written_plans(spark, monkeypatch, set_conf):
    """Record the plan of every DataFrame a test writes, with auto-broadcast disabled to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def record_plan_and_get_writer(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_plan_and_get_writer))
    return plans


def find_operators_before_shuffle(plans, table_pattern):
    """Return the operators between each matching table scan and its next shuffle, omitting unshuffled scans."""
    operator_chains = []
    for plan in plans:
        path = []
        for indent, operator, details in re.findall(
            r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE
        ):
            path[len(indent) // 3 :] = [operator]
            if (
                operator == "FileScan"
                and re.search(rf"\.{table_pattern}\[", details)
                and "Exchange" in path
            ):
                ancestors = path[-2::-1]
                operator_chains.append(
                    " ".join(ancestors[: ancestors.index("Exchange")])
                )
    return operator_chains


@pytest.fixture
def moved_stay(folder_of):
    return folder_of(
        raw_properties=[make_property()],
        raw_rooms=[make_room(), make_room("next door")],
        raw_tenancies=[
            make_stay("t", "2028-02-01", "2028-02-10"),
            make_stay("u", "2028-02-05", "2028-02-07", "next door"),
        ],
        tenancy_changes=make_change_feed(
            ("2026-01-01", make_stay("t", "2028-02-03", "2028-02-06", "next door"))
        ),
    )


def refresh_and_read_mart(warehouse, data_dir):
    mart = IncrementalMart(warehouse)
    mart.initialize(
        {entity: read_raw(warehouse.spark, data_dir, entity) for entity in ENTITIES}
    )
    mart.apply(1, {TENANCIES: read_changes(warehouse.spark, data_dir, TENANCIES)})
    return mart.read()


def test_refresh_finds_stale_rows_without_shuffling_whole_months(
    warehouse, moved_stay, written_plans
):
    assert (
        refresh_and_read_mart(warehouse, moved_stay).first().occupied_room_nights == 4
    )
    scans = find_operators_before_shuffle(written_plans, "monthly_occupancy")
    assert scans and all("BroadcastHashJoin" in operators for operators in scans)


@pytest.mark.parametrize("partitions", ["3", "50"])
def test_upsert_joins_and_reads_stored_documents_without_shuffle(
    spark, moved_stay, written_plans, set_conf, partitions
):
    set_conf("spark.sql.shuffle.partitions", partitions)
    merged_df = materialize(
        history.tenancy_upsert(spark, moved_stay, cutoffs=()), "merged"
    )
    assert rows_of(merged_df.select("tenancy_id", "room_id")) == [
        ("t", "next door"),
        ("u", "next door"),
    ]
    scans = find_operators_before_shuffle(written_plans, "merged_tenancies")
    assert scans and all("Join" in operators for operators in scans)
    assert "Exchange" not in written_plans[-1]


def test_overlap_audit_shuffles_only_dates_for_non_overlapping_stays(
    spark, moved_stay, written_plans
):
    assert conflicts.overlapping_tenancies(spark, moved_stay).isEmpty()
    full_row_shuffle_plans = [
        plan for plan in written_plans if "hashpartitioning(tenancy_id" in plan
    ]
    assert full_row_shuffle_plans and all(
        "sieve_word" in plan for plan in full_row_shuffle_plans
    )


def test_reconciliation_partition_count_scales_with_row_count(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr("roomnights.session._ROWS_PER_TASK", 30)
    data_dir = folder_of(
        raw_properties=[make_property("p", "2011-01-01", "2030-12-31")],
        raw_rooms=[make_room()],
    )
    reconciliation_df = quality.operational_totals_reconciliation(spark, data_dir)
    counts = [
        count
        for _, count in rows_of(reconciliation_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(counts) == 243 and max(counts) <= 30


def test_room_nights_are_computed_without_shuffling_stored_stays(
    warehouse, moved_stay, written_plans
):
    assert (
        refresh_and_read_mart(warehouse, moved_stay).first().occupied_room_nights == 4
    )
    mart_plans = [plan for plan in written_plans if "is_occupied" in plan]
    scans = find_operators_before_shuffle(mart_plans, r"mart_(tenancies|stays\w+)")
    assert len(scans) == 2 and all(
        "Window" in operators and "Join" in operators for operators in scans
    )


def test_overlap_candidates_for_changed_booking_are_found_without_shuffle(
    spark, warehouse, moved_stay, written_plans
):
    job = DoubleBookingAlerts(warehouse, read_raw(spark, moved_stay, TENANCIES))
    job.store(read_changes(spark, moved_stay, TENANCIES), 0)
    assert rows_of(job.read().select("tenancy_id_a", "tenancy_id_b")) == [("t", "u")]
    lookup_plans = [
        plan
        for plan in written_plans
        if "AS is_changed" in plan and "alerted_stays" in plan
    ]
    assert (
        lookup_plans
        and find_operators_before_shuffle(lookup_plans, r"alerted_stays\w+") == []
    )


def test_column_profile_scans_one_column_at_a_time_without_sorting(
    spark, moved_stay, plan_of
):
    plan = plan_of(quality.raw_column_profile(spark, moved_stay))
    assert [
        schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ] == [1] * 20
    assert not re.search(r"\bSort\b", plan)
