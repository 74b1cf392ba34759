"""Tests for data quality diagnostics and repair suggestions, using synthetic documents and defects."""

from roomnights.quality import queries
from tests.comparison import rows_of
from tests.datasets import make_property, make_room, make_stay


def test_exclusion_reason_comes_from_duplicate_closest_to_qualifying(spark, folder_of):
    data_dir = folder_of(
        raw_properties=[
            make_property("p"),
            make_property("p", end=None),
            make_property("undated", end="tbc"),
            make_property("reversed", end=None),
            make_property("reversed", end="2028-01-31"),
            make_property("deleted", deletedAt="2028-02-01 18:00:00"),
            make_property("bare"),
            make_property("gutted"),
        ],
        raw_rooms=[
            make_room("r", "p"),
            make_room("r", None),
            make_room("loose", None),
            make_room("lost", "nowhere"),
            make_room("waiting", "undated"),
            make_room("gone", "gutted", deletedAt="2028-02-01"),
        ],
    )
    assert rows_of(queries.mart_exclusions(spark, data_dir)) == [
        ("property", "bare", "no_rooms"),
        ("property", "deleted", "deleted_before_lease"),
        ("property", "gutted", "rooms_deleted_before_lease"),
        ("property", "reversed", "reversed_lease"),
        ("property", "undated", "missing_lease_date"),
        ("room", "gone", "deleted_before_lease"),
        ("room", "loose", "no_property"),
        ("room", "lost", "unknown_property"),
        ("room", "waiting", "property_never_available"),
    ]


def test_reference_is_repairable_only_when_match_is_unambiguous(spark, folder_of):
    rooms = [make_room(room_id) for room_id in ("r1", "r1", "twin", "Twin")]
    stays = [
        make_stay("t", None, None, room_id)
        for room_id in ("r1", "R1", "R1", "\u00a0r1 ", "TWIN", "r2", None)
    ]
    repairs_df = queries.repairable_references(
        spark, folder_of(raw_rooms=rooms, raw_tenancies=stays)
    )
    assert [row[2:] for row in rows_of(repairs_df)] == [
        ("R1", "r1", 2),
        ("\u00a0r1 ", "r1", 1),
    ]


def test_conflicting_duplicates_compares_staged_values_not_raw_strings(
    spark, folder_of
):
    # Both instants map to the same local time in the session time zone (DST overlap).
    first_ts = "2024-04-06T13:30:00Z"
    second_ts = "2024-04-06T14:30:00Z"
    stays = [
        make_stay("respelt", "2028-02-01", None),
        make_stay("respelt", "2028-2-1", "tbc", status=" Active"),
        make_stay("edited", "2028-02-01", None, updatedAt=first_ts),
        *[make_stay("edited", "2028-02-01", "2028-02-09", updatedAt=second_ts)] * 2,
    ]
    assert rows_of(
        queries.conflicting_duplicates(spark, folder_of(raw_tenancies=stays))
    ) == [
        ("stg_tenancies", "edited", "check_out_date", 3, 2),
        ("stg_tenancies", "edited", "updated_at", 3, 2),
    ]
