"""Non-incremental DuckDB reference SQL for testing the Spark change data capture (CDC) jobs."""

from roomnights.models.sql import (
    NIGHT_COUNTS,
    PROPERTY_COLUMNS,
    ROOM_COLUMNS,
    TENANCY_COLUMNS,
    date_range_sql,
    month_start_sql,
    with_model_ctes,
    timestamp_of,
    utc_timestamp_sql,
)
from roomnights.sources.schemas import PROPERTIES, ROOMS, TENANCIES, Entity

_STAGING_COLUMNS = {
    PROPERTIES: PROPERTY_COLUMNS,
    ROOMS: ROOM_COLUMNS,
    TENANCIES: TENANCY_COLUMNS,
}


def latest_versions_sql(entity: Entity, ingested_before: str = "infinity") -> str:
    sort_keys = [
        timestamp_of("updatedAt"),
        "ingested_at",
        "change_id",
        *entity.raw_columns,
    ]
    return f"""
        SELECT {_STAGING_COLUMNS[entity]}, change_id
        FROM (FROM (FROM {entity.raw_table}
                    UNION ALL BY NAME FROM {entity.feed} WHERE {utc_timestamp_sql("ingested_at")} < TIMESTAMP '{ingested_before}')
              QUALIFY row_number() OVER (
                  PARTITION BY _id ORDER BY {", ".join(f"{key} DESC NULLS LAST" for key in sort_keys)}) = 1)"""


def _history(entity: Entity, tracked_columns: str) -> str:
    key = entity.key
    return f"""
        WITH edits AS (
            FROM (SELECT {_STAGING_COLUMNS[entity]}, ingested_at, change_id FROM {entity.feed}) WHERE updated_at IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, updated_at ORDER BY ingested_at DESC, change_id DESC) = 1),
        openings AS (
            FROM edits
            QUALIFY ({tracked_columns}) IS DISTINCT FROM lag(({tracked_columns})) OVER (PARTITION BY {key} ORDER BY updated_at))
        SELECT {key}, row_number() OVER in_order::INT AS version_no, {tracked_columns}, updated_at AS valid_from,
               lead(updated_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
        FROM openings WINDOW in_order AS (PARTITION BY {key} ORDER BY updated_at)"""


CORRECTED_MART = with_model_ctes("FROM mart", tenancies=latest_versions_sql(TENANCIES))
_BACKFILL_PREDICATE = "month BETWEEN DATE '2025-07-01' AND DATE '2025-12-01'"

TENANCY_UPSERT_SQL = latest_versions_sql(TENANCIES)
INVENTORY_UPSERT_SQL = f"""
    SELECT room_id, r.property_id, room_number, room_type, r.deleted_at AS room_deleted_at,
           p.property_id IS NOT NULL AS property_known, property_name, city, lease_start_date, lease_end_date,
           p.deleted_at AS property_deleted_at
    FROM ({latest_versions_sql(ROOMS)}) r LEFT JOIN ({latest_versions_sql(PROPERTIES)}) p ON p.property_id = r.property_id"""
PROPERTY_HISTORY_SQL = _history(
    PROPERTIES, "property_name, city, lease_start_date, lease_end_date, deleted_at"
)
ROOM_HISTORY_SQL = _history(ROOMS, "property_id, room_number, room_type, deleted_at")
INCREMENTAL_MART_REFRESH_SQL = with_model_ctes(
    "FROM mart",
    **{entity.name: latest_versions_sql(entity) for entity in _STAGING_COLUMNS},
)
MART_BACKFILL_SQL = f"""
    SELECT *, true AS backfilled FROM ({CORRECTED_MART}) WHERE {_BACKFILL_PREDICATE}
    UNION ALL SELECT *, false FROM ({with_model_ctes("FROM mart")}) WHERE NOT {_BACKFILL_PREDICATE}"""
MART_RESTATEMENTS_SQL = f"""
    SELECT was.month, was.property_id, was.property_name, was.city, was.available_room_nights,
           was.occupied_room_nights AS published_occupied, now.occupied_room_nights AS corrected_occupied,
           corrected_occupied - published_occupied AS night_change,
           night_change / was.available_room_nights AS rate_change
    FROM ({with_model_ctes("FROM mart")}) was JOIN ({CORRECTED_MART}) now
      ON was.month = now.month AND was.property_id = now.property_id
     AND was.property_name IS NOT DISTINCT FROM now.property_name AND was.city IS NOT DISTINCT FROM now.city
    WHERE was.month < DATE '2026-01-01' AND night_change <> 0"""
OCCUPANCY_FROM_ROOM_ACTIVATION_SQL = with_model_ctes(
    f"""
    SELECT {month_start_sql("night")} AS month, property_id, property_name, city,
           count(*) AS assumed_room_nights, count(*) FILTER (is_occupied) / count(*) AS assumed_rate,
           count(*) FILTER (is_active) AS available_room_nights,
           count(*) FILTER (is_active AND is_occupied) AS occupied_room_nights,
           occupied_room_nights / nullif(available_room_nights, 0) AS occupancy_rate
    FROM (SELECT *, (night >= activated) IS NOT FALSE AS is_active FROM nights LEFT JOIN activations USING (room_id))
    GROUP BY 1, 2, 3, 4""",
    activations=f"""
        SELECT _id AS room_id, min({timestamp_of("updatedAt")})::DATE AS activated FROM room_changes GROUP BY 1""",
)
OCCUPANCY_BY_HISTORIC_ROOM_TYPE_SQL = with_model_ctes(
    f"""
    SELECT {month_start_sql("night")} AS month, room_type, {NIGHT_COUNTS}
    FROM (SELECT DISTINCT room_id, night, is_occupied FROM nights) n
    ASOF LEFT JOIN versions v ON n.room_id = v.room_id AND n.night::TIMESTAMP >= v.valid_from
    GROUP BY ALL""",
    versions=ROOM_HISTORY_SQL,
)
BOOKING_PACE_SQL = with_model_ctes(
    """
    SELECT *, booked_room_nights / available_room_nights AS booked_rate,
           booked_room_nights - lag(booked_room_nights) OVER (PARTITION BY month ORDER BY as_of_date) AS pickup_nights
    FROM snapshots""",
    offered="SELECT DISTINCT room_id, night FROM nights WHERE year(night) = 2026",
    snapshots=" UNION ALL ".join(
        f"""SELECT DATE '{as_of_date}' AS as_of_date, {month_start_sql("night")} AS month, count(*) AS available_room_nights,
                   count(booked.room_id) AS booked_room_nights
            FROM offered LEFT JOIN (
                SELECT DISTINCT room_id, {date_range_sql("check_in_date", "check_out_date")} AS night
                FROM ({latest_versions_sql(TENANCIES, as_of_date)}) WHERE status = 'active') booked USING (room_id, night)
            GROUP BY ALL"""
        for as_of_date in [f"2026-{month:02}-01" for month in range(1, 8)]
    ),
)


def _mart_as_of_run_sql(run_date: str) -> str:
    retained_sql = f"SELECT DATE '{run_date}' AS run_date, * FROM mart WHERE last_day(month) + 1 + 3650 > DATE '{run_date}'"
    return with_model_ctes(
        retained_sql,
        **{
            entity.name: latest_versions_sql(entity, run_date)
            for entity in _STAGING_COLUMNS
        },
    )


SCHEDULED_RUNS_SQL = f"""
    WITH marts AS MATERIALIZED ({" UNION ALL ".join(f"({_mart_as_of_run_sql(f'2026-{month:02}-01')})" for month in range(1, 8))}),
    sides AS (
        SELECT *, true AS is_after FROM marts
        UNION ALL SELECT * REPLACE (last_day(run_date) + 1 AS run_date), false FROM marts
                  WHERE marts.run_date < DATE '2026-07-01'),
    compared AS (
        SELECT run_date, month, bool_or(is_after) AS is_there, NOT bool_and(is_after) AS was_there,
               count(*) = 1 OR count(DISTINCT (available_room_nights, occupied_room_nights)) = 2 AS differs,
               sum(if(is_after, available_room_nights, 0)) AS available,
               sum(if(is_after, occupied_room_nights, 0)) AS occupied
        FROM sides GROUP BY run_date, month, property_id, property_name, city)
    SELECT run_date, month,
           CASE WHEN last_day(month) + 1 + 3650 <= run_date THEN 'expired' WHEN NOT bool_or(is_there) THEN 'emptied'
                WHEN NOT bool_or(was_there) THEN 'created' WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged'
           END AS outcome,
           count(*) FILTER (is_there) AS row_count, count(*) FILTER (differs) AS changed_rows,
           sum(available)::BIGINT AS available_room_nights, sum(occupied)::BIGINT AS occupied_room_nights
    FROM compared GROUP BY run_date, month"""
