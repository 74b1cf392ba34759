"""Reference DuckDB SQL for the final results of the streaming jobs, used to test the Spark queries."""

from roomnights.conflicts.sql import OVERLAPS
from roomnights.history.sql import CORRECTED_MART, latest_versions_sql
from roomnights.ingest.sql import EXPORT_CTES
from roomnights.models.sql import (
    TENANCY_COLUMNS,
    with_model_ctes,
    utc_timestamp_sql,
    with_ctes,
)
from roomnights.sources.schemas import TENANCIES

_DELIVERIES_SQL = f"SELECT {TENANCY_COLUMNS}, change_id, {utc_timestamp_sql('ingested_at')} AS arrived FROM tenancy_changes"

STREAM_EXPORT_INGEST_SQL = with_ctes(
    EXPORT_CTES,
    """
    SELECT batch_id, entity, coalesce(reason, 'accepted') AS outcome, count(*) AS line_count,
           count(DISTINCT file_name) AS file_count
    FROM verdicts GROUP BY ALL""",
)
STREAM_DEDUPLICATE_CHANGES_SQL = (
    "SELECT DISTINCT * EXCLUDE (change_id, ingested_at) FROM tenancy_changes"
)
STREAM_TENANCY_STATE_SQL = f"""
    SELECT * EXCLUDE (arrived), count(*) OVER tenancy AS delivery_count,
           count(*) FILTER (status = 'cancelled') OVER tenancy > 0 AS ever_cancelled
    FROM ({_DELIVERIES_SQL}) WINDOW tenancy AS (PARTITION BY tenancy_id)
    QUALIFY row_number() OVER (tenancy ORDER BY updated_at DESC NULLS LAST, arrived DESC, change_id DESC) = 1"""
STREAM_DAILY_ACTIVITY_SQL = f"""
    SELECT updated_at::DATE AS event_date, if(status IN ('active', 'cancelled'), status, 'other') AS status_group,
           count(*) FILTER (arrived <= updated_at + INTERVAL 48 HOURS) AS on_time_count,
           count(*) - on_time_count AS late_count
    FROM ({_DELIVERIES_SQL}) GROUP BY 1, 2"""
STREAM_MONTHLY_OCCUPANCY_SQL = CORRECTED_MART
STREAM_DOUBLE_BOOKING_ALERTS_SQL = with_model_ctes(
    f"""
    FROM ({OVERLAPS})
    WHERE overlap_start < overlap_end_exclusive
      AND (tenancy_id_a IN (FROM streamed) OR tenancy_id_b IN (FROM streamed))""",
    tenancies=latest_versions_sql(TENANCIES),
    streamed="SELECT tenancy_id FROM tenancies WHERE change_id IS NOT NULL",
)
STREAM_ORPHAN_ALERTS_SQL = """
    SELECT change_id, ingested_at, _id AS tenancy_id, roomId AS room_id FROM tenancy_changes t
    WHERE roomId IS NOT NULL AND roomId NOT IN (SELECT _id FROM raw_rooms)
      AND NOT EXISTS (FROM room_changes r
                      WHERE r._id = t.roomId AND r.ingested_at <= t.ingested_at + INTERVAL 1 HOUR)"""
