"""DuckDB reference SQL for the double-booking jobs, used to test the Spark queries."""

from roomnights.models.sql import month_start_sql, with_model_ctes

OVERLAPS = """
    WITH booked AS (SELECT room_id, tenancy_id AS id, check_in_date AS arrives, check_out_date AS leaves
                    FROM tenancies WHERE status = 'active')
    SELECT room_id, one.id AS tenancy_id_a, other.id AS tenancy_id_b,
           greatest(one.arrives, other.arrives) AS overlap_start,
           least(one.leaves, other.leaves) AS overlap_end_exclusive
    FROM booked one JOIN booked other USING (room_id)
    WHERE one.arrives < other.leaves AND other.arrives < one.leaves AND one.id < other.id"""


def connected_components_sql(nodes: str) -> str:
    """Build SQL that sets each node's ``group_id`` to the smallest node reachable via ``links(node, neighbour)``."""
    return f"""
        WITH RECURSIVE reached(node, label) AS (
            SELECT node, node FROM {nodes}
            UNION SELECT neighbour, label FROM reached JOIN links USING (node) WHERE label < neighbour)
        SELECT node, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size,
               (SELECT count(*) FROM links WHERE links.node = reached.node) AS degree
        FROM reached GROUP BY node"""


OVERLAPPING_TENANCIES_SQL = with_model_ctes(OVERLAPS)
DOUBLE_BOOKED_NIGHTS_SQL = with_model_ctes(f"""
    SELECT {month_start_sql("night")} AS month, property_id, count(*) AS double_booked_nights,
           sum(depth - 1)::BIGINT AS excess_bookings, count(DISTINCT room_id) AS rooms_affected,
           max(depth) AS peak_depth
    FROM property_nights
    JOIN (SELECT room_id, night, count(DISTINCT tenancy_id) AS depth FROM stay_nights GROUP BY ALL)
    USING (room_id, night)
    WHERE depth > 1 GROUP BY ALL""")
OVERLAP_CONFLICT_GROUPS_SQL = with_model_ctes(
    f"SELECT node AS tenancy_id, group_id, group_size, degree AS partner_count FROM ({connected_components_sql('links')})",
    pairs=OVERLAPS,
    links="""
        SELECT tenancy_id_a AS node, tenancy_id_b AS neighbour FROM pairs
        UNION SELECT tenancy_id_b, tenancy_id_a FROM pairs""",
)
