"""DuckDB reference queries that compute the business analyses at nightly grain, used to test the Spark queries."""

from roomnights.conflicts.sql import connected_components_sql
from roomnights.models.sql import (
    NIGHT_COUNTS,
    PROPERTY_MONTHS,
    month_start_sql,
    with_model_ctes,
)

_DISTINCT_STAYS = "SELECT DISTINCT room_id, check_in_date, check_out_date FROM stays"
_ROOM_PROPERTY_PAIRS = (
    "SELECT DISTINCT room_id, property_id FROM rooms WHERE property_id IS NOT NULL"
)
_PERIODS = {
    level: f"date_trunc('{level}', month)::DATE"
    for level in ("month", "quarter", "year")
}
_PERIODS["all"] = "NULL::DATE"
_SCOPES = {"property": "property_id", "city": "city", "portfolio": "NULL::VARCHAR"}

OCCUPANCY_ROLLUP_SQL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{level}' AS period_level, {start} AS period_start, '{scope}' AS scope, {key} AS scope_key,
                   sum(COLUMNS('_room_nights$'))::BIGINT,
                   sum(mart.occupied_room_nights) / sum(mart.available_room_nights) AS occupancy_rate
            FROM mart GROUP BY 1, 2, 3, 4 HAVING count(*) > 0"""
        for level, start in _PERIODS.items()
        for scope, key in _SCOPES.items()
    )
)
OCCUPANCY_TRENDS_SQL = with_model_ctes(
    """
    SELECT this.*,
           this.occupancy_rate - min(past.occupancy_rate) FILTER (date_diff('month', past.month, this.month) = 1)
               AS month_change,
           this.occupancy_rate - min(past.occupancy_rate) FILTER (date_diff('month', past.month, this.month) = 12)
               AS year_change,
           sum(past.occupied_room_nights) FILTER (date_diff('month', past.month, this.month) < 12)
               / sum(past.available_room_nights) FILTER (date_diff('month', past.month, this.month) < 12)
               AS trailing_rate,
           (count(*) FILTER (date_diff('month', past.month, this.month) < 12))::INT AS trailing_months
    FROM months this JOIN months past
      ON past.property_id = this.property_id AND date_diff('month', past.month, this.month) BETWEEN 0 AND 12
    GROUP BY 1, 2, 3, 4, 5""",
    months=PROPERTY_MONTHS,
)
DAILY_CITY_OCCUPANCY_SQL = with_model_ctes(
    """
    SELECT *, occupied_rooms / available_rooms AS occupancy_rate,
           sum(occupied_rooms) OVER week / sum(available_rooms) OVER week AS rate_7d
    FROM (SELECT city, night AS calendar_date, count(DISTINCT room_id) AS available_rooms,
                 count(DISTINCT room_id) FILTER (is_occupied) AS occupied_rooms FROM nights GROUP BY ALL)
    WINDOW week AS (PARTITION BY city ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING)"""
)
CITY_PROPERTY_RANKING_SQL = with_model_ctes(
    """
    SELECT year, city, side,
           row_number() OVER (peers ORDER BY sign * occupancy_rate, -available_room_nights, property_id)::INT AS place,
           property_id, available_room_nights, occupied_room_nights, occupancy_rate,
           sum(occupied_room_nights) OVER peers / sum(available_room_nights) OVER peers AS city_rate
    FROM years, (VALUES ('best', -1), ('worst', 1)) AS sides(side, sign)
    WINDOW peers AS (PARTITION BY year, city, side) QUALIFY place <= 3""",
    years=f"""
        SELECT year(night)::INT AS year, city, property_id, {NIGHT_COUNTS}
        FROM (SELECT DISTINCT * EXCLUDE (property_name) FROM nights) GROUP BY ALL""",
)
LEASE_UP_TIME_SQL = with_model_ctes(
    """
    SELECT *, (filled_on - opened_on)::INT AS days_to_fill,
           CASE WHEN filled_on IS NOT NULL THEN (
               SELECT count(*) FROM property_nights n
               WHERE n.property_id = p.property_id AND night < filled_on AND NOT is_occupied)
           END AS vacant_nights_until_filled
    FROM (SELECT property_id, min(night) AS opened_on, arg_min(available, night) AS opening_rooms,
                 min(night) FILTER (occupied * 100 >= available * 80) AS filled_on FROM days GROUP BY ALL) p""",
    days="""
        SELECT property_id, night, count(*) AS available, count(*) FILTER (is_occupied) AS occupied
        FROM property_nights GROUP BY ALL""",
)
CAPACITY_LOST_TO_DELETION_SQL = with_model_ctes("""
    SELECT property_id, year(night)::INT AS year, count(*) AS leased_room_nights,
           count(*) FILTER (closed) AS lost_to_property_deletion,
           count(*) FILTER (gone AND NOT closed) AS lost_to_room_deletion,
           count(*) FILTER (NOT gone) AS available_room_nights
    FROM (SELECT property_id, room_id, night, bool_and(property_gone) AS closed,
                 bool_and(property_gone OR room_gone) AS gone FROM leased_nights GROUP BY ALL)
    GROUP BY ALL""")
LEASE_EXPIRY_EXPOSURE_SQL = with_model_ctes(
    """
    SELECT property_id, night AS last_available_date, count(DISTINCT closing.room_id) AS closing_rooms,
           count(DISTINCT tenancy_id) AS stranded_tenancies, count(DISTINCT tenant_id) AS stranded_tenants,
           (SELECT avg(is_occupied::INT) FROM property_nights n
            WHERE n.property_id = closing.property_id AND year(n.night) = 2025) AS rate_2025
    FROM closing LEFT JOIN stays ON stays.room_id = closing.room_id AND check_out_date - 1 > night
    WHERE year(night) IN (2026, 2027) GROUP BY 1, 2""",
    closing="FROM property_nights QUALIFY night = max(night) OVER (PARTITION BY property_id)",
)
FREE_ROOM_SEARCH_SQL = with_model_ctes(
    """
    SELECT property_id, room_id, spell_start AS free_from, spell_end_exclusive AS free_until_exclusive,
           nights AS free_nights
    FROM spells
    WHERE NOT is_occupied AND spell_start <= DATE '2026-02-01' AND spell_end_exclusive >= DATE '2026-03-01'"""
)
VACANCY_SURVIVAL_SQL = with_model_ctes(
    "SELECT *, product(1 - relet / at_risk) OVER (ORDER BY duration_nights) AS still_vacant_share FROM durations",
    vacancies="""
        SELECT (least(spell_end_exclusive, DATE '2026-01-01') - spell_start)::INT AS duration_nights,
               spell_end_exclusive < DATE '2026-01-01'
                   AND (lead(spell_start) OVER room = spell_end_exclusive) IS TRUE AS is_relet
        FROM spells WINDOW room AS (PARTITION BY property_id, room_id ORDER BY spell_start)
        QUALIFY lag(spell_end_exclusive) OVER room = spell_start AND NOT is_occupied
            AND spell_start < DATE '2026-01-01'""",
    durations="""
        SELECT duration_nights,
               (SELECT count(*) FROM vacancies other WHERE other.duration_nights >= v.duration_nights) AS at_risk,
               count(*) FILTER (is_relet) AS relet, count(*) FILTER (NOT is_relet) AS censored
        FROM vacancies v GROUP BY duration_nights""",
)
CANCELLED_NIGHTS_RESOLD_SQL = with_model_ctes(f"""
    SELECT {month_start_sql("night")} AS month, property_id, count(*) AS cancelled_nights,
           count(*) FILTER (is_occupied) AS resold_nights, cancelled_nights - resold_nights AS lost_nights,
           resold_nights / cancelled_nights AS resale_rate
    FROM property_nights n
    WHERE EXISTS (FROM tenancies t WHERE t.room_id = n.room_id AND status = 'cancelled'
                  AND night BETWEEN check_in_date AND check_out_date - 1)
    GROUP BY 1, 2""")
MONTHLY_TURNOVER_SQL = with_model_ctes(
    f"""
    SELECT {month_start_sql("day")} AS month, property_id, count(*) FILTER (change = 1) AS move_ins,
           count(*) FILTER (change = -1) AS move_outs, sum(change)::BIGINT AS net_change,
           count(DISTINCT (room_id, day)) FILTER (both_ways) AS same_day_changeovers
    FROM (SELECT *, count(DISTINCT change) OVER (PARTITION BY room_id, day) = 2 AS both_ways FROM moves)
    JOIN ({_ROOM_PROPERTY_PAIRS}) USING (room_id) GROUP BY ALL""",
    moves=f"""
        SELECT room_id, unnest([check_in_date, check_out_date]) AS day, unnest([1, -1]) AS change
        FROM ({_DISTINCT_STAYS})""",
)
STAY_LENGTH_DISTRIBUTION_SQL = with_model_ctes(f"""
    SELECT check_in_year, room_type, len(lengths) AS stay_count, list_avg(lengths) AS mean_nights,
           lengths[1] AS min_nights, lengths[(stay_count + 1) // 2] AS p50_nights,
           lengths[(stay_count * 9 + 9) // 10] AS p90_nights, lengths[-1] AS max_nights
    FROM (SELECT year(check_in_date)::INT AS check_in_year, room_type,
                 list_sort(list((check_out_date - check_in_date)::INT)) AS lengths
          FROM ({_DISTINCT_STAYS}) LEFT JOIN (SELECT DISTINCT room_id, room_type FROM rooms) USING (room_id)
          GROUP BY ALL)""")
TENANT_PEAK_ROOMS_SQL = with_model_ctes("""
    SELECT tenant_id, max(held) AS peak_rooms, first(night ORDER BY held DESC, night) AS first_peak_date,
           count(*) AS multi_room_nights
    FROM (SELECT tenant_id, night, count(DISTINCT room_id) AS held FROM stay_nights GROUP BY ALL)
    WHERE held > 1 AND tenant_id IS NOT NULL GROUP BY ALL""")
TENANT_RESIDENCIES_SQL = with_model_ctes(
    """
    SELECT r.*, count(*) AS stay_count, count(DISTINCT room_id) AS room_count,
           (residency_start - lag(residency_end_exclusive)
                              OVER (PARTITION BY r.tenant_id ORDER BY residency_start))::INT
               AS days_since_previous
    FROM residencies r JOIN (SELECT DISTINCT tenant_id, room_id, check_in_date, check_out_date FROM stays) s
      ON s.tenant_id = r.tenant_id AND check_in_date BETWEEN residency_start AND residency_end_exclusive
    GROUP BY 1, 2, 3, 4""",
    residencies="""
        SELECT tenant_id, min(night) AS residency_start, max(night) + 1 AS residency_end_exclusive,
               count(DISTINCT night) AS nights
        FROM (SELECT *, night - dense_rank() OVER (PARTITION BY tenant_id ORDER BY night)::INT AS island
              FROM stay_nights)
        GROUP BY tenant_id, island""",
)
TENANT_COHORT_RETENTION_SQL = with_model_ctes(
    """
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(*) AS resident_tenants, count(*) / cohort_size AS retention_rate
    FROM resident JOIN cohorts USING (tenant_id) GROUP BY 1, 2, 3""",
    resident=f"""
        SELECT DISTINCT tenant_id, {month_start_sql("night")} AS month FROM stay_nights
        WHERE tenant_id IS NOT NULL AND night < DATE '2026-01-01'""",
    cohorts="""
        SELECT tenant_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
        FROM resident GROUP BY tenant_id""",
)
PROPERTY_TRANSFER_GROUPS_SQL = with_model_ctes(
    f"SELECT node AS property_id, group_id, group_size, degree AS link_count FROM ({connected_components_sql('nodes')})",
    nodes=f"SELECT DISTINCT property_id AS node FROM ({_ROOM_PROPERTY_PAIRS})",
    placed=f"FROM stays JOIN ({_ROOM_PROPERTY_PAIRS}) USING (room_id)",
    links="""
        SELECT node, neighbour
        FROM (SELECT was.tenant_id, unnest([was.property_id, now.property_id]) AS node,
                     unnest([now.property_id, was.property_id]) AS neighbour
              FROM placed was JOIN placed now
              ON was.tenant_id = now.tenant_id AND was.check_out_date = now.check_in_date)
        WHERE node <> neighbour GROUP BY ALL HAVING count(DISTINCT tenant_id) >= 2""",
)

# Exact baselines for the two sketch-based approximate queries.
GAP_LENGTHS_SQL = with_model_ctes("""
    SELECT property_id, list(nights ORDER BY nights) AS lengths
    FROM (FROM spells WINDOW room AS (PARTITION BY property_id, room_id ORDER BY spell_start)
          QUALIFY lag(spell_end_exclusive) OVER room = spell_start
              AND lead(spell_start) OVER room = spell_end_exclusive)
    WHERE NOT is_occupied GROUP BY ROLLUP (property_id) HAVING count(*) > 0""")
EXACT_DISTINCT_TENANTS_SQL = with_model_ctes("""
    SELECT ['city_year', 'city', 'year', 'total'][grouping(city, year) + 1] AS level, city, year,
           count(DISTINCT tenant_id) AS tenants
    FROM (SELECT city, year(night)::INT AS year, tenant_id FROM nights JOIN stay_nights USING (room_id, night))
    GROUP BY CUBE (city, year) HAVING tenants > 0""")
