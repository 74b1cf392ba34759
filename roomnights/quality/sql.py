"""DuckDB reference SQL for the data tests, audits and monitors, used to verify the Spark queries."""

from collections.abc import Iterable

from roomnights.conflicts.sql import OVERLAPS
from roomnights.ingest.sql import EXPORT_CTES
from roomnights.models.sql import (
    PROPERTY_MONTHS,
    STAGED_COLUMNS,
    date_of,
    date_range_sql,
    folded,
    month_start_sql,
    with_model_ctes,
    timestamp_of,
    utc_timestamp_sql,
    with_ctes,
)
from roomnights.sources.schemas import ENTITIES, PROPERTIES, ROOMS, TENANCIES, Entity

_REQUIRED = [
    ("properties", "property_id", "property_id"),
    ("properties", "property_id", "lease_start_date"),
    ("properties", "property_id", "lease_end_date"),
    ("rooms", "room_id", "room_id"),
    ("rooms", "room_id", "property_id"),
    ("tenancies", "tenancy_id", "tenancy_id"),
    ("tenancies", "tenancy_id", "room_id"),
    ("tenancies", "tenancy_id", "status"),
]
_MART_REQUIRED = [
    "month",
    "property_id",
    "available_room_nights",
    "occupied_room_nights",
    "occupancy_rate",
]


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({statement})" for statement in statements)


def period_coverage_sql(mart: str) -> str:
    return f"""
        SELECT *, (expected_min_month <> actual_min_month OR expected_max_month <> actual_max_month) IS TRUE AS failed
        FROM (SELECT (SELECT min({month_start_sql("lease_start_date")}) FROM leases) AS expected_min_month,
                     (SELECT max({month_start_sql("last_available_date")}) FROM leases) AS expected_max_month,
                     (SELECT min(month) FROM {mart}) AS actual_min_month,
                     (SELECT max(month) FROM {mart}) AS actual_max_month)"""


_NULLS = _union_all(
    f"""SELECT 'stg_{table}' AS relation_name, '{column}' AS column_name, {key} AS record_id
        FROM {table} WHERE {column} IS NULL"""
    for table, key, column in _REQUIRED
)
_DUPLICATES = _union_all(
    f"""SELECT '{entity.staging_view}' AS relation_name, '{entity.key}' AS column_name, {entity.key} AS id_value,
        count(*) AS n_records FROM {entity.name} GROUP BY ALL HAVING count({entity.key}) > 1"""
    for entity in ENTITIES
)
_ORPHANS = """
    SELECT 'stg_rooms' AS relation_name, 'property_id' AS column_name, room_id AS record_id, property_id AS missing_key
    FROM rooms ANTI JOIN properties USING (property_id) WHERE property_id IS NOT NULL
    UNION ALL SELECT 'stg_tenancies', 'room_id', tenancy_id, room_id
    FROM tenancies ANTI JOIN rooms USING (room_id) WHERE room_id IS NOT NULL"""
_UNKNOWN_STATUSES = "SELECT status, count(*) AS n_records FROM tenancies WHERE status NOT IN ('active', 'cancelled') GROUP BY 1"
_DELETED = _union_all(
    f"""SELECT '{entity.singular}' AS entity_type, {entity.key} AS entity_id, deleted_at
        FROM {entity.name} WHERE deleted_at IS NOT NULL"""
    for entity in (PROPERTIES, ROOMS)
)
_CANCELLED = "FROM tenancies WHERE status = 'cancelled'"
_ROW_COUNTS = _union_all(
    f"SELECT '{name}' AS relation_name, count(*) AS row_count FROM {table}"
    for entity in ENTITIES
    for name, table in (
        (entity.raw_table, entity.raw_table),
        (entity.staging_view, entity.name),
    )
)
_OVER_CAPACITY = "FROM mart WHERE available_room_nights < occupied_room_nights"
_IMPOSSIBLE_RATE = "FROM mart WHERE occupancy_rate NOT BETWEEN 0 AND 1"

# One (relation, check, column, failure query) tuple per declared test.
_TESTS = [
    *[
        (f"stg_{table}", "not_null", column, f"FROM {table} WHERE {column} IS NULL")
        for table, _, column in _REQUIRED
    ],
    *[
        (
            e.staging_view,
            "unique",
            e.key,
            f"FROM ({_DUPLICATES}) WHERE column_name = '{e.key}'",
        )
        for e in ENTITIES
    ],
    (
        "stg_rooms",
        "relationships",
        "property_id",
        f"FROM ({_ORPHANS}) WHERE column_name = 'property_id'",
    ),
    (
        "stg_tenancies",
        "relationships",
        "room_id",
        f"FROM ({_ORPHANS}) WHERE column_name = 'room_id'",
    ),
    ("stg_tenancies", "accepted_values", "status", _UNKNOWN_STATUSES),
    *[
        ("monthly_occupancy", "not_null", column, f"FROM mart WHERE {column} IS NULL")
        for column in _MART_REQUIRED
    ],
    ("monthly_occupancy", "rate_in_range", "", _IMPOSSIBLE_RATE),
    ("monthly_occupancy", "occupied_within_available", "", _OVER_CAPACITY),
    (
        "monthly_occupancy",
        "period_coverage",
        "",
        f"FROM ({period_coverage_sql('mart')}) WHERE failed",
    ),
]
TEST_FAILURES = _union_all(
    f"""SELECT '{relation}' AS relation_name, '{check}' AS check_name, nullif('{column}', '') AS column_name,
        count(*) AS failures FROM ({failure_query})"""
    for relation, check, column, failure_query in _TESTS
)
AUDIT_SECTIONS = {
    "row_counts": _ROW_COUNTS,
    "soft_deleted": _DELETED,
    "cancelled": _CANCELLED,
    "overlaps": OVERLAPS,
    "monthly_report": "FROM mart",
    "over_capacity": _OVER_CAPACITY,
    "rate_out_of_range": _IMPOSSIBLE_RATE,
}

CHECK_NOT_NULL_SQL = with_model_ctes(_NULLS)
CHECK_UNIQUE_SQL = with_model_ctes(_DUPLICATES)
CHECK_RELATIONSHIPS_SQL = with_model_ctes(_ORPHANS)
CHECK_ACCEPTED_VALUES_SQL = with_model_ctes(_UNKNOWN_STATUSES)
CHECK_SUITE_SQL = with_model_ctes(
    f"SELECT *, failures = 0 AS passed FROM ({TEST_FAILURES})"
)
ROW_COUNT_RECONCILIATION_SQL = with_model_ctes(_ROW_COUNTS)
SOFT_DELETED_ENTITIES_SQL = with_model_ctes(_DELETED)
CANCELLED_TENANCIES_SQL = with_model_ctes(_CANCELLED)
STAYS_OUTSIDE_AVAILABILITY_SQL = with_model_ctes("""
    SELECT *, CASE WHEN NOT EXISTS (FROM rooms r WHERE r.room_id = s.room_id) THEN 'unknown_room'
                   WHEN NOT EXISTS (FROM nights n WHERE n.room_id = s.room_id) THEN 'never_available'
                   WHEN outside_nights = stay_nights THEN 'fully_outside' ELSE 'partly_outside' END AS reason
    FROM (SELECT tenancy_id, room_id, check_in_date, check_out_date, check_out_date - check_in_date AS stay_nights,
                 count(DISTINCT night) AS outside_nights
          FROM stay_nights ANTI JOIN nights USING (room_id, night) GROUP BY ALL) s""")
MONTHLY_REPORT_SQL = with_model_ctes(
    "SELECT *, rank() OVER (ORDER BY month, property_name NULLS FIRST) AS report_rank FROM mart"
)
MONTHLY_PREVIEW_SQL = with_model_ctes("""
    SELECT row_number() OVER (ORDER BY month, property_id, property_name NULLS FIRST, city NULLS FIRST)::INT AS row_no,
           *, count(*) OVER () AS mart_rows
    FROM mart QUALIFY row_no <= 100""")
VALIDATION_REPORT_SQL = with_model_ctes(
    _union_all(
        f"SELECT {section_no} AS section_no, '{section}' AS section, count(*) AS row_count FROM ({query})"
        for section_no, (section, query) in enumerate(AUDIT_SECTIONS.items(), start=1)
    )
)
UNPARSEABLE_VALUES_SQL = _union_all(
    f"""SELECT '{entity.raw_table}' AS relation_name, '{field.raw}' AS column_name, _id AS record_id,
               {field.raw} AS raw_value
        FROM {entity.raw_table}
        WHERE raw_value IS NOT NULL AND {(date_of if field.kind == "date" else timestamp_of)(field.raw)} IS NULL"""
    for entity in ENTITIES
    for field in entity.fields
    if field.kind in ("date", "timestamp")
)
RAW_COLUMN_PROFILE_SQL = _union_all(
    f"""SELECT '{entity.raw_table}' AS relation_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(text) AS null_count, count(*) FILTER (text = '') AS empty_count,
               count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
               first(text ORDER BY copies DESC, text) AS top_value, coalesce(max(copies), 0) AS top_count
        FROM (SELECT {column} AS text, count({column}) OVER (PARTITION BY {column}) AS copies
              FROM {entity.raw_table})"""
    for entity in ENTITIES
    for column in entity.raw_columns
)
SOURCE_FRESHNESS_SQL = _union_all(
    f"""SELECT '{entity.feed}' AS feed, count(*) AS delivery_count, max(arrived) AS last_ingested_at,
               max(edited) AS last_updated_at,
               date_sub('second', max(arrived), TIMESTAMP '2026-07-01') AS age_seconds,
               count(*) FILTER (arrived > edited + INTERVAL 24 HOURS) AS late_count,
               count(*) - count(edited) AS undated_count, (age_seconds <= 86400) IS NOT TRUE AS is_stale
        FROM (SELECT {utc_timestamp_sql("ingested_at")} AS arrived, {timestamp_of("updatedAt")} AS edited FROM {entity.feed})
        WHERE arrived <= TIMESTAMP '2026-07-01'"""
    for entity in ENTITIES
)
VOLUME_ANOMALIES_SQL = f"""
    WITH deliveries AS (
        {_union_all(f"SELECT '{e.feed}' AS feed, {utc_timestamp_sql('ingested_at')}::DATE AS day FROM {e.feed}" for e in ENTITIES)}),
    calendar AS (SELECT feed, {date_range_sql("min(day)", "max(day) + 1")} AS ingest_date FROM deliveries GROUP BY feed),
    volumes AS (
        SELECT *, (SELECT count(*) FROM deliveries d WHERE d.feed = c.feed AND day = ingest_date) AS delivery_count
        FROM calendar c),
    baselines AS (
        SELECT *, if(count(*) OVER earlier = 28, avg(delivery_count) OVER earlier, NULL) AS baseline_mean,
               if(count(*) OVER earlier = 28, stddev_samp(delivery_count) OVER earlier, NULL) AS baseline_stddev
        FROM volumes
        WINDOW earlier AS (PARTITION BY feed ORDER BY ingest_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
    SELECT *, CASE WHEN delivery_count - baseline_mean > 3 * baseline_stddev + 1e-9 THEN 'high'
                   WHEN baseline_mean - delivery_count > 3 * baseline_stddev + 1e-9 THEN 'low'
                   ELSE 'none' END AS anomaly
    FROM baselines"""
OCCUPANCY_ANOMALIES_SQL = with_model_ctes(
    """
    SELECT property_id, month, occupancy_rate, median_rate, median_deviation,
           0.6745 * (occupancy_rate - median_rate) / median_deviation AS score
    FROM centred JOIN (SELECT property_id, median(abs(occupancy_rate - median_rate)) AS median_deviation
                       FROM centred GROUP BY ALL HAVING count(*) >= 12) USING (property_id)
    WHERE median_deviation > 0 AND abs(score) > 3.5""",
    centred=f"""
        SELECT *, median(occupancy_rate) OVER (PARTITION BY property_id) AS median_rate
        FROM ({PROPERTY_MONTHS}) WHERE month < DATE '2026-01-01'""",
)


def _latest_updates_sql(table: str, alias: str) -> str:
    return f"""(SELECT _id AS entity_id, max(edited) AS {alias}
                FROM (SELECT _id, {timestamp_of("updatedAt")} AS edited FROM {table})
                WHERE edited < TIMESTAMP '2026-01-01' GROUP BY ALL)"""


SNAPSHOT_FEED_RECONCILIATION_SQL = _union_all(
    f"""SELECT '{entity.singular}' AS entity_type, entity_id, export_updated_at, feed_updated_at,
               CASE WHEN export_updated_at IS NULL THEN 'missing_in_export'
                    WHEN feed_updated_at IS NULL THEN 'missing_in_feed'
                    WHEN export_updated_at < feed_updated_at THEN 'export_behind' ELSE 'feed_behind' END AS finding
        FROM {_latest_updates_sql(entity.raw_table, "export_updated_at")}
        FULL JOIN {_latest_updates_sql(entity.feed, "feed_updated_at")} USING (entity_id)
        WHERE export_updated_at IS DISTINCT FROM feed_updated_at"""
    for entity in (PROPERTIES, ROOMS)
)
CONFLICTING_DUPLICATES_SQL = with_model_ctes(
    _union_all(
        f"""SELECT '{entity.staging_view}' AS relation_name, {entity.key} AS id_value, '{column}' AS column_name,
                   count(*) AS n_records, count(DISTINCT [{column}]) AS n_values
            FROM {entity.name} GROUP BY {entity.key} HAVING n_values > 1"""
        for entity in ENTITIES
        for column in entity.staged_columns[1:]
    )
)
REPAIRABLE_REFERENCES_SQL = with_model_ctes(
    _union_all(
        f"""SELECT '{child.staging_view}' AS relation_name, '{parent.key}' AS column_name, missing_key,
                   min({parent.key}) AS suggested_key, n_records
            FROM (SELECT {parent.key} AS missing_key, count(*) AS n_records FROM {child.name} GROUP BY 1)
            JOIN {parent.name} ON {folded("missing_key")} = {folded(parent.key)}
            GROUP BY missing_key, n_records HAVING count(DISTINCT {parent.key}) = 1 AND suggested_key <> missing_key"""
        for child, parent in ((ROOMS, PROPERTIES), (TENANCIES, ROOMS))
    )
)
MART_EXCLUSIONS_SQL = with_model_ctes(
    """
    SELECT DISTINCT 'property' AS entity_type, property_id AS entity_id,
           CASE WHEN property_id NOT IN (SELECT property_id FROM leases) THEN 'missing_lease_date'
                WHEN property_id NOT IN (SELECT property_id FROM properties WHERE lease_start_date <= lease_end_date)
                THEN 'reversed_lease'
                WHEN property_id NOT IN (FROM opened) THEN 'deleted_before_lease'
                WHEN property_id IN (SELECT property_id FROM rooms) THEN 'rooms_deleted_before_lease'
                ELSE 'no_rooms' END AS reason
    FROM properties ANTI JOIN nights USING (property_id)
    UNION ALL
    SELECT 'room', room_id,
           CASE WHEN bool_or(property_id IN (FROM opened)) THEN 'deleted_before_lease'
                WHEN bool_or(property_id IN (SELECT property_id FROM properties)) THEN 'property_never_available'
                WHEN count(property_id) > 0 THEN 'unknown_property' ELSE 'no_property' END
    FROM rooms ANTI JOIN nights USING (room_id) GROUP BY room_id""",
    opened="SELECT property_id FROM leases WHERE lease_start_date <= last_available_date",
)
OCCUPANCY_LINEAGE_SQL = with_model_ctes(
    f"""
    SELECT {month_start_sql("night")} AS month, property_id, property_name, city, tenancy_id, count(*) AS covered_nights,
           count(*) FILTER (depth = 1) AS sole_nights, sum(1 / depth) AS credited_nights
    FROM nights JOIN covers USING (room_id, night) GROUP BY ALL""",
    covers="""
        SELECT *, count(*) OVER (PARTITION BY room_id, night) AS depth
        FROM (SELECT DISTINCT tenancy_id, room_id, night FROM stay_nights)""",
)

# One (entity, check, column, clause) tuple per staging test. The clause selects failing rows across all batches.
_RECORD_TESTS = [
    *[
        (entity, "not_null", column, f"WHERE {column} IS NULL")
        for entity in ENTITIES
        for table, _, column in _REQUIRED
        if table == entity.name
    ],
    *[
        (
            e,
            "unique",
            e.key,
            f"QUALIFY count(*) OVER (PARTITION BY batch_id, {e.key}) > 1",
        )
        for e in ENTITIES
    ],
    *[
        (
            child,
            "relationships",
            e.key,
            f"ANTI JOIN {e.name} USING (batch_id, {e.key}) WHERE {e.key} IS NOT NULL",
        )
        for child, e in ((ROOMS, PROPERTIES), (TENANCIES, ROOMS))
    ],
    (
        TENANCIES,
        "accepted_values",
        "status",
        "WHERE status NOT IN ('active', 'cancelled')",
    ),
]
QUALITY_INCIDENTS_SQL = with_ctes(
    EXPORT_CTES
    | {
        name: f"SELECT batch_id, {columns} FROM records WHERE entity = '{name}'"
        for name, columns in STAGED_COLUMNS.items()
    }
    | {
        "batches": "SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place FROM export_lines GROUP BY 1",
        "failures": _union_all(
            f"""SELECT DISTINCT '{entity.name}' AS entity, '{check}' AS check_name, '{column}' AS column_name,
                {entity.key} AS record_id, batch_id FROM {entity.name} {failure_clause}"""
            for entity, check, column, failure_clause in _RECORD_TESTS
        ),
        "runs": """
            SELECT entity, check_name, column_name, record_id, island, min(batch_id) AS opened_batch_id,
                   count(*) AS batch_count, max(place) + 1 AS place
            FROM (SELECT *, place - row_number() OVER (PARTITION BY entity, check_name, column_name, record_id
                                                       ORDER BY place) AS island
                  FROM failures JOIN batches USING (batch_id))
            GROUP BY ALL""",
    },
    """
    SELECT 'stg_' || entity AS relation_name, check_name, column_name, record_id, opened_batch_id,
           batch_id AS closed_batch_id, batch_count,
           row_number() OVER (PARTITION BY entity, check_name, column_name, record_id ORDER BY place)::INT
               AS occurrence,
           CASE WHEN batch_id IS NULL THEN 'open' WHEN is_present THEN 'fixed' ELSE 'vanished' END AS state
    FROM runs LEFT JOIN batches USING (place)
    LEFT JOIN (SELECT DISTINCT batch_id, entity, _id AS record_id, true AS is_present FROM records)
        USING (batch_id, entity, record_id)""",
)


def _latest_records_sql(entity: Entity) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ["updated_at", *entity.staged_columns]
    )
    return f"FROM {entity.name} QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY {order_by}) = 1"


def _step_total_sql(step: str) -> str:
    return f"coalesce(sum(amount) FILTER (step = '{step}'), 0)::BIGINT"


_NIGHT_STEPS = [
    ("booked_nights", "booked", "latest_booked"),
    (
        "booked_nights",
        "within",
        "latest_booked SEMI JOIN latest_offered USING (room_id, night)",
    ),
    (
        "booked_nights",
        "latest",
        "latest_offered SEMI JOIN latest_booked USING (room_id, night)",
    ),
    ("booked_nights", "once", "property_nights WHERE is_occupied"),
    ("booked_nights", "stored", "nights WHERE is_occupied"),
    *[
        ("available_nights", step, "latest_offered")
        for step in ("booked", "within", "latest")
    ],
    ("available_nights", "once", "property_nights"),
    ("available_nights", "stored", "nights"),
]
OPERATIONAL_TOTALS_RECONCILIATION_SQL = with_model_ctes(
    f"""
    SELECT *, reported_total - warehouse_total + repeated + superseded - outside_availability - overlapping
                  AS unexplained,
           unexplained = 0 AS reconciled,
           CASE WHEN reconciled THEN NULL
                WHEN (measure IN ('available_nights', 'booked_nights', 'properties', 'rooms', 'tenancies')) IS NOT TRUE
                THEN 'unknown_measure'
                WHEN reported_total = 0 AND warehouse_total = 0 THEN 'stay_dates_in_doubt'
                WHEN reported_total = 0 THEN 'not_reported' WHEN unexplained = reported_total THEN 'not_in_warehouse'
                WHEN unexplained > 0 THEN 'warehouse_lower' ELSE 'warehouse_higher' END AS finding
    FROM (SELECT measure, property_id, month, {_step_total_sql("reported")} AS reported_total,
                 {_step_total_sql("stored")} AS warehouse_total, {_step_total_sql("stored")} - {_step_total_sql("once")} AS repeated,
                 {_step_total_sql("once")} - {_step_total_sql("latest")} AS superseded,
                 {_step_total_sql("booked")} - {_step_total_sql("within")} AS outside_availability,
                 {_step_total_sql("within")} - {_step_total_sql("latest")} AS overlapping
          FROM counted GROUP BY measure, property_id, month)""",
    **{f"latest_{entity.name}": _latest_records_sql(entity) for entity in ENTITIES},
    latest_booked=f"""
        SELECT property_id, room_id, {date_range_sql("check_in_date", "check_out_date")} AS night
        FROM latest_tenancies JOIN latest_rooms USING (room_id) WHERE status = 'active' AND property_id IS NOT NULL""",
    latest_offered=f"""
        FROM (SELECT property_id, room_id, least(r.deleted_at, p.deleted_at)::DATE AS deleted_on,
                     {date_range_sql("lease_start_date", "lease_end_date + 1")} AS night
              FROM latest_rooms r JOIN latest_properties p USING (property_id))
        WHERE deleted_on IS NULL OR night < deleted_on""",
    counted=_union_all(
        [
            f"""SELECT {folded("measure")} AS measure, 'reported' AS step, property_id, month, reported_total AS amount
                FROM reported_totals""",
            *[
                f"SELECT '{measure}', '{step}', property_id, {month_start_sql('night')}, 1 FROM {from_clause}"
                for measure, step, from_clause in _NIGHT_STEPS
            ],
            *[
                f"SELECT '{entity.name}', 'stored', NULL, NULL, count(*) FROM {entity.name}"
                for entity in ENTITIES
            ],
            *[
                f"SELECT '{entity.name}', '{step}', NULL, NULL, count(*) FROM latest_{entity.name}"
                for entity in ENTITIES
                for step in ("once", "latest", "within", "booked")
            ],
        ]
    ),
)
