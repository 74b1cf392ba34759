"""DuckDB SQL reference implementation of the data model, used to test the Spark queries.

These statements are deliberately naive: they generate one row per night, whereas Spark works on intervals.
"""

from collections.abc import Mapping

# The characters with the Unicode property White_Space.
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DATE = r"\d{4}-\d\d?-\d\d?"
_TIME = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def with_ctes(ctes: Mapping[str, str], statement: str) -> str:
    """Wrap ``statement`` in a WITH clause that defines each of ``ctes`` as a materialized CTE."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({statement})"


def date_of(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DATE}') AND {text} >= '0001' THEN try_cast({text} AS DATE) END"


def timestamp_of(text: str) -> str:
    """Return SQL that parses ``text`` into a timezone-naive UTC timestamp."""
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE}({_TIME}{_ZONE}?)?') AND {text} >= '0001' THEN
        try_cast(regexp_extract({text}, '{_DATE}({_TIME})?') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
                     THEN ({text}[-6:-6] || '1')::INT * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT) ELSE 0 END) END"""


def folded(text: str) -> str:
    return f"lower(regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"


def utc_timestamp_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def date_range_sql(start: str, end_exclusive: str) -> str:
    return f"{start} + unnest(range({end_exclusive} - {start}))::INT"


def month_start_sql(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


PROPERTY_COLUMNS = f"""_id AS property_id, name AS property_name, city,
    {date_of("lease_start_date")} AS lease_start_date, {date_of("lease_end_date")} AS lease_end_date,
    {timestamp_of("updatedAt")} AS updated_at, {timestamp_of("deletedAt")} AS deleted_at"""
ROOM_COLUMNS = f"""_id AS room_id, propertyId AS property_id, room_number, type AS room_type,
    {timestamp_of("updatedAt")} AS updated_at, {timestamp_of("deletedAt")} AS deleted_at"""
TENANCY_COLUMNS = f"""_id AS tenancy_id, roomId AS room_id, tenant_id,
    {date_of("checkInDate")} AS check_in_date, {date_of("checkOutDate")} AS check_out_date,
    {folded("status")} AS status, {timestamp_of("updatedAt")} AS updated_at"""
STAGED_COLUMNS = {
    "properties": PROPERTY_COLUMNS,
    "rooms": ROOM_COLUMNS,
    "tenancies": TENANCY_COLUMNS,
}

STG_PROPERTIES_SQL = f"SELECT {PROPERTY_COLUMNS} FROM raw_properties"
STG_ROOMS_SQL = f"SELECT {ROOM_COLUMNS} FROM raw_rooms"
STG_TENANCIES_SQL = f"SELECT {TENANCY_COLUMNS} FROM raw_tenancies"

# CTEs shared by the statements of all packages, in dependency order.
MODEL_CTES = {
    "properties": STG_PROPERTIES_SQL,
    "rooms": STG_ROOMS_SQL,
    "tenancies": STG_TENANCIES_SQL,
    "stays": "SELECT * FROM tenancies WHERE check_in_date < check_out_date AND status = 'active'",
    "stay_nights": f"SELECT *, {date_range_sql('check_in_date', 'check_out_date')} AS night FROM stays",
    "leases": """
        SELECT property_id, property_name, city, lease_start_date,
               if(deleted_at::DATE <= lease_end_date, deleted_at::DATE - 1, lease_end_date) AS last_available_date
        FROM properties WHERE lease_start_date IS NOT NULL AND lease_end_date IS NOT NULL""",
    "leased_nights": f"""
        SELECT *, coalesce(night >= property_deleted::DATE, false) AS property_gone,
               coalesce(night >= room_deleted::DATE, false) AS room_gone
        FROM (SELECT {date_range_sql("lease_start_date", "lease_end_date + 1")} AS night,
                     property_id, property_name, city, room_id,
                     properties.deleted_at AS property_deleted, rooms.deleted_at AS room_deleted
              FROM rooms JOIN properties USING (property_id))""",
    "nights": """
        SELECT DISTINCT night, property_id, property_name, city, room_id,
               EXISTS (FROM stay_nights s WHERE s.room_id = n.room_id AND s.night = n.night) AS is_occupied
        FROM leased_nights n WHERE NOT (property_gone OR room_gone)""",
    "property_nights": "SELECT DISTINCT property_id, room_id, night, is_occupied FROM nights",
    "spells": """
        SELECT property_id, room_id, min(night) AS spell_start, max(night) + 1 AS spell_end_exclusive,
               is_occupied, count(*) AS nights
        FROM (SELECT *, night - row_number() OVER (PARTITION BY property_id, room_id, is_occupied ORDER BY night)::INT
                     AS island FROM property_nights)
        GROUP BY property_id, room_id, is_occupied, island""",
    "mart": f"""
        SELECT *, available_room_nights - occupied_room_nights AS vacant_room_nights,
               occupied_room_nights / available_room_nights AS occupancy_rate
        FROM (SELECT {month_start_sql("night")} AS month, property_id, property_name, city,
                     count(night) AS available_room_nights, count(night) FILTER (is_occupied) AS occupied_room_nights
              FROM nights GROUP BY ALL)""",
}

NIGHT_COUNTS = """count(*) AS available_room_nights, count(*) FILTER (is_occupied) AS occupied_room_nights,
    count(*) FILTER (is_occupied) / count(*) AS occupancy_rate"""
PROPERTY_MONTHS = f"SELECT property_id, {month_start_sql('night')} AS month, {NIGHT_COUNTS} FROM property_nights GROUP BY ALL"


def with_model_ctes(statement: str, **ctes: str) -> str:
    """Wrap ``statement`` in the model CTEs. Each of ``ctes`` overrides the CTE of the same name or is appended."""
    return with_ctes(MODEL_CTES | ctes, statement)


_BOUNDS = """
    SELECT min(lease_start_date) AS min_date, max(last_available_date) AS max_date
    FROM leases WHERE last_available_date >= lease_start_date"""

PROPERTY_WINDOWS_SQL = with_model_ctes("FROM leases")
DATE_BOUNDS_SQL = with_model_ctes(_BOUNDS)
DATE_SPINE_SQL = with_model_ctes(
    f"""
    SELECT calendar_date, {month_start_sql("calendar_date")} AS month
    FROM (SELECT {date_range_sql("min_date", "max_date + 1")} AS calendar_date FROM ({_BOUNDS}))"""
)
CALENDAR_DIMENSION_SQL = with_model_ctes(
    f"""
    SELECT calendar_date, isodow(calendar_date)::INT AS iso_weekday, calendar_date - (iso_weekday - 1) AS week,
           {month_start_sql("calendar_date")} AS month, date_trunc('quarter', calendar_date)::DATE AS quarter,
           date_trunc('year', calendar_date)::DATE AS year, day(last_day(calendar_date))::INT AS days_in_month,
           (SELECT count(DISTINCT property_id) FROM leases
            WHERE lease_start_date <= calendar_date AND calendar_date <= last_available_date) AS open_properties
    FROM (SELECT {date_range_sql("min_date", "max_date + 1")} AS calendar_date FROM ({_BOUNDS}))"""
)
ROOM_WINDOWS_SQL = with_model_ctes("""
    SELECT property_id, room_id, min(night) AS available_from, max(night) + 1 AS available_to_exclusive,
           count(*) AS nights
    FROM (SELECT *, night - row_number() OVER (PARTITION BY property_id, room_id ORDER BY night)::INT AS island
          FROM property_nights)
    GROUP BY property_id, room_id, island""")
AVAILABLE_ROOM_DAYS_SQL = with_model_ctes(
    "SELECT night AS calendar_date, * EXCLUDE (night, is_occupied) FROM nights"
)
ACTIVE_TENANCIES_SQL = with_model_ctes(
    "SELECT room_id, check_in_date, check_out_date FROM stays GROUP BY ALL"
)
ROOM_SPELLS_SQL = with_model_ctes("FROM spells")
ROOM_DAY_STATUS_SQL = with_model_ctes(
    "SELECT night AS calendar_date, * EXCLUDE (night) FROM nights"
)
