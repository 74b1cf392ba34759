"""DuckDB reference SQL for testing the Spark ingestion jobs.

DuckDB's JSON reader accepts some invalid syntax, such as trailing commas, and reformats decimal numbers.
Those cases are tested against Python's ``json`` instead.
"""

from roomnights.models.sql import with_ctes
from roomnights.sources.schemas import ENTITIES

_ENTITY_VALUES = ", ".join(
    f"('{entity.name}', {load_order}, {entity.raw_columns})"
    for load_order, entity in enumerate(ENTITIES)
)
_FIELDS = (
    "_id name city lease_start_date lease_end_date propertyId room_number type "
    "roomId tenant_id checkInDate checkOutDate status updatedAt deletedAt"
).split()

EXPORT_CTES = {
    "entities": f"FROM (VALUES {_ENTITY_VALUES}) AS declared(entity, load_order, allowed)",
    "lines": r"""
        SELECT *, coalesce(try(json_type(line)) = 'OBJECT', false) AS is_object
        FROM export_lines JOIN entities USING (entity) WHERE NOT regexp_full_match(line, '[ \t\r\n]*')""",
    "fields": """
        SELECT file_name, line_no, batch_id, entity, item.key AS field, item.value ->> '$' AS text,
               CASE WHEN item.type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(item.type)
                    WHEN item.type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
               list_contains(allowed, item.key) AS declared
        FROM lines, json_each(if(is_object, line, '{}')) AS item
        QUALIFY item.id = max(item.id) OVER (PARTITION BY file_name, line_no, item.key)""",
    "verdicts": """
        SELECT file_name, line_no, batch_id, entity,
               CASE WHEN NOT is_object THEN 'malformed' WHEN id IS NULL THEN 'missing_id'
                    WHEN undeclared IS NOT NULL THEN 'unknown_field' WHEN nested IS NOT NULL THEN 'nested_value'
               END AS reason,
               CASE WHEN is_object THEN if(id IS NULL, '_id', coalesce(undeclared, nested)) END AS field
        FROM lines LEFT JOIN (
            SELECT file_name, line_no, min(text) FILTER (field = '_id') AS id,
                   min(field) FILTER (NOT declared) AS undeclared,
                   min(field) FILTER (json_type IN ('object', 'array')) AS nested
            FROM fields GROUP BY ALL) USING (file_name, line_no)""",
    "records": f"""
        SELECT file_name, line_no, batch_id, entity,
               {", ".join(f"min(text) FILTER (field = '{name}') AS {name}" for name in _FIELDS)}
        FROM fields SEMI JOIN (FROM verdicts WHERE reason IS NULL) USING (file_name, line_no) GROUP BY ALL""",
    "exports": """
        SELECT batch_id, entity, load_order,
               (SELECT count(*) FROM export_lines l WHERE l.batch_id = b.batch_id AND l.entity = e.entity) AS all_lines,
               (SELECT count(*) FROM verdicts v WHERE v.batch_id = b.batch_id AND v.entity = e.entity) AS line_count,
               (SELECT count(reason) FROM verdicts v WHERE v.batch_id = b.batch_id AND v.entity = e.entity)
                   AS violation_count
        FROM (SELECT DISTINCT batch_id FROM export_lines) b, entities e""",
    "loads": """
        SELECT batch_id, entity,
               CASE WHEN EXISTS (FROM exports o WHERE o.batch_id = x.batch_id
                                 AND (o.all_lines = 0 OR o.load_order < x.load_order AND o.violation_count > 0))
                    THEN 'skipped' WHEN violation_count > 0 THEN 'refused' ELSE 'loaded' END AS status,
               line_count, violation_count
        FROM exports x""",
}

LOAD_CONTRACT_VIOLATIONS_SQL = with_ctes(
    EXPORT_CTES, "FROM verdicts WHERE reason IS NOT NULL"
)
QUARANTINE_LOAD_SQL = with_ctes(EXPORT_CTES, "FROM records")
LOAD_RAW_EXPORTS_SQL = with_ctes(
    EXPORT_CTES,
    """
    SELECT *, coalesce(arg_max(line_count, batch_id) FILTER (status = 'loaded')
                       OVER (PARTITION BY entity ORDER BY batch_id), 0) AS stored_rows
    FROM loads""",
)
APPEND_LOAD_BATCHES_SQL = """
    SELECT * EXCLUDE (content), strlen(content) AS byte_count, sha256(content) AS checksum
    FROM (SELECT batch_id, entity, file_name, max(received_at) AS received_at, count(*) AS line_count,
                 string_agg(line || chr(10), '' ORDER BY line_no) AS content
          FROM export_lines GROUP BY ALL)"""
SCHEMA_DRIFT_REPORT_SQL = with_ctes(
    EXPORT_CTES,
    """
    SELECT batch_id, entity, field, json_type, line_count, line_count / objects AS line_share, declared,
           row_number() OVER (PARTITION BY entity, field, json_type ORDER BY batch_id) = 1 AS is_new
    FROM (SELECT batch_id, entity, field, json_type, declared, count(*) AS line_count FROM fields GROUP BY ALL)
    JOIN (SELECT batch_id, entity, count(*) AS objects FROM lines WHERE is_object GROUP BY ALL)
    USING (batch_id, entity)""",
)
EXPORT_SNAPSHOT_DIFF_SQL = with_ctes(
    EXPORT_CTES
    | {
        "reloads": """
            SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
            FROM (SELECT DISTINCT batch_id FROM export_lines) QUALIFY previous_batch_id IS NOT NULL""",
        "documents": f"""
            SELECT batch_id AS held_by, entity, _id AS record_id,
                   list_sort(list(DISTINCT to_json([{", ".join(_FIELDS)}])::VARCHAR)) AS contents
            FROM records GROUP BY ALL""",
    },
    """
    SELECT batch_id, previous_batch_id, entity, record_id,
           CASE WHEN older.contents IS NULL THEN 'added' WHEN newer.contents IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type
    FROM (FROM reloads JOIN documents ON held_by = batch_id) newer
    FULL JOIN (FROM reloads JOIN documents ON held_by = previous_batch_id) older
    USING (batch_id, previous_batch_id, entity, record_id)
    WHERE newer.contents IS DISTINCT FROM older.contents""",
)

_EVOLVED_ENTITIES = f"""
    SELECT entity, load_order, allowed || ['remarks', ['managed', 'floor', 'channel'][load_order + 1]] AS allowed
    {EXPORT_CTES["entities"]}"""
QUARANTINE_REPLAY_SQL = with_ctes(
    {"held": LOAD_CONTRACT_VIOLATIONS_SQL}
    | EXPORT_CTES
    | {"entities": _EVOLVED_ENTITIES},
    """
    SELECT file_name, line_no, batch_id, entity, held.reason AS first_reason, verdicts.reason IS NULL AS released,
           verdicts.reason, verdicts.field, record_id, managed, floor, channel, remarks
    FROM held JOIN verdicts USING (file_name, line_no, batch_id, entity) LEFT JOIN (
        SELECT file_name, line_no, min(text) FILTER (field = '_id') AS record_id,
               min(text) FILTER (field = 'managed') AS managed, min(text) FILTER (field = 'floor') AS floor,
               min(text) FILTER (field = 'channel') AS channel, min(text) FILTER (field = 'remarks') AS remarks
        FROM fields SEMI JOIN records USING (file_name, line_no) GROUP BY ALL) USING (file_name, line_no)""",
)
