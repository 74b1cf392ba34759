"""DuckDB reference SQL for the end-to-end jobs, used to test the Spark queries."""

from roomnights.ingest.sql import EXPORT_CTES
from roomnights.models.sql import MODEL_CTES, STAGED_COLUMNS, with_model_ctes, with_ctes
from roomnights.quality.sql import TEST_FAILURES


def _with_batch_ctes(statement: str, batch_id_sql: str) -> str:
    """Prepend the model CTEs for one batch to a statement. ``batch_id_sql`` may reference ``records.entity``."""
    staging_ctes = {
        entity: f"SELECT {columns} FROM records WHERE entity = '{entity}' AND batch_id = ({batch_id_sql})"
        for entity, columns in STAGED_COLUMNS.items()
    }
    return with_ctes(EXPORT_CTES | MODEL_CTES | staging_ctes, statement)


def with_loaded_export_ctes(statement: str) -> str:
    """Prepend the model CTEs for each entity's latest loaded export to a statement."""
    last_loaded = "SELECT max(batch_id) FROM loads WHERE loads.status = 'loaded' AND loads.entity = records.entity"
    return _with_batch_ctes(statement, last_loaded)


MONTHLY_OCCUPANCY_SQL = with_model_ctes("FROM mart")
EXPORTS_TO_MART_SQL = with_loaded_export_ctes("FROM mart")
MART_RETENTION_SQL = with_model_ctes("""
    SELECT month, last_day(month) + 1 + 3650 AS expires_on, expires_on > DATE '2027-01-01' AS retained,
           count(*) AS rows_before, if(retained, rows_before, 0) AS rows_after
    FROM mart GROUP BY month""")

# Gated build steps for one fully loaded batch, parameterized by $batch_id.
GATED_BUILD_OF_BATCH_SQL = _with_batch_ctes(
    f"""
    WITH steps AS (
        {TEST_FAILURES}
        UNION ALL SELECT unnest(['stg_properties', 'stg_rooms', 'stg_tenancies', 'monthly_occupancy']),
                         'build', NULL, NULL),
    gated AS (
        SELECT *, relation_name = 'monthly_occupancy'
                  AND EXISTS (FROM steps WHERE relation_name LIKE 'stg%' AND failures > 0) AS skipped
        FROM steps)
    SELECT $batch_id::BIGINT AS batch_id, relation_name, check_name, column_name,
           CASE WHEN skipped THEN 'skipped' WHEN check_name = 'build' THEN 'built'
                WHEN failures = 0 THEN 'passed' ELSE 'failed' END AS status,
           if(skipped, NULL, failures) AS failures
    FROM gated""",
    "$batch_id",
)
