"""DuckDB SQL equivalents of the history jobs, run against views of the input tables."""

from aliquot.jobs.tables_sql import LAYER_CTES

SAMPLE_HISTORY_SCD2 = f"""{LAYER_CTES}, flagged AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (
               PARTITION BY IGO_REQUEST_ID, IGO_PRIMARY_ID ORDER BY load_order) AS opens
    FROM bronze WHERE entity = 'sample'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
               PARTITION BY IGO_REQUEST_ID, IGO_PRIMARY_ID ORDER BY load_order) AS period_no
    FROM flagged
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY IGO_REQUEST_ID, IGO_PRIMARY_ID, period_no) AS versions
    FROM numbered
)
SELECT IGO_REQUEST_ID, IGO_PRIMARY_ID, period_no, version_id, CMO_SAMPLE_NAME,
       INGEST_TIME AS valid_from,
       lead(INGEST_TIME) OVER (PARTITION BY IGO_REQUEST_ID, IGO_PRIMARY_ID ORDER BY period_no)
       AS valid_to,
       versions
FROM sized WHERE opens"""

SAMPLES_AS_OF = f"""{LAYER_CTES}
SELECT as_of, IGO_REQUEST_ID, IGO_PRIMARY_ID, version_id, CMO_SAMPLE_NAME, CMO_PATIENT_ID,
       INGEST_TIME
FROM (SELECT *, unnest(['2024-03-31', '2024-06-30', '2024-09-30'])::DATE AS as_of FROM bronze)
WHERE entity = 'sample' AND ingest_date <= as_of
QUALIFY load_order = max(load_order) OVER (PARTITION BY as_of, IGO_REQUEST_ID, IGO_PRIMARY_ID)"""

SILVER_DAILY_CHANGES = f"""{LAYER_CTES}, compared AS (
    SELECT *, lag(body) OVER (
               PARTITION BY entity, IGO_REQUEST_ID, IGO_PRIMARY_ID ORDER BY load_order) AS previous
    FROM bronze
)
SELECT entity, ingest_date,
       count(*) FILTER (previous IS NULL) AS inserts,
       count(*) FILTER (previous <> body) AS updates,
       count(*) FILTER (previous = body) AS rewrites,
       count(DISTINCT (IGO_REQUEST_ID, IGO_PRIMARY_ID)) AS keys_touched,
       (sum(inserts) OVER (PARTITION BY entity ORDER BY ingest_date))::BIGINT AS table_rows
FROM compared GROUP BY entity, ingest_date"""

SILVER_ORDER_AUDIT = f"""{LAYER_CTES}, timed AS (
    SELECT *, max(INGEST_TIME) OVER (PARTITION BY entity, IGO_REQUEST_ID, IGO_PRIMARY_ID) AS latest
    FROM bronze
)
SELECT entity, IGO_REQUEST_ID, IGO_PRIMARY_ID,
       count(DISTINCT body) FILTER (INGEST_TIME = latest) AS tied_bodies,
       last(version_id ORDER BY load_order) AS winner_version,
       last(version_id ORDER BY modified_at, version_id) AS newest_version,
       last(body ORDER BY load_order) <> last(body ORDER BY modified_at, version_id) AS stale
FROM timed GROUP BY entity, IGO_REQUEST_ID, IGO_PRIMARY_ID HAVING tied_bodies > 1 OR stale"""

SAMPLE_TURNAROUND = f"""{LAYER_CTES}, judged AS (
    SELECT *, (document -> '$.igoComplete')::VARCHAR IS NOT DISTINCT FROM 'true' AS complete
    FROM bronze WHERE IGO_PRIMARY_ID <> ''
), compared AS (
    SELECT *, lag(complete) OVER (PARTITION BY IGO_PRIMARY_ID ORDER BY modified_at, version_id)
              AS was_complete
    FROM judged
)
SELECT IGO_PRIMARY_ID AS primary_id, count(*) AS versions,
       timezone('UTC', min(modified_at)) AS first_seen,
       timezone('UTC', min(modified_at) FILTER (complete)) AS completed_at,
       (epoch_us(completed_at) - epoch_us(first_seen)) // 1000000 AS turnaround_seconds,
       count(*) FILTER (was_complete AND NOT complete) AS reopened
FROM compared GROUP BY IGO_PRIMARY_ID"""
