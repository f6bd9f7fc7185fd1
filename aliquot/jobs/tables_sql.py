"""DuckDB SQL equivalents of the table jobs, run against views of the input tables."""

# Shared CTEs for the raw, bronze and silver layers. Rows are numbered by load_order.
LAYER_CTES = r"""
WITH raw AS (
    SELECT *, strftime(timezone('UTC', scanned_at) - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S')
              AS INGEST_TIME,
           CAST(left(INGEST_TIME, 10) AS DATE) AS ingest_date
    FROM landed_files
    WHERE destination = 'lab' AND body <> '' AND strlen(object_key) BETWEEN 1 AND 200
      AND NOT regexp_matches(object_key, '^[_.]|[/\\:\x00-\x1f]')
), claimed AS (
    SELECT *, regexp_extract(object_key, '(request|sample)\.json$', 1) AS entity,
           if(json_valid(body), body, 'null') AS document,
           if(entity = 'sample', document, 'null') AS as_sample
    FROM raw
), bronze AS (
    SELECT *, row_number() OVER (ORDER BY INGEST_TIME, modified_at, version_id) AS load_order,
           if(entity = 'sample', document ->> '$.additionalProperties.igoRequestId',
                                 document ->> '$.igoRequestId') AS IGO_REQUEST_ID,
           as_sample ->> '$.primaryId' AS IGO_PRIMARY_ID,
           as_sample ->> '$.sampleName' AS IGO_SAMPLE_NAME,
           as_sample ->> '$.cmoSampleName' AS CMO_SAMPLE_NAME,
           as_sample ->> '$.cfDNA2dBarcode' AS CFDNA2DBARCODE,
           as_sample ->> '$.cmoPatientId' AS CMO_PATIENT_ID
    FROM claimed WHERE entity <> ''
), silver AS (
    SELECT * FROM bronze
    QUALIFY load_order = max(load_order) OVER (PARTITION BY entity, IGO_REQUEST_ID, IGO_PRIMARY_ID)
)"""

_REQUEST_COLUMNS = "IGO_REQUEST_ID, body AS REQUEST_JSON, INGEST_TIME"
_SAMPLE_COLUMNS = """IGO_REQUEST_ID, IGO_PRIMARY_ID, IGO_SAMPLE_NAME, CMO_SAMPLE_NAME,
    CFDNA2DBARCODE, CMO_PATIENT_ID, body AS SAMPLE_JSON, INGEST_TIME"""

BRONZE_RAW = f"""{LAYER_CTES}
SELECT version_id, '/landing/lab/' || object_key AS fullFilePath, '/landing/lab' AS datasource,
       object_key AS inputFileName, INGEST_TIME AS ingestTime, ingest_date AS ingestDate,
       body AS value, strlen(body) AS fileSize, timezone('UTC', modified_at) AS fileModified
FROM raw"""

BRONZE_REQUESTS = f"""{LAYER_CTES}
SELECT version_id, {_REQUEST_COLUMNS} FROM bronze WHERE entity = 'request'"""

BRONZE_SAMPLES = f"""{LAYER_CTES}
SELECT version_id, {_SAMPLE_COLUMNS} FROM bronze WHERE entity = 'sample'"""

SILVER_REQUESTS = f"""{LAYER_CTES}
SELECT {_REQUEST_COLUMNS} FROM silver WHERE entity = 'request'"""

SILVER_SAMPLES = f"""{LAYER_CTES}
SELECT {_SAMPLE_COLUMNS} FROM silver WHERE entity = 'sample'"""

SILVER_REQUESTS_MERGE = f"""{LAYER_CTES}, judged AS (
    SELECT coalesce(new.IGO_REQUEST_ID, old.igo_request_id) AS id,
           new.body AS new_body, new.INGEST_TIME AS new_time,
           old.request_json AS old_body, old.ingest_time AS old_time,
           CASE WHEN old_time IS NULL THEN 'inserted' WHEN new_time IS NULL THEN 'untouched'
                WHEN new_time >= old_time THEN 'updated' ELSE 'stale' END AS outcome,
           outcome IN ('inserted', 'updated') AS applies
    FROM (FROM silver WHERE entity = 'request') AS new
    FULL JOIN stored_requests AS old ON new.IGO_REQUEST_ID IS NOT DISTINCT FROM old.igo_request_id
)
SELECT id AS IGO_REQUEST_ID, if(applies, new_body, old_body) AS REQUEST_JSON,
       if(applies, new_time, old_time) AS INGEST_TIME, outcome
FROM judged"""

RAW_RETENTION = f"""{LAYER_CTES}, judged AS (
    SELECT ingest_date, strlen(body) AS size,
           ingest_date >= max(ingest_date) OVER () - 90
           OR version_id IN (SELECT version_id FROM silver) AS kept
    FROM raw
)
SELECT ingest_date, count(*) AS rows_before, sum(size)::BIGINT AS bytes_before,
       count(*) FILTER (kept) AS rows_kept, sum(if(kept, size, 0))::BIGINT AS bytes_kept
FROM judged GROUP BY ALL"""

MOVED_SAMPLES = f"""{LAYER_CTES}
SELECT IGO_PRIMARY_ID, IGO_REQUEST_ID, INGEST_TIME,
       row_number() OVER newest_first = 1 AS is_latest,
       first_value(IGO_REQUEST_ID) OVER newest_first AS latest_request_id
FROM silver WHERE IGO_PRIMARY_ID <> ''
WINDOW newest_first AS (PARTITION BY IGO_PRIMARY_ID ORDER BY load_order DESC)
QUALIFY count(*) OVER (PARTITION BY IGO_PRIMARY_ID) > 1"""

REQUEST_SAMPLE_ROLLUP = f"""{LAYER_CTES}
SELECT IGO_REQUEST_ID,
       CASE WHEN min(entity) = 'sample' THEN 'no_request'
            WHEN max(entity) = 'request' THEN 'no_samples' ELSE 'matched' END AS status,
       count(*) FILTER (entity = 'sample') AS samples,
       count(DISTINCT nullif(CMO_PATIENT_ID, '')) AS patients,
       count(nullif(CFDNA2DBARCODE, '')) AS barcoded,
       max(INGEST_TIME) AS last_ingest_time
FROM silver GROUP BY IGO_REQUEST_ID"""
