"""DuckDB SQL for the final state of the streaming views that need no message decoding."""

STREAM_WRITE_BURSTS = """
WITH gaps AS (
    SELECT *, epoch_us(modified_at) - epoch_us(lag(modified_at) OVER (
               PARTITION BY destination, object_key ORDER BY modified_at, version_id)) AS gap
    FROM landed_files
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (
               PARTITION BY destination, object_key ORDER BY modified_at, version_id) AS burst
    FROM gaps
)
SELECT destination, object_key, timezone('UTC', min(modified_at)) AS burst_start,
       timezone('UTC', max(modified_at)) AS burst_end, count(*) AS versions,
       sum(strlen(body))::BIGINT AS body_bytes
FROM numbered GROUP BY destination, object_key, burst HAVING versions >= 3"""
