"""DuckDB reference queries for the feed jobs that don't decode payloads."""

DUPLICATE_MESSAGES = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, subject, count(DISTINCT seq) AS publications,
       count(*) - publications AS redeliveries,
       (count(*) - 1) * coalesce(octet_length(data), 0) AS wasted_bytes
FROM bus_messages GROUP BY subject, data HAVING count(*) > 1"""
