"""DuckDB reference queries for the routing jobs, run against views of the input tables."""

_SUBJECT_FILTER_SQL = r"""regexp_full_match(subject, array_to_string(list_transform(
    string_split(subject_filter, '.'),
    lambda token, place: CASE
        WHEN token = '*' THEN '[^.]*'
        WHEN token = '>' AND place = len(string_split(subject_filter, '.')) THEN '(?s:.*)'
        ELSE regexp_escape(token) END), '\.'))"""

MESSAGE_LOG_SCAN = f"""
SELECT DISTINCT consumer, seq, timezone('UTC', ts) AS ts, subject,
       octet_length(data) AS payload_bytes
FROM bus_messages JOIN bus_consumers ON {_SUBJECT_FILTER_SQL}"""

ROUTE_BY_SUBJECT = f"""
WITH offered AS (
    SELECT seq, subject, unnest((SELECT list(c) FROM bus_consumers AS c), recursive := true)
    FROM (SELECT DISTINCT seq, subject FROM bus_messages)
)
SELECT consumer,
       CASE subject WHEN new_request THEN 'new_request' WHEN request_update THEN 'request_update'
                    WHEN sample_update THEN 'sample_update'
                    WHEN clinical_release THEN 'clinical_release'
                    WHEN clinical_update THEN 'clinical_update' ELSE 'ignored' END AS kind,
       count(*) AS messages, count(*) FILTER ({_SUBJECT_FILTER_SQL}) AS delivered,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM offered GROUP BY consumer, kind"""
