-- One row per session with client, span, requests, bytes and distinct paths.
WITH r AS (
    SELECT DISTINCT seq, client, datetime, size_in_bytes, request FROM request_log
),
v AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS datetime) FROM r
    WHERE CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END IS NOT NULL
),
g AS (
    SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY client ORDER BY datetime, seq) AS gap_us
    FROM v
),
b AS (
    SELECT *, CASE WHEN gap_us > 1200000000 THEN 1 ELSE 0 END AS brk FROM g
),
s AS (
    SELECT *,
           client || '_' || CAST(sum(brk) OVER (ORDER BY client, datetime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_global_id,
           client || '_' || CAST(sum(brk) OVER (PARTITION BY client ORDER BY datetime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_id,
           CASE WHEN brk = 1 OR gap_us IS NULL THEN 0.0 ELSE gap_us / 1000.0 END AS datetime_delta_ms_in_session
    FROM b
)
SELECT session_global_id, min(client) AS client, min(datetime) AS session_start, max(datetime) AS session_end,
       CAST((max(epoch_us(datetime)) - min(epoch_us(datetime))) // 1000 AS BIGINT) AS duration_ms,
       count(*) AS num_requests, CAST(sum(size_in_bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT request) AS distinct_requests
FROM s GROUP BY session_global_id
