-- Per path (request target before '?'): sessions that start on it and sessions that end on it.
WITH r AS (
    SELECT DISTINCT seq, client, datetime, request FROM request_log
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
),
e AS (
    SELECT session_global_id,
           first(regexp_extract(request, '^[^?]*', 0) ORDER BY datetime, seq, regexp_extract(request, '^[^?]*', 0)) AS entry_path,
           first(regexp_extract(request, '^[^?]*', 0) ORDER BY datetime DESC, seq DESC, regexp_extract(request, '^[^?]*', 0) DESC) AS exit_path
    FROM s GROUP BY session_global_id
)
SELECT path, CAST(sum(ent) AS BIGINT) AS entries, CAST(sum(ext) AS BIGINT) AS exits
FROM (SELECT entry_path AS path, 1 AS ent, 0 AS ext FROM e UNION ALL SELECT exit_path, 0, 1 FROM e)
GROUP BY path
