-- Per client country: sessions, one-request sessions and their share.
WITH clients AS (
    SELECT DISTINCT client AS ip FROM request_log
),
uncached AS (
    SELECT ip FROM clients WHERE ip NOT IN (SELECT ip FROM geo_cache)
),
answers AS (
    SELECT u.ip, CASE WHEN json_valid(a.body) THEN CAST(a.body AS JSON) END AS js
    FROM uncached u LEFT JOIN geo_responses a ON a.ip = u.ip
),
resolved AS (
    SELECT ip,
           CASE WHEN json_type(js) = 'OBJECT'
                THEN CASE WHEN json_exists(js, '$.country_code') THEN json_extract_string(js, '$.country_code') ELSE 'Unknown' END
                ELSE 'Error' END AS country_code
    FROM answers
),
merged AS (
    SELECT ip, country_code FROM geo_cache
    UNION ALL
    SELECT ip, country_code FROM resolved
),
r AS (
    SELECT DISTINCT seq, client, datetime FROM request_log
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
c AS (SELECT s.session_global_id, m.country_code FROM s LEFT JOIN merged m ON m.ip = s.client),
p AS (SELECT session_global_id, country_code, count(*) AS n FROM c GROUP BY 1, 2)
SELECT country_code, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounces,
       count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM p GROUP BY 1
