-- Sessions under way during the error bursts of each server.
WITH r AS (
    SELECT DISTINCT seq, client, datetime, source, status FROM request_log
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
m AS (
    SELECT source, date_trunc('minute', datetime) AS minute FROM s
    GROUP BY ALL HAVING 5 * count(*) FILTER (status LIKE '5%') > count(*)
),
i AS (SELECT *, epoch(minute) // 60 - row_number() OVER (PARTITION BY source ORDER BY minute) AS run FROM m),
bursts AS (
    SELECT source, min(minute) AS burst_start, max(minute) + INTERVAL 1 MINUTE AS burst_end FROM i GROUP BY source, run
),
spans AS (SELECT session_global_id, min(datetime) AS first, max(datetime) AS last FROM s GROUP BY 1)
SELECT b.source, b.burst_start, b.burst_end, p.session_global_id,
       (SELECT count(*) FROM s WHERE s.session_global_id = p.session_global_id AND s.source = b.source
        AND s.status LIKE '5%' AND s.datetime >= b.burst_start AND s.datetime < b.burst_end) AS errors_met
FROM bursts b JOIN spans p ON p.first < b.burst_end AND p.last >= b.burst_start
