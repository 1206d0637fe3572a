-- Clients with a session whose user agent changes: sessions, sessions with two or more agents, distinct agents.
WITH r AS (
    SELECT DISTINCT seq, client, datetime, user_agent FROM request_log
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
t AS (SELECT DISTINCT client, session_global_id, user_agent FROM s),
ps AS (SELECT client, session_global_id, count(user_agent) AS agents FROM t GROUP BY 1, 2),
pc AS (
    SELECT client, count(*) AS sessions, count(*) FILTER (WHERE agents >= 2) AS sessions_with_agent_change
    FROM ps GROUP BY 1
),
ag AS (SELECT client, count(DISTINCT user_agent) AS distinct_agents FROM s GROUP BY 1)
SELECT pc.client, sessions, sessions_with_agent_change, distinct_agents
FROM pc JOIN ag ON pc.client = ag.client
WHERE sessions_with_agent_change > 0
