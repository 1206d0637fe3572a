-- Per client: requests, active UTC minutes, busiest minute (earliest on ties) and its requests.
WITH r AS (SELECT DISTINCT seq, client, datetime FROM request_log),
v AS (SELECT client, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM r),
m AS (SELECT client, date_trunc('minute', ts) AS minute, count(*) AS n FROM v WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT client, CAST(sum(n) AS BIGINT) AS requests, count(*) AS active_minutes,
       first(minute ORDER BY n DESC, minute) AS peak_minute, max(n) AS peak_requests
FROM m GROUP BY client
