-- Server-error share per UTC hour.
WITH r AS (SELECT DISTINCT seq, datetime, status FROM request_log),
v AS (SELECT *, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM r)
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(status, '5')) AS server_errors,
       count(*) FILTER (WHERE starts_with(status, '5')) / count(*) AS error_rate
FROM v WHERE ts IS NOT NULL GROUP BY 1
