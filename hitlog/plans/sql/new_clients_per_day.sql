-- Active and first-seen clients per UTC day.
WITH r AS (SELECT DISTINCT seq, client, datetime FROM request_log),
v AS (SELECT client, CAST(CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS DATE) AS day FROM r WHERE CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END IS NOT NULL),
f AS (SELECT client, min(day) AS day FROM v GROUP BY 1)
SELECT day, count(DISTINCT client) AS active_clients,
       (SELECT count(*) FROM f WHERE f.day = v.day) AS new_clients
FROM v GROUP BY day
