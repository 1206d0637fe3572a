-- Milliseconds since the previous valid row in seq order.
WITH r AS (SELECT DISTINCT seq, client, datetime FROM request_log),
v AS (SELECT seq, client, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS datetime FROM r)
SELECT seq, client, datetime,
       (epoch_us(datetime) - lag(epoch_us(datetime)) OVER (ORDER BY seq)) / 1000.0 AS datetime_delta_ms
FROM v WHERE datetime IS NOT NULL
