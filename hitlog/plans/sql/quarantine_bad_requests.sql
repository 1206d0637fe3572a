-- Requests breaking the request rules, with the first reason.
WITH r AS (SELECT DISTINCT * FROM request_log)
SELECT seq, datetime, CASE WHEN CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END IS NULL THEN 'bad_timestamp'
                           WHEN NOT regexp_matches(method, '^[A-Z]+$') THEN 'bad_method'
                           WHEN NOT regexp_matches(status, '^[0-9]{3}$') THEN 'bad_status'
                           ELSE 'bad_size' END AS reason
FROM r
WHERE CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END IS NULL OR NOT regexp_matches(method, '^[A-Z]+$')
   OR NOT regexp_matches(status, '^[0-9]{3}$') OR size_in_bytes < 0
