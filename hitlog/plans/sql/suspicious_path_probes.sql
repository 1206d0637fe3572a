-- Clients requesting scanner paths (and anything below them), with valid times only.
WITH r AS (SELECT DISTINCT seq, client, datetime, request FROM request_log),
p AS (SELECT *, regexp_extract(request, '^[^?]*', 0) AS path, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM r)
SELECT client, count(*) AS probes, count(DISTINCT path) AS distinct_paths, min(ts) AS first_seen, max(ts) AS last_seen
FROM p
WHERE ts IS NOT NULL
  AND (path IN ('/.env', '/.git', '/wp-login.php', '/phpmyadmin', '/cgi-bin', '/admin')
       OR starts_with(path, '/.env/') OR starts_with(path, '/.git/') OR starts_with(path, '/wp-login.php/')
       OR starts_with(path, '/phpmyadmin/') OR starts_with(path, '/cgi-bin/') OR starts_with(path, '/admin/'))
GROUP BY client
