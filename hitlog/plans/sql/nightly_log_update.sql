-- The day report over the history with the new log.
WITH lines AS (
    SELECT DISTINCT seq, line FROM access_lines
),
matched AS (
    SELECT seq, line,
           regexp_extract(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)', ['client', 'userid', 'datetime', 'method', 'request', 'status', 'size', 'referer', 'user_agent']) AS f
    FROM lines
    WHERE regexp_matches(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)')
),
parsed_all AS (
    SELECT seq, f.client AS client, f.userid AS userid, f.datetime AS datetime, f.method AS method,
           f.request AS request, f.status AS status,
           CASE WHEN f.size = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(f.size AS BIGINT) END AS size_in_bytes,
           f.referer AS referer, f.user_agent AS user_agent
    FROM matched
),
parsed AS (
    SELECT * FROM parsed_all WHERE size_in_bytes IS NOT NULL
),
history AS (
    SELECT seq, client, status, datetime FROM parsed
    UNION ALL
    SELECT DISTINCT seq, client, status, datetime FROM request_log WHERE seq NOT IN (SELECT seq FROM parsed)
),
clients AS (
    SELECT DISTINCT client AS ip FROM history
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
timed AS (SELECT seq, client, status, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM history),
v AS (SELECT *, ts - lag(ts) OVER (PARTITION BY client ORDER BY ts, seq) AS gap FROM timed WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, count(*) AS requests, count(DISTINCT v.client) AS clients,
       count(*) FILTER (gap IS NULL OR gap > INTERVAL 20 MINUTE) AS sessions,
       count(*) FILTER (status LIKE '5%') AS server_errors,
       count(DISTINCT v.client) FILTER (m.country_code NOT IN ('Unknown', 'Error')) AS located_clients
FROM v LEFT JOIN merged m ON m.ip = v.client GROUP BY 1
