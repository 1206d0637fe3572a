-- Cleaned, scaled request table without encoding.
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
tv AS (SELECT seq, client, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS datetime, method, request, status, size_in_bytes, referer, user_agent FROM parsed),
v AS (SELECT * FROM tv WHERE datetime IS NOT NULL),
clients AS (
    SELECT DISTINCT client AS ip FROM v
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
d AS (SELECT v.*, m.country_code, (epoch_us(datetime) - lag(epoch_us(datetime)) OVER (ORDER BY seq)) / 1000.0 AS datetime_delta_ms
      FROM v LEFT JOIN merged m ON m.ip = v.client),
g AS (SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY client ORDER BY datetime, seq) AS gap_us FROM d),
b AS (SELECT *, CASE WHEN gap_us > 1200000000 THEN 1 ELSE 0 END AS brk FROM g),
s AS (SELECT *, client || '_' || CAST(sum(brk) OVER (ORDER BY client, datetime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_global_id,
             CASE WHEN brk = 1 OR gap_us IS NULL THEN 0.0 ELSE gap_us / 1000.0 END AS datetime_delta_ms_in_session FROM b),
k AS (SELECT * FROM s WHERE datetime_delta_ms IS NOT NULL AND country_code IS NOT NULL),
mm AS (SELECT min(datetime_delta_ms) AS a0, max(datetime_delta_ms) AS a1, min(datetime_delta_ms_in_session) AS b0,
              max(datetime_delta_ms_in_session) AS b1, min(size_in_bytes) AS c0, max(size_in_bytes) AS c1 FROM k)
SELECT seq,
       CASE WHEN a1 = a0 THEN 0.0 ELSE (datetime_delta_ms - a0) / (a1 - a0) END AS datetime_delta_ms,
       CASE WHEN b1 = b0 THEN 0.0 ELSE (datetime_delta_ms_in_session - b0) / (b1 - b0) END AS datetime_delta_ms_in_session,
       CASE WHEN c1 = c0 THEN 0.0 ELSE (size_in_bytes - c0) / CAST(c1 - c0 AS DOUBLE) END AS size_in_bytes,
       datetime, method, request, status, referer, user_agent, country_code, session_global_id
FROM k, mm
