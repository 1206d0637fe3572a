-- Requests in Common Log Format, which ends after the size.
WITH lines AS (
    SELECT DISTINCT seq, source, line FROM access_lines
),
matched AS (
    SELECT seq, source,
           regexp_extract(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)\z', ['client', 'userid', 'datetime', 'method', 'request', 'status', 'size']) AS f
    FROM lines WHERE regexp_matches(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)\z')
)
SELECT seq, source, f.client AS client, f.userid AS userid, f.datetime AS datetime, f.method AS method,
       f.request AS request, f.status AS status,
       CASE WHEN f.size = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(f.size AS BIGINT) END AS size_in_bytes,
       CAST(NULL AS VARCHAR) AS referer, CAST(NULL AS VARCHAR) AS user_agent
FROM matched WHERE f.size = '-' OR TRY_CAST(f.size AS BIGINT) IS NOT NULL
