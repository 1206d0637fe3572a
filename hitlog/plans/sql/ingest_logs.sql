-- Requests parsed from distinct-seq access lines.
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
)
SELECT seq, client, userid, datetime, method, request, status, size_in_bytes, referer, user_agent FROM parsed
