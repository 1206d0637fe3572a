-- Lines, late lines and largest lag per server.
WITH lines AS (
    SELECT DISTINCT seq, line, source, received_at FROM access_lines
),
matched AS (
    SELECT seq, line, source, received_at,
           regexp_extract(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)', ['client', 'userid', 'datetime', 'method', 'request', 'status', 'size', 'referer', 'user_agent']) AS f
    FROM lines
    WHERE regexp_matches(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)')
),
parsed_all AS (
    SELECT seq, source, received_at, f.client AS client, f.userid AS userid, f.datetime AS datetime, f.method AS method,
           f.request AS request, f.status AS status,
           CASE WHEN f.size = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(f.size AS BIGINT) END AS size_in_bytes,
           f.referer AS referer, f.user_agent AS user_agent
    FROM matched
),
parsed AS (
    SELECT * FROM parsed_all WHERE size_in_bytes IS NOT NULL
),
v AS (SELECT source, (epoch_us(received_at) - epoch_us(CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END)) / 1000000.0 AS lag FROM parsed)
SELECT source, count(*) AS lines, count(*) FILTER (WHERE lag > 3600) AS late_lines, max(lag) AS max_lag_s
FROM v WHERE lag IS NOT NULL GROUP BY 1
