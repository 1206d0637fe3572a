-- The 50 busiest sessions of the raw log, first request in line order removed.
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
tv AS (SELECT seq, client, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS datetime FROM parsed),
v AS (SELECT *, lag(datetime) OVER (ORDER BY seq) AS prev FROM tv WHERE datetime IS NOT NULL),
g AS (SELECT *, epoch_us(datetime) - lag(epoch_us(datetime)) OVER (PARTITION BY client ORDER BY datetime, seq) AS gap_us FROM v),
b AS (SELECT *, CASE WHEN gap_us > 1200000000 THEN 1 ELSE 0 END AS brk FROM g),
s AS (SELECT *, client || '_' || CAST(sum(brk) OVER (ORDER BY client, datetime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_global_id FROM b),
c AS (SELECT session_global_id, count(*) AS num_requests FROM s WHERE prev IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY num_requests DESC, session_global_id) AS INTEGER) AS rank, session_global_id, num_requests
FROM c ORDER BY num_requests DESC, session_global_id LIMIT 50
