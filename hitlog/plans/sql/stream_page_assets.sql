-- Each asset with the latest page that its client asked for in the 30 seconds before.
WITH lines AS (
    SELECT seq, any_value(line) AS line, any_value(received_at) AT TIME ZONE 'UTC' AS received_at FROM access_lines GROUP BY 1
),
matched AS (
    SELECT seq, line, received_at,
           regexp_extract(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)', ['client', 'userid', 'datetime', 'method', 'request', 'status', 'size', 'referer', 'user_agent']) AS f
    FROM lines
    WHERE regexp_matches(line, '^([^\t\n\x0B\f\r\x{85}\pZ]+) [^\t\n\x0B\f\r\x{85}\pZ]+ ([^\t\n\x0B\f\r\x{85}\pZ]+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)')
),
parsed_all AS (
    SELECT seq, received_at, f.client AS client, f.userid AS userid, f.datetime AS datetime, f.method AS method,
           f.request AS request, f.status AS status,
           CASE WHEN f.size = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(f.size AS BIGINT) END AS size_in_bytes,
           f.referer AS referer, f.user_agent AS user_agent
    FROM matched
),
parsed AS (
    SELECT * FROM parsed_all WHERE size_in_bytes IS NOT NULL
),
timed AS (SELECT seq, client, method, split_part(request, '?', 1) AS path, received_at, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM parsed),
v AS (
    SELECT *, regexp_matches(path, '\.(js|css|svg|png|jpg|ico)\z') AS asset FROM timed
    WHERE ts IS NOT NULL AND received_at <= ts + INTERVAL 48 HOUR
),
pages AS (SELECT * FROM v WHERE NOT asset AND method = 'GET')
SELECT a.seq AS asset_seq, p.seq AS page_seq, a.client, p.path AS page_path, a.path AS asset_path,
       (epoch_us(a.ts) - epoch_us(p.ts)) // 1000 AS delay_ms
FROM v a JOIN pages p ON p.client = a.client AND p.ts <= a.ts AND a.ts <= p.ts + INTERVAL 30 SECOND
WHERE a.asset
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY p.ts DESC, p.seq DESC) = 1
