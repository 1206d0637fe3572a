-- Hours in which a server's requests are far from what the same hour of other dates has.
WITH r AS (SELECT DISTINCT seq, source, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM request_log),
v AS (SELECT * FROM r WHERE ts IS NOT NULL),
grid AS (
    SELECT source, day + to_hours(CAST(h AS INTEGER)) AS hour, h
    FROM (SELECT DISTINCT source FROM v), (SELECT DISTINCT date_trunc('day', ts) AS day FROM v), range(24) AS t(h)
),
c AS (
    SELECT g.source, g.hour, g.h, count(v.seq) AS requests
    FROM grid g LEFT JOIN v ON v.source = g.source AND date_trunc('hour', v.ts) = g.hour GROUP BY ALL
),
e AS (SELECT *, median(requests) OVER (PARTITION BY source, h) AS expected FROM c),
s AS (SELECT *, median(abs(requests - expected)) OVER (PARTITION BY source, h) AS spread FROM e)
SELECT source, hour, requests, expected, spread FROM s WHERE abs(requests - expected) > 5 * greatest(spread, 1)
