-- Which path follows which within a session, with its share of what leaves the first path.
WITH v AS (
    SELECT DISTINCT seq, client, request, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM request_log
),
g AS (
    SELECT split_part(request, '?', 1) AS to_path, lag(split_part(request, '?', 1)) OVER w AS from_path,
           epoch_us(ts) - lag(epoch_us(ts)) OVER w AS gap_us
    FROM v WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY client ORDER BY ts, seq)
),
c AS (
    SELECT from_path, to_path, count(*) AS transitions FROM g WHERE gap_us <= 1200000000 GROUP BY ALL
)
SELECT from_path, to_path, transitions, transitions / sum(transitions) OVER (PARTITION BY from_path) AS share FROM c
