-- Server errors per server before and after the release at 2026-02-23 00:00 UTC.
WITH v AS (
    SELECT DISTINCT seq, source, status, CASE WHEN regexp_matches(datetime, '^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$') THEN timezone('UTC', try_strptime(datetime, '%d/%b/%Y:%H:%M:%S %z')) END AS ts FROM request_log
),
s AS (
    SELECT source, status LIKE '5%' AS failed, ts < TIMESTAMPTZ '2026-02-23 00:00:00+00' AS early FROM v WHERE ts IS NOT NULL
)
SELECT source,
       count(*) FILTER (early) AS requests_before, count(*) FILTER (early AND failed) AS errors_before,
       count(*) FILTER (early AND failed) / nullif(count(*) FILTER (early), 0) AS error_share_before,
       count(*) FILTER (NOT early) AS requests_after, count(*) FILTER (NOT early AND failed) AS errors_after,
       count(*) FILTER (NOT early AND failed) / nullif(count(*) FILTER (NOT early), 0) AS error_share_after
FROM s GROUP BY source
