-- Missing count and percentage per column of request_log.
WITH n AS (SELECT count(*) AS rows FROM request_log)
SELECT 'seq' AS column_name, count(*) FILTER (WHERE seq IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE seq IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'source' AS column_name, count(*) FILTER (WHERE source IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE source IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'client' AS column_name, count(*) FILTER (WHERE client IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE client IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'userid' AS column_name, count(*) FILTER (WHERE userid IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE userid IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'datetime' AS column_name, count(*) FILTER (WHERE datetime IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE datetime IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'method' AS column_name, count(*) FILTER (WHERE method IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE method IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'request' AS column_name, count(*) FILTER (WHERE request IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE request IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE status IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'size_in_bytes' AS column_name, count(*) FILTER (WHERE size_in_bytes IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE size_in_bytes IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'referer' AS column_name, count(*) FILTER (WHERE referer IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE referer IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
UNION ALL
SELECT 'user_agent' AS column_name, count(*) FILTER (WHERE user_agent IS NULL) AS missing_count, CASE WHEN (SELECT rows FROM n) = 0 THEN NULL ELSE round_even(100.0 * count(*) FILTER (WHERE user_agent IS NULL) / (SELECT rows FROM n), 2) END AS missing_pct FROM request_log
