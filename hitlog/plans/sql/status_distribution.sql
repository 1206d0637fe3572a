-- Requests per status and their share.
WITH r AS (SELECT DISTINCT seq, status FROM request_log)
SELECT status, count(*) AS requests, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY 1
