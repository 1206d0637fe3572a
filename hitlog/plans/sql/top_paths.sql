-- The 20 most requested paths.
WITH r AS (SELECT DISTINCT seq, request FROM request_log),
c AS (SELECT request, count(*) AS requests FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, request) AS INTEGER) AS rank, request, requests
FROM c ORDER BY requests DESC, request LIMIT 20
