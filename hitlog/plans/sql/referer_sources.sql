-- Requests and distinct clients per referring host; '-' and '' are direct traffic.
WITH r AS (SELECT DISTINCT seq, client, referer FROM request_log),
h AS (
    SELECT *, lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host FROM r
)
SELECT CASE WHEN referer IS NULL THEN NULL
            WHEN referer IN ('-', '') THEN '(direct)'
            WHEN host = '' THEN '(other)'
            ELSE host END AS referer_host,
       count(*) AS requests, count(DISTINCT client) AS clients
FROM h GROUP BY 1
