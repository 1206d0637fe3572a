-- Traffic by server, status class and country, with all subtotals.
WITH clients AS (
    SELECT DISTINCT client AS ip FROM request_log
),
uncached AS (
    SELECT ip FROM clients WHERE ip NOT IN (SELECT ip FROM geo_cache)
),
answers AS (
    SELECT u.ip, CASE WHEN json_valid(a.body) THEN CAST(a.body AS JSON) END AS js
    FROM uncached u LEFT JOIN geo_responses a ON a.ip = u.ip
),
resolved AS (
    SELECT ip,
           CASE WHEN json_type(js) = 'OBJECT'
                THEN CASE WHEN json_exists(js, '$.country_code') THEN json_extract_string(js, '$.country_code') ELSE 'Unknown' END
                ELSE 'Error' END AS country_code
    FROM answers
),
merged AS (
    SELECT ip, country_code FROM geo_cache
    UNION ALL
    SELECT ip, country_code FROM resolved
),
r AS (SELECT DISTINCT seq, source, status, client, size_in_bytes FROM request_log),
c AS (SELECT r.*, left(status, 1) AS status_class, m.country_code FROM r LEFT JOIN merged m ON m.ip = r.client)
SELECT source, status_class, country_code,
       grouping(source) = 1 AS all_sources, grouping(status_class) = 1 AS all_statuses, grouping(country_code) = 1 AS all_countries,
       count(*) AS requests, count(DISTINCT client) AS clients, CAST(sum(size_in_bytes) AS BIGINT) AS total_bytes
FROM c GROUP BY CUBE (source, status_class, country_code) HAVING count(*) > 0
