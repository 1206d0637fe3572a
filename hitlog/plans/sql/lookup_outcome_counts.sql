-- How each distinct client's country was obtained.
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
per AS (SELECT client AS ip, count(DISTINCT seq) AS req FROM request_log GROUP BY 1),
o AS (
    SELECT per.ip, per.req,
           CASE WHEN per.ip IN (SELECT ip FROM geo_cache) THEN 'cached'
                WHEN r.country_code IS NULL THEN 'null'
                WHEN r.country_code = 'Unknown' THEN 'unknown'
                WHEN r.country_code = 'Error' THEN 'error'
                ELSE 'answered' END AS outcome
    FROM per LEFT JOIN resolved r ON r.ip = per.ip
)
SELECT outcome, count(*) AS clients, CAST(sum(req) AS BIGINT) AS requests FROM o GROUP BY 1
