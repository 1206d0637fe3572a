-- Country of every distinct-seq request.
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
)
SELECT r.seq, r.client, m.country_code FROM (SELECT DISTINCT seq, client FROM request_log) r LEFT JOIN merged m ON m.ip = r.client
