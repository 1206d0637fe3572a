-- The cache with Error entries asked again.
WITH a AS (SELECT ip, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS js FROM geo_responses)
SELECT c.ip, CASE WHEN c.country_code = 'Error' AND a.ip IS NOT NULL THEN CASE WHEN json_type(a.js) = 'OBJECT' THEN CASE WHEN json_exists(a.js, '$.country_code') THEN json_extract_string(a.js, '$.country_code') ELSE 'Unknown' END ELSE 'Error' END ELSE c.country_code END AS country_code
FROM geo_cache c LEFT JOIN a ON a.ip = c.ip
