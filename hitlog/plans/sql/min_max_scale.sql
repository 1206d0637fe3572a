-- size_in_bytes scaled to [0, 1] over its non-null values.
WITH m AS (SELECT min(size_in_bytes) AS lo, max(size_in_bytes) AS hi FROM request_log)
SELECT seq, CASE WHEN size_in_bytes IS NULL THEN NULL WHEN hi = lo THEN 0.0
                 ELSE (size_in_bytes - lo) / CAST(hi - lo AS DOUBLE) END AS size_in_bytes
FROM request_log, m
