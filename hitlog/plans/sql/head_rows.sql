-- Rows of the five smallest distinct seq values.
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS pos, *
FROM (SELECT DISTINCT * FROM request_log ORDER BY seq LIMIT 5)
