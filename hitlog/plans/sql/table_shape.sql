-- Row and column counts of request_log.
SELECT count(*) AS rows, CAST(11 AS INTEGER) AS columns FROM request_log
