-- Rows of request_log without any null.
SELECT * FROM request_log WHERE COLUMNS(*) IS NOT NULL
