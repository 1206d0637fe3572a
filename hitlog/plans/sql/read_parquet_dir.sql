-- Every row of request_log.
SELECT * FROM request_log
