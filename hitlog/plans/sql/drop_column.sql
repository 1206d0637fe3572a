-- request_log without userid.
SELECT * EXCLUDE (userid) FROM request_log
