-- Position, name, type and non-missing count of each column of request_log.
SELECT CAST(1 AS INTEGER) AS position, 'seq' AS column_name, 'bigint' AS data_type, count(seq) AS non_missing FROM request_log
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'source' AS column_name, 'string' AS data_type, count(source) AS non_missing FROM request_log
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'client' AS column_name, 'string' AS data_type, count(client) AS non_missing FROM request_log
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'userid' AS column_name, 'string' AS data_type, count(userid) AS non_missing FROM request_log
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'datetime' AS column_name, 'string' AS data_type, count(datetime) AS non_missing FROM request_log
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'method' AS column_name, 'string' AS data_type, count(method) AS non_missing FROM request_log
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'request' AS column_name, 'string' AS data_type, count(request) AS non_missing FROM request_log
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'status' AS column_name, 'string' AS data_type, count(status) AS non_missing FROM request_log
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'size_in_bytes' AS column_name, 'bigint' AS data_type, count(size_in_bytes) AS non_missing FROM request_log
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'referer' AS column_name, 'string' AS data_type, count(referer) AS non_missing FROM request_log
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'user_agent' AS column_name, 'string' AS data_type, count(user_agent) AS non_missing FROM request_log
