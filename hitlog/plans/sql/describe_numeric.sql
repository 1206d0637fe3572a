-- Count, mean, std, min, quartiles, max of seq and size_in_bytes.
SELECT 'seq' AS column_name, count(seq) AS count, avg(seq) AS mean, stddev_samp(seq) AS std, CAST(min(seq) AS DOUBLE) AS min, quantile_cont(seq, 0.25) AS q25, quantile_cont(seq, 0.5) AS q50, quantile_cont(seq, 0.75) AS q75, CAST(max(seq) AS DOUBLE) AS max FROM request_log
UNION ALL
SELECT 'size_in_bytes' AS column_name, count(size_in_bytes) AS count, avg(size_in_bytes) AS mean, stddev_samp(size_in_bytes) AS std, CAST(min(size_in_bytes) AS DOUBLE) AS min, quantile_cont(size_in_bytes, 0.25) AS q25, quantile_cont(size_in_bytes, 0.5) AS q50, quantile_cont(size_in_bytes, 0.75) AS q75, CAST(max(size_in_bytes) AS DOUBLE) AS max FROM request_log
