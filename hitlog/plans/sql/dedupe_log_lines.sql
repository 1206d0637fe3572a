-- One row per seq, the earliest received copy.
SELECT seq, arg_min(source, received_at) AS source, min(received_at) AS received_at, arg_min(line, received_at) AS line
FROM access_lines GROUP BY seq
