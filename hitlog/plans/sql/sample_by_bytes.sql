-- Lines whose end offset is below min(1,000,000, log size).
WITH l AS (SELECT DISTINCT seq, line FROM access_lines),
o AS (SELECT seq, line, sum(octet_length(encode(line)) + 1) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS e,
             sum(octet_length(encode(line)) + 1) OVER () AS total FROM l)
SELECT seq, line FROM o WHERE e < least(1000000, total)
