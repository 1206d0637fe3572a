-- Lines of each source's text file with their line numbers.
WITH l AS (SELECT DISTINCT seq, source, line FROM access_lines)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY seq) AS line_no, line FROM l
