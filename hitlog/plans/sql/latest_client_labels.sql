-- Latest cleaned verdict per client and its review count.
WITH f AS (SELECT client, reviewed_at, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label FROM client_flags)
SELECT client, arg_min(label, (-epoch_us(reviewed_at), label)) AS label, max(reviewed_at) AS reviewed_at, count(*) AS reviews
FROM f GROUP BY 1
