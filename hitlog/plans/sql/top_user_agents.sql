-- The 20 agents on most requests, with their clients.
WITH r AS (SELECT DISTINCT seq, user_agent, client FROM request_log WHERE user_agent IS NOT NULL),
c AS (SELECT user_agent, count(*) AS requests, count(DISTINCT client) AS clients FROM r GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_agent) AS INTEGER) AS rank, user_agent, requests, clients
FROM c ORDER BY requests DESC, user_agent LIMIT 20
