WITH o AS (SELECT DISTINCT lower(arrival_id) AS arrival_id, coalesce(attempt, 1) AS attempt, verdict, reason, run_id, decided_at FROM run_outcomes)
SELECT CAST(timezone('UTC', decided_at) AS DATE) AS day, verdict, count(DISTINCT (arrival_id, attempt)) AS outcomes
FROM o GROUP BY ALL
