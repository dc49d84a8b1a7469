WITH o AS (SELECT DISTINCT lower(arrival_id) AS arrival_id, coalesce(attempt, 1) AS attempt, verdict, reason, run_id, decided_at FROM run_outcomes),
r AS (SELECT *, row_number() OVER (PARTITION BY arrival_id ORDER BY attempt DESC, decided_at DESC, run_id DESC, verdict DESC, reason DESC) AS rn FROM o),
a AS (SELECT arrival_id, count(DISTINCT attempt) AS attempts FROM o GROUP BY arrival_id)
SELECT r.arrival_id, a.attempts, r.attempt AS latest_attempt, r.verdict, r.reason FROM r JOIN a ON a.arrival_id = r.arrival_id WHERE rn = 1
