WITH dent AS (SELECT DISTINCT * FROM spine_entries)
SELECT content_hash, count(DISTINCT arrival_id) AS arrivals, count(*) AS rows, min(arrival_id) AS first_arrival_id
FROM dent WHERE content_hash IS NOT NULL GROUP BY content_hash HAVING count(DISTINCT arrival_id) >= 2
