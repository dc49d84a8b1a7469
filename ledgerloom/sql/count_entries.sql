WITH dent AS (SELECT DISTINCT * FROM spine_entries)
SELECT h.arrival_id, count(e.arrival_id) AS entries
FROM (SELECT DISTINCT arrival_id FROM spine_headers) h LEFT JOIN dent e ON e.arrival_id = h.arrival_id GROUP BY h.arrival_id
