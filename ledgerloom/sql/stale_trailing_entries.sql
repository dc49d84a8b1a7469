WITH dent AS (SELECT DISTINCT * FROM spine_entries),
h AS (SELECT arrival_id, max(tx_count) AS tx_count FROM spine_headers GROUP BY arrival_id)
SELECT e.arrival_id, e.sequence, h.tx_count, e.e2e, e.amount FROM dent e JOIN h ON h.arrival_id = e.arrival_id WHERE e.sequence > h.tx_count
