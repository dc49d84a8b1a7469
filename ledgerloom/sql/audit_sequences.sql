WITH h AS (SELECT arrival_id, max(tx_count) AS tx_count FROM spine_headers GROUP BY arrival_id),
e AS (SELECT arrival_id, count(*) AS n, count(DISTINCT sequence) AS d, max(sequence) AS m FROM spine_entries GROUP BY arrival_id)
SELECT h.arrival_id, h.tx_count, coalesce(e.n, 0) AS stored_rows, coalesce(e.d, 0) AS distinct_sequences,
  e.m AS max_sequence, coalesce(coalesce(e.n, 0) = coalesce(e.d, 0) AND coalesce(e.d, 0) = h.tx_count, false) AS consistent
FROM h LEFT JOIN e ON e.arrival_id = h.arrival_id
