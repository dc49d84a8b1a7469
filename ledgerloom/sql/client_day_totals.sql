WITH dent AS (SELECT DISTINCT * FROM spine_entries),
h AS (SELECT DISTINCT arrival_id, initg_pty, business_date FROM spine_headers),
e AS (SELECT arrival_id, count(*) AS n, sum(amount) AS a FROM dent GROUP BY arrival_id)
SELECT h.initg_pty, h.business_date, count(DISTINCT h.arrival_id) AS files, CAST(coalesce(sum(e.n), 0) AS BIGINT) AS entries,
  CAST(coalesce(sum(e.a), 0) AS DECIMAL(38,2)) AS amount_total
FROM h LEFT JOIN e ON e.arrival_id = h.arrival_id GROUP BY h.initg_pty, h.business_date
