WITH dent AS (SELECT DISTINCT * FROM spine_entries)
SELECT arrival_id, count(mandate_ref) AS with_mandate, count(*) FILTER (WHERE mandate_ref IS NULL) AS without_mandate FROM dent GROUP BY arrival_id
