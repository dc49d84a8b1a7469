WITH dent AS (SELECT DISTINCT * FROM spine_entries),
top AS (SELECT arrival_id FROM dent GROUP BY arrival_id ORDER BY count(*) DESC, arrival_id LIMIT 1)
SELECT sequence, e2e, content_hash FROM dent WHERE arrival_id = (SELECT arrival_id FROM top)
ORDER BY sequence NULLS LAST, e2e NULLS LAST, content_hash NULLS LAST
