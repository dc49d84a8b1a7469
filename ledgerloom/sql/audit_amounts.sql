WITH dent AS (SELECT DISTINCT * FROM spine_entries)
SELECT arrival_id, count(*) AS rows,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(amount_raw, '[0-9]{15}'), false) OR amount IS NULL
                   OR amount <> CAST(amount_raw AS DECIMAL(18,0)) * 0.01) AS mismatched
FROM dent GROUP BY arrival_id
