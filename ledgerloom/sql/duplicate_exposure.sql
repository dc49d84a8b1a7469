WITH dent AS (SELECT DISTINCT * FROM spine_entries),
sd AS (
  SELECT arrival_id, sequence, content_hash, amount,
    CAST(rank() OVER (PARTITION BY arrival_id, content_hash ORDER BY sequence) AS INTEGER) AS dup_rank,
    CAST(min(sequence) OVER (PARTITION BY arrival_id, content_hash) AS INTEGER) AS first_sequence
  FROM dent WHERE content_hash IS NOT NULL
)
SELECT arrival_id, count(*) AS entries, count(*) FILTER (WHERE dup_rank > 1) AS repeats,
  CAST(coalesce(sum(amount) FILTER (WHERE dup_rank > 1), 0) AS DECIMAL(38,2)) AS repeat_amount FROM sd GROUP BY arrival_id
