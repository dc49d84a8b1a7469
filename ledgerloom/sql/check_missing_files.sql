WITH na AS (
  SELECT arrival_id, attempt, path, original_name, registered_at FROM (
    SELECT *, row_number() OVER (PARTITION BY arrival_id, attempt
                                 ORDER BY registered_at DESC, path, original_name NULLS LAST) AS rn
    FROM (SELECT DISTINCT lower(arrival_id) AS arrival_id, coalesce(attempt, 1) AS attempt,
                 path, original_name, registered_at
          FROM (SELECT DISTINCT * FROM arrivals)
          WHERE regexp_full_match(lower(arrival_id),
                '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'))
  ) WHERE rn = 1
)
SELECT arrival_id, attempt, path, 'file not found' AS reason FROM na WHERE path NOT IN (SELECT path FROM book_files)
