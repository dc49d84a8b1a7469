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
),
rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
)
SELECT na.arrival_id, na.attempt, r.record_index, r.txt AS line, CAST(r.len AS INTEGER) AS length
FROM na JOIN book_files f ON f.path = na.path JOIN rec r ON r.path = na.path
