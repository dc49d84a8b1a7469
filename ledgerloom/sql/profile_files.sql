WITH rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
),
prof AS (
  SELECT f.path, f.size_bytes,
         count(r.path) AS record_count,
         max(CASE WHEN r.record_index = 0 THEN r.len END) AS header_length,
         max(CASE WHEN r.record_index = 0 THEN substr(r.txt, 1, 109) END) AS h,
         greatest(count(r.path) - 1, 0) AS detail_count,
         max(CASE WHEN r.record_index = 1 THEN r.len END) AS first_detail_length,
         min(CASE WHEN r.record_index >= 1 THEN r.len END) AS min_detail_length,
         max(CASE WHEN r.record_index >= 1 THEN r.len END) AS max_detail_length,
         coalesce(sum(r.len + 1), 0) AS line_bytes,
         arg_min(r.len, r.record_index) FILTER (WHERE r.record_index >= 1 AND r.len NOT IN (161, 169, 204)) AS unknown_len,
         coalesce(bool_or(r.record_index >= 1 AND r.len = 161), false) AS has_v1,
         count(*) FILTER (WHERE r.record_index >= 1 AND r.len IN (161, 169, 204)
                          AND NOT regexp_full_match(substr(r.txt, 78, 15), '[0-9]{15}')) AS bad_amounts
  FROM book_files f LEFT JOIN rec r ON r.path = f.path
  GROUP BY f.path, f.size_bytes
)
SELECT path, record_count, header_length, detail_count, first_detail_length,
  min_detail_length, max_detail_length, line_bytes, size_bytes FROM prof
