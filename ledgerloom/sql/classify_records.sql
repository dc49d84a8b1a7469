WITH rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
)
SELECT path, record_index,
  CASE WHEN record_index = 0 THEN 'HEADER' WHEN len = 161 THEN 'V1' WHEN len = 169 THEN 'V2'
       WHEN len = 204 THEN 'V3' ELSE 'UNKNOWN' END AS layout FROM rec
