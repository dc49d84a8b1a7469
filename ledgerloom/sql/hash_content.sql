WITH rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
),
det AS (SELECT * FROM rec WHERE record_index >= 1 AND len IN (161, 169, 204))
SELECT path, record_index, sha256(concat_ws('|', trim(substr(txt, 38, 23), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), trim(substr(txt, 139, 23), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '),
  trim(substr(txt, 93, 11), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), substr(txt, 78, 15), substr(txt, 75, 3), trim(substr(txt, 61, 14), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '))) AS content_hash FROM det
