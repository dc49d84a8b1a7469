WITH rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
),
det AS (SELECT * FROM rec WHERE record_index >= 1 AND len IN (161, 169, 204))
SELECT path, record_index, CASE WHEN len >= 169 THEN substr(txt, 162, 8) END AS acc_type_seq,
  CASE WHEN len = 204 THEN nullif(trim(substr(txt, 170, 35), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), '') END AS mandate_ref FROM det
