WITH rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
)
SELECT path, (CASE WHEN regexp_full_match(trim(substr(txt, 53, 14), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(txt, 53, 14), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS INTEGER) END) AS tx_count,
  (CASE WHEN regexp_full_match(trim(substr(txt, 25, 2), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(txt, 25, 2), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS INTEGER) END) AS layout_version FROM rec WHERE record_index = 0 AND len >= 109
