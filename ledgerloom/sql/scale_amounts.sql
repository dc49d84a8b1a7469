WITH rec AS (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
),
det AS (SELECT * FROM rec WHERE record_index >= 1 AND len IN (161, 169, 204))
SELECT path, record_index, substr(txt, 78, 15) AS amount_raw, (CASE WHEN regexp_full_match(substr(txt, 78, 15), '[0-9]{15}') THEN CAST(CAST(substr(txt, 78, 15) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END) AS amount FROM det
