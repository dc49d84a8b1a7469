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
),
det AS (SELECT * FROM rec WHERE record_index >= 1 AND len IN (161, 169, 204)),
p2 AS (SELECT n.* FROM na n JOIN book_files f ON f.path = n.path
   WHERE n.attempt > 1 AND n.attempt = (SELECT max(attempt) FROM na m WHERE m.arrival_id = n.arrival_id)),
ne AS (SELECT p2.arrival_id, CAST(d.record_index AS INTEGER) AS sequence,
    substr(d.txt, 1, 2) AS record_type,
    substr(d.txt, 3, 35) AS e2e_raw,
    rtrim(substr(d.txt, 3, 35), ' ') AS e2e,
    trim(substr(d.txt, 38, 23), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS creditor_account,
    trim(substr(d.txt, 61, 14), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS contract_ref,
    substr(d.txt, 75, 3) AS currency,
    substr(d.txt, 78, 15) AS amount_raw,
    (CASE WHEN regexp_full_match(substr(d.txt, 78, 15), '[0-9]{15}') THEN CAST(CAST(substr(d.txt, 78, 15) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END) AS amount,
    trim(substr(d.txt, 93, 11), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS branch_code,
    trim(substr(d.txt, 104, 35), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS debtor_name,
    trim(substr(d.txt, 139, 23), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS debtor_account,
    CASE WHEN d.len >= 169 THEN substr(d.txt, 162, 8) END AS acc_type_seq,
    CASE WHEN d.len = 204 THEN nullif(trim(substr(d.txt, 170, 35), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), '') END AS mandate_ref,
    sha256(concat_ws('|', trim(substr(d.txt, 38, 23), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), trim(substr(d.txt, 139, 23), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '), trim(substr(d.txt, 93, 11), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '),
                     substr(d.txt, 78, 15), substr(d.txt, 75, 3), trim(substr(d.txt, 61, 14), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f '))) AS content_hash FROM p2 JOIN det d ON d.path = p2.path),
old AS (SELECT DISTINCT * FROM spine_entries),
j AS (SELECT o.arrival_id, o.sequence,
  [{'f': 'record_type', 's': o.record_type, 'n': n.record_type},
   {'f': 'e2e_raw', 's': o.e2e_raw, 'n': n.e2e_raw}, {'f': 'e2e', 's': o.e2e, 'n': n.e2e},
   {'f': 'creditor_account', 's': o.creditor_account, 'n': n.creditor_account},
   {'f': 'contract_ref', 's': o.contract_ref, 'n': n.contract_ref}, {'f': 'currency', 's': o.currency, 'n': n.currency},
   {'f': 'amount_raw', 's': o.amount_raw, 'n': n.amount_raw},
   {'f': 'amount', 's': CAST(o.amount AS VARCHAR), 'n': CAST(n.amount AS VARCHAR)},
   {'f': 'branch_code', 's': o.branch_code, 'n': n.branch_code}, {'f': 'debtor_name', 's': o.debtor_name, 'n': n.debtor_name},
   {'f': 'debtor_account', 's': o.debtor_account, 'n': n.debtor_account},
   {'f': 'acc_type_seq', 's': o.acc_type_seq, 'n': n.acc_type_seq}, {'f': 'mandate_ref', 's': o.mandate_ref, 'n': n.mandate_ref},
   {'f': 'content_hash', 's': o.content_hash, 'n': n.content_hash}] AS cells
  FROM old o JOIN ne n ON n.arrival_id = o.arrival_id AND n.sequence = o.sequence)
SELECT arrival_id, sequence, c.f AS field, c.s AS stored_value, c.n AS new_value, c.s IS NOT DISTINCT FROM c.n AS same
FROM (SELECT arrival_id, sequence, unnest(cells) AS c FROM j)
