WITH h AS (
  SELECT * FROM spine_headers
  QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
),
e AS (
  SELECT s.*, h.tx_count FROM spine_entries s JOIN h ON h.arrival_id = s.arrival_id
  WHERE s.sequence BETWEEN 1 AND h.tx_count
  QUALIFY row_number() OVER (PARTITION BY s.arrival_id, s.sequence ORDER BY s.updated_at DESC NULLS LAST, s.id DESC NULLS LAST) = 1
),
whole AS (
  SELECT h.arrival_id, count(e.mandate_ref) > 0 AS v3, count(e.acc_type_seq) > 0 AS v2
  FROM h LEFT JOIN e ON e.arrival_id = h.arrival_id
  GROUP BY h.arrival_id, h.tx_count HAVING count(e.arrival_id) = h.tx_count
)
SELECT arrival_id, 0::BIGINT AS record_index,
       '0002' || rpad(coalesce(msg_id_raw, ''), 22, ' ') || repeat(' ', 13) || rpad(coalesce(created_ts, ''), 12, ' ') || ' '
       || lpad(tx_count::VARCHAR, 14, '0') || rpad(coalesce(initg_pty, ''), 35, ' ')
       || rpad(coalesce(business_date, ''), 8, ' ') AS line
FROM h WHERE arrival_id IN (SELECT arrival_id FROM whole)
UNION ALL
SELECT e.arrival_id, e.sequence,
       regexp_replace(
         rpad(coalesce(record_type, ''), 2, ' ') || rpad(coalesce(e2e_raw, ''), 35, ' ')
         || rpad(coalesce(creditor_account, ''), 23, ' ') || rpad(coalesce(contract_ref, ''), 14, ' ')
         || rpad(coalesce(currency, ''), 3, ' ') || rpad(coalesce(amount_raw, ''), 15, ' ')
         || rpad(coalesce(branch_code, ''), 11, ' ') || rpad(coalesce(debtor_name, ''), 35, ' ')
         || rpad(coalesce(debtor_account, ''), 23, ' ')
         || CASE WHEN v2 OR v3 THEN rpad(coalesce(acc_type_seq, ''), 8, ' ') ELSE '' END
         || CASE WHEN v3 THEN rpad(coalesce(mandate_ref, ''), 35, ' ') ELSE '' END,
         '[^\x{00}-\x{FF}]', '?', 'g')
FROM e JOIN whole w ON w.arrival_id = e.arrival_id
