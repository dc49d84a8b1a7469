SELECT 'not_null:arrival_id' AS rule, count(*) FILTER (WHERE arrival_id IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:sequence' AS rule, count(*) FILTER (WHERE sequence IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:record_type' AS rule, count(*) FILTER (WHERE record_type IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:e2e_raw' AS rule, count(*) FILTER (WHERE e2e_raw IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:e2e' AS rule, count(*) FILTER (WHERE e2e IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:creditor_account' AS rule, count(*) FILTER (WHERE creditor_account IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:currency' AS rule, count(*) FILTER (WHERE currency IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:amount_raw' AS rule, count(*) FILTER (WHERE amount_raw IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:amount' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:version' AS rule, count(*) FILTER (WHERE version IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'not_null:updated_at' AS rule, count(*) FILTER (WHERE updated_at IS NULL) AS violations FROM spine_entries
UNION ALL SELECT 'max_width:record_type', count(*) FILTER (WHERE length(record_type) > 2) FROM spine_entries
UNION ALL SELECT 'max_width:e2e_raw', count(*) FILTER (WHERE length(e2e_raw) > 35) FROM spine_entries
UNION ALL SELECT 'max_width:e2e', count(*) FILTER (WHERE length(e2e) > 35) FROM spine_entries
UNION ALL SELECT 'max_width:creditor_account', count(*) FILTER (WHERE length(creditor_account) > 23) FROM spine_entries
UNION ALL SELECT 'max_width:contract_ref', count(*) FILTER (WHERE length(contract_ref) > 14) FROM spine_entries
UNION ALL SELECT 'max_width:currency', count(*) FILTER (WHERE length(currency) > 3) FROM spine_entries
UNION ALL SELECT 'max_width:amount_raw', count(*) FILTER (WHERE length(amount_raw) > 15) FROM spine_entries
UNION ALL SELECT 'max_width:branch_code', count(*) FILTER (WHERE length(branch_code) > 11) FROM spine_entries
UNION ALL SELECT 'max_width:debtor_name', count(*) FILTER (WHERE length(debtor_name) > 35) FROM spine_entries
UNION ALL SELECT 'max_width:debtor_account', count(*) FILTER (WHERE length(debtor_account) > 23) FROM spine_entries
UNION ALL SELECT 'max_width:acc_type_seq', count(*) FILTER (WHERE length(acc_type_seq) > 8) FROM spine_entries
UNION ALL SELECT 'max_width:mandate_ref', count(*) FILTER (WHERE length(mandate_ref) > 35) FROM spine_entries
UNION ALL SELECT 'max_width:content_hash', count(*) FILTER (WHERE length(content_hash) > 64) FROM spine_entries
UNION ALL SELECT 'unique:arrival_id,sequence', coalesce(sum(n), 0) FROM (SELECT arrival_id, sequence, count(*) AS n FROM spine_entries GROUP BY arrival_id, sequence HAVING count(*) > 1)
