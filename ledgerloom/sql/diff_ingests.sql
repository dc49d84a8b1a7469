SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS INTEGER) AS attempt, CAST(NULL AS VARCHAR) AS arrival_id,
  CAST(NULL AS INTEGER) AS sequence, CAST(NULL AS VARCHAR) AS record_type, CAST(NULL AS VARCHAR) AS e2e_raw,
  CAST(NULL AS VARCHAR) AS e2e, CAST(NULL AS VARCHAR) AS creditor_account, CAST(NULL AS VARCHAR) AS contract_ref,
  CAST(NULL AS VARCHAR) AS currency, CAST(NULL AS VARCHAR) AS amount_raw, CAST(NULL AS DECIMAL(18,2)) AS amount,
  CAST(NULL AS VARCHAR) AS branch_code, CAST(NULL AS VARCHAR) AS debtor_name, CAST(NULL AS VARCHAR) AS debtor_account,
  CAST(NULL AS VARCHAR) AS acc_type_seq, CAST(NULL AS VARCHAR) AS mandate_ref, CAST(NULL AS VARCHAR) AS content_hash
WHERE false
