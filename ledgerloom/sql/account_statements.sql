WITH h AS (
  SELECT arrival_id, business_date FROM spine_headers
  QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
),
e AS (
  SELECT d.*, h.business_date FROM (SELECT DISTINCT * FROM spine_entries) d JOIN h ON h.arrival_id = d.arrival_id
)
SELECT creditor_account, currency, row_number() OVER statement AS line_no, business_date, arrival_id, sequence, amount,
       (sum(amount) OVER statement)::DECIMAL(38,2) AS running_total
FROM e
WINDOW statement AS (PARTITION BY creditor_account, currency
                     ORDER BY business_date NULLS FIRST, arrival_id NULLS FIRST, sequence NULLS FIRST, id NULLS FIRST, amount NULLS FIRST
                     ROWS UNBOUNDED PRECEDING)
