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
done AS (
  SELECT DISTINCT lower(arrival_id) AS arrival_id, coalesce(attempt, 1) AS attempt FROM run_outcomes
  WHERE verdict IN ('BUSINESS_ACCEPTED', 'BUSINESS_FILE_FATAL')
),
pend AS (
  SELECT * FROM na WHERE (arrival_id, attempt) NOT IN (SELECT (arrival_id, attempt) FROM done)
),
runp AS (
  SELECT p.* FROM pend p
  WHERE p.attempt = (SELECT max(q.attempt) FROM pend q WHERE q.arrival_id = p.arrival_id)
),
rec AS MATERIALIZED (
  SELECT path, byte_offset,
         row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS record_index,
         octet_length(line) AS len,
         array_to_string(list_transform(range(octet_length(line)),
             lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), '') AS txt
  FROM book_lines
),
prof AS (
  SELECT f.path, f.size_bytes,
         count(r.path) AS record_count,
         max(CASE WHEN r.record_index = 0 THEN r.len END) AS header_length,
         max(CASE WHEN r.record_index = 0 THEN substr(r.txt, 1, 109) END) AS h,
         greatest(count(r.path) - 1, 0) AS detail_count,
         max(CASE WHEN r.record_index = 1 THEN r.len END) AS first_detail_length,
         min(CASE WHEN r.record_index >= 1 THEN r.len END) AS min_detail_length,
         max(CASE WHEN r.record_index >= 1 THEN r.len END) AS max_detail_length,
         coalesce(sum(r.len + 1), 0) AS line_bytes,
         arg_min(r.len, r.record_index) FILTER (WHERE r.record_index >= 1 AND r.len NOT IN (161, 169, 204)) AS unknown_len,
         coalesce(bool_or(r.record_index >= 1 AND r.len = 161), false) AS has_v1,
         count(*) FILTER (WHERE r.record_index >= 1 AND r.len IN (161, 169, 204)
                          AND NOT regexp_full_match(substr(r.txt, 78, 15), '[0-9]{15}')) AS bad_amounts
  FROM book_files f LEFT JOIN rec r ON r.path = f.path
  GROUP BY f.path, f.size_bytes
)
,
pf AS (
  SELECT na.arrival_id, na.attempt, na.path, na.original_name,
         p.path IS NOT NULL AS listed, p.record_count, p.header_length, p.h, p.detail_count,
         p.min_detail_length, p.max_detail_length, p.line_bytes, p.size_bytes, p.unknown_len,
         p.has_v1, p.bad_amounts,
         coalesce(p.header_length >= 109, false) AS full_header,
         trim(substr(p.h, 25, 2), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS version_text,
         trim(substr(p.h, 53, 14), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS count_text,
         trim(substr(p.h, 67, 35), e'\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ') AS destination,
         (CASE WHEN regexp_full_match(original_name, '([A-Za-z0-9]+)_[A-Za-z0-9]+\.txt') THEN regexp_extract(original_name, '^([A-Za-z0-9]+)_', 1) END) AS client_token
  FROM runp na LEFT JOIN prof p ON p.path = na.path
),
flags AS MATERIALIZED (
  SELECT *,
    NOT listed AS f_missing,
    listed AND record_count = 0 AS f_empty,
    coalesce(header_length < 109, false) AS f_short,
    unknown_len IS NOT NULL AS f_unknown,
    full_header AND NOT coalesce(regexp_full_match(version_text, '[+-]?[0-9]+'), false) AS f_bad_version,
    full_header AND coalesce((CASE WHEN regexp_full_match(version_text, '[+-]?[0-9]+') THEN TRY_CAST(version_text AS INTEGER) END) = 1, false) AS f_v1,
    full_header AND (CASE WHEN regexp_full_match(count_text, '[+-]?[0-9]+') THEN TRY_CAST(count_text AS INTEGER) END) IS NULL AS f_bad_count,
    full_header AND coalesce((CASE WHEN regexp_full_match(count_text, '[+-]?[0-9]+') THEN TRY_CAST(count_text AS INTEGER) END) <> detail_count, false) AS f_count,
    full_header AND coalesce(client_token <> destination, false) AS f_name,
    listed AND (coalesce(min_detail_length <> max_detail_length, false)
                OR (size_bytes - line_bytes) NOT IN (0, -1)) AS f_framing,
    coalesce(has_v1, false) AS f_v1_details,
    coalesce(bad_amounts, 0) > 0 AS f_bad_amount,
    coalesce(length(client_token) > 16, false) AS f_token
  FROM pf
),
refused AS (
  SELECT * FROM flags
  WHERE f_missing OR f_empty OR f_short OR f_unknown OR f_bad_version OR f_v1 OR f_bad_count OR f_count
     OR f_name OR f_framing OR f_v1_details OR f_bad_amount OR f_token
),
known AS (SELECT path, min(record_index) AS first_known, arg_min(len, record_index) AS first_len,
                 min(record_index) FILTER (WHERE len = 161) AS first_v1
          FROM rec WHERE record_index > 0 AND len IN (161, 169, 204) GROUP BY path),
d AS MATERIALIZED (SELECT r.arrival_id, r.attempt, l.record_index, l.byte_offset, l.len, l.txt, k.first_len, k.first_v1
      FROM refused r JOIN rec l ON l.path = r.path AND l.record_index > 0 LEFT JOIN known k ON k.path = r.path
      WHERE r.listed)
SELECT arrival_id, attempt, NULL::BIGINT AS record_index, NULL::BIGINT AS byte_offset, 'file not found' AS reason FROM refused WHERE f_missing
UNION ALL SELECT arrival_id, attempt, NULL, NULL, 'empty file' FROM refused WHERE f_empty
UNION ALL SELECT arrival_id, attempt, NULL, NULL, 'client token too long' FROM refused WHERE f_token
UNION ALL SELECT arrival_id, attempt, NULL, NULL, 'mixed record lengths' FROM refused WHERE listed AND (size_bytes - line_bytes) NOT IN (0, -1)
UNION ALL SELECT arrival_id, attempt, 0, 0, 'header shorter than attested content length 109' FROM refused WHERE f_short
UNION ALL SELECT arrival_id, attempt, 0, 0, 'bad version' FROM refused WHERE f_bad_version
UNION ALL SELECT arrival_id, attempt, 0, 0, 'V1 layout fails closed in production (A-2)' FROM refused WHERE f_v1
UNION ALL SELECT arrival_id, attempt, 0, 0, 'bad count' FROM refused WHERE f_bad_count
UNION ALL SELECT arrival_id, attempt, 0, 0, 'header tx_count=' || TRY_CAST(count_text AS INTEGER) || ' but file has ' || detail_count FROM refused WHERE f_count
UNION ALL SELECT arrival_id, attempt, 0, 0, 'R-31 mismatch: filename client ' || client_token || ' != header destination ' || destination FROM refused WHERE f_name
UNION ALL SELECT arrival_id, attempt, record_index, byte_offset, 'detail LRECL ' || len || ' matches no layout' FROM d WHERE len NOT IN (161, 169, 204)
UNION ALL SELECT arrival_id, attempt, record_index, byte_offset, 'bad amount' FROM d
          WHERE len IN (161, 169, 204) AND NOT regexp_full_match(substr(txt, 78, 15), '[0-9]{15}')
UNION ALL SELECT arrival_id, attempt, record_index, byte_offset, 'mixed record lengths' FROM d WHERE len IN (161, 169, 204) AND len <> first_len
UNION ALL SELECT arrival_id, attempt, record_index, byte_offset, 'V1 details disabled' FROM d WHERE record_index = first_v1
