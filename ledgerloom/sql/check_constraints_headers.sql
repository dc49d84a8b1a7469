SELECT 'not_null:arrival_id' AS rule, count(*) FILTER (WHERE arrival_id IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:msg_id_raw' AS rule, count(*) FILTER (WHERE msg_id_raw IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:msg_id' AS rule, count(*) FILTER (WHERE msg_id IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:created_ts' AS rule, count(*) FILTER (WHERE created_ts IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:tx_count' AS rule, count(*) FILTER (WHERE tx_count IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:initg_pty' AS rule, count(*) FILTER (WHERE initg_pty IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:business_date' AS rule, count(*) FILTER (WHERE business_date IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:layout_version' AS rule, count(*) FILTER (WHERE layout_version IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:version' AS rule, count(*) FILTER (WHERE version IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'not_null:updated_at' AS rule, count(*) FILTER (WHERE updated_at IS NULL) AS violations FROM spine_headers
UNION ALL SELECT 'max_width:msg_id_raw', count(*) FILTER (WHERE length(msg_id_raw) > 35) FROM spine_headers
UNION ALL SELECT 'max_width:msg_id', count(*) FILTER (WHERE length(msg_id) > 35) FROM spine_headers
UNION ALL SELECT 'max_width:created_ts', count(*) FILTER (WHERE length(created_ts) > 14) FROM spine_headers
UNION ALL SELECT 'max_width:initg_pty', count(*) FILTER (WHERE length(initg_pty) > 35) FROM spine_headers
UNION ALL SELECT 'max_width:business_date', count(*) FILTER (WHERE length(business_date) > 8) FROM spine_headers
UNION ALL SELECT 'max_width:client_token', count(*) FILTER (WHERE length(client_token) > 16) FROM spine_headers
UNION ALL SELECT 'unique:arrival_id', coalesce(sum(n), 0) FROM (SELECT arrival_id, count(*) AS n FROM spine_headers GROUP BY arrival_id HAVING count(*) > 1)
