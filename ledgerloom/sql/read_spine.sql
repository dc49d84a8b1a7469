SELECT * FROM spine_entries WHERE arrival_id IN (SELECT arrival_id FROM spine_headers)
