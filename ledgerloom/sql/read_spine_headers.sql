-- Stored headers whose arrival is registered under a valid id.
SELECT *
FROM spine_headers
WHERE arrival_id IN (
    SELECT lower(arrival_id)
    FROM arrivals
    WHERE regexp_full_match(lower(arrival_id), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
)
