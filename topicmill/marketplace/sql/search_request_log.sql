SELECT DISTINCT request_id, 'client-request' AS topic, requested_at AT TIME ZONE 'UTC' AS log_time,
       NULL::VARCHAR AS record_key, '0000000004' || lower(hex(to_json(term)::VARCHAR)) AS payload_hex
FROM search_requests
