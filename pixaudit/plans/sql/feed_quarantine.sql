SELECT delivery_id, source_uri, site_code, received_at, reason, expected_bytes::BIGINT AS expected_bytes,
       actual_bytes
FROM checked_deliveries WHERE reason IS NOT NULL
