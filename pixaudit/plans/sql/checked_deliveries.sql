-- Deliveries, one row per delivery_id, with the first validity rule each breaks (NULL when valid).
checked_deliveries AS (
    SELECT *,
           CASE WHEN pixels IS NULL THEN 'missing_payload'
                WHEN dtype IS NULL OR dtype NOT IN ('uint8', 'uint16', 'float32') THEN 'unknown_dtype'
                WHEN octet_length(pixels) IS DISTINCT FROM expected_bytes THEN 'length_mismatch'
                WHEN label IS NOT NULL AND label NOT IN (0, 1) THEN 'bad_label'
           END AS reason
    FROM (
        SELECT *,
               height * width * channels * CASE dtype WHEN 'uint8' THEN 1 WHEN 'uint16' THEN 2
                                                      WHEN 'float32' THEN 4 END AS expected_bytes,
               octet_length(pixels)::BIGINT AS actual_bytes,
               row_number() OVER (PARTITION BY delivery_id) AS copy_no
        FROM scan_feed
    ) WHERE copy_no = 1
)
