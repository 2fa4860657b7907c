WITH d AS (
    SELECT delivery_id, source_uri, received_at, reason, lower(sha256(pixels)) AS sha, height, width, channels, dtype
    FROM checked_deliveries
),
f AS (SELECT * FROM image_ledger WHERE status = 'failed' AND attempts < 3),
m AS (
    SELECT f.entry_id, d.delivery_id, d.received_at, d.reason
    FROM f JOIN d ON f.content_sha256 = d.sha AND f.height = d.height AND f.width = d.width
                 AND f.channels = d.channels AND f.dtype = d.dtype
    UNION
    SELECT f.entry_id, d.delivery_id, d.received_at, d.reason
    FROM f JOIN d ON list_contains(f.source_uris, d.source_uri)
)
SELECT m.entry_id,
       CASE WHEN count(*) FILTER (WHERE m.reason IS NULL) > 0 THEN 'ok' ELSE 'failed' END AS new_status,
       CASE WHEN count(*) FILTER (WHERE m.reason IS NULL) > 0 THEN NULL
            ELSE arg_max(m.reason, {'t': m.received_at, 'd': m.delivery_id}) END AS new_error,
       any_value(f.attempts) + 1 AS new_attempts
FROM m JOIN f USING (entry_id)
GROUP BY m.entry_id
