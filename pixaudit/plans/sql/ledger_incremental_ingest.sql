WITH d AS (
    SELECT lower(sha256(pixels)) AS content_sha256, height, width, channels, dtype, source_uri
    FROM checked_deliveries WHERE reason IS NULL
),
inc AS (
    SELECT content_sha256, height, width, channels, dtype, list(DISTINCT source_uri) AS new_uris
    FROM d GROUP BY content_sha256, height, width, channels, dtype
),
e AS (
    SELECT content_sha256, height, width, channels, dtype, bool_or(status = 'ok') AS has_ok,
           arg_max({'status': status, 'source_uris': source_uris, 'attempts': attempts,
                    'pipeline_version': pipeline_version},
                   {'ok': status = 'ok', 'u': updated_at, 'e': entry_id}) AS e
    FROM image_ledger WHERE content_sha256 IS NOT NULL
    GROUP BY content_sha256, height, width, channels, dtype
),
j AS (SELECT * FROM e FULL OUTER JOIN inc USING (content_sha256, height, width, channels, dtype))
SELECT content_sha256, height, width, channels, dtype,
       CASE WHEN coalesce(has_ok, false) THEN
                CASE WHEN new_uris IS NOT NULL THEN list_sort(list_distinct(list_concat(e.source_uris, new_uris)))
                     ELSE e.source_uris END
            ELSE list_sort(list_distinct(list_concat(coalesce(e.source_uris, []), new_uris))) END AS source_uris,
       'ok' AS status,
       CASE WHEN coalesce(has_ok, false) THEN e.attempts ELSE coalesce(e.attempts, 0) + 1 END AS attempts,
       CASE WHEN coalesce(has_ok, false) THEN e.pipeline_version ELSE 3 END AS pipeline_version
FROM j
WHERE coalesce(has_ok, false) OR (new_uris IS NOT NULL AND (e IS NULL OR e.attempts < 3))
