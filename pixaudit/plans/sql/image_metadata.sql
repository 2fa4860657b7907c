-- Image metadata computed independently in DuckDB SQL: one row per record_id,
-- pixels decoded from the little-endian bytes of raw (uint8, uint16, float32),
-- positional ids ranked per split by source_file, split_index, record_id.
image_metadata AS (
    WITH rec AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY record_id) AS copy_no FROM image_records
        ) WHERE copy_no = 1
    ),
    bytes AS (
        SELECT record_id, dtype, raw,
               list_transform(range(octet_length(raw)),
                              lambda i: ('0x' || substr(hex(raw), 2 * i + 1, 2))::BIGINT) AS b
        FROM rec
    ),
    decoded AS (
        SELECT record_id,
               CASE dtype
                   WHEN 'uint8' THEN list_transform(b, lambda x: x::DOUBLE)
                   WHEN 'uint16' THEN list_transform(range(len(b) // 2),
                                                    lambda i: (b[2 * i + 1] + 256 * b[2 * i + 2])::DOUBLE)
                   WHEN 'float32' THEN list_transform(range(len(b) // 4), lambda i:
                       CASE
                           WHEN (b[4 * i + 4] % 128) * 2 + b[4 * i + 3] // 128 = 255 THEN
                               CASE WHEN (b[4 * i + 3] % 128) + b[4 * i + 2] + b[4 * i + 1] = 0
                                    THEN CASE WHEN b[4 * i + 4] >= 128 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
                                    ELSE 'nan'::DOUBLE END
                           WHEN (b[4 * i + 4] % 128) * 2 + b[4 * i + 3] // 128 = 0 THEN
                               (CASE WHEN b[4 * i + 4] >= 128 THEN -1.0 ELSE 1.0 END)
                               * ((b[4 * i + 3] % 128) * 65536 + b[4 * i + 2] * 256 + b[4 * i + 1])
                               * pow(2.0, -149)
                           ELSE (CASE WHEN b[4 * i + 4] >= 128 THEN -1.0 ELSE 1.0 END)
                               * (1.0 + ((b[4 * i + 3] % 128) * 65536 + b[4 * i + 2] * 256 + b[4 * i + 1])
                                  / 8388608.0)
                               * pow(2.0, (b[4 * i + 4] % 128) * 2 + b[4 * i + 3] // 128 - 127)
                       END)
               END AS v
        FROM bytes
    ),
    stats AS (
        SELECT record_id, v, len(v) AS n,
               list_bool_or(list_transform(v, lambda x: isnan(x))) AS has_nan
        FROM decoded
    )
    SELECT
        printf('%s_%05d', r.split,
               row_number() OVER (PARTITION BY r.split ORDER BY r.source_file, r.split_index, r.record_id) - 1)
            AS image_id,
        r.split,
        row_number() OVER (PARTITION BY r.split ORDER BY r.source_file, r.split_index, r.record_id) - 1
            AS split_index,
        r.label,
        CASE r.label WHEN 0 THEN 'normal' WHEN 1 THEN 'pneumonia' ELSE 'unknown' END AS label_name,
        r.width, r.height, r.channels, r.dtype,
        CASE WHEN s.has_nan THEN 'nan'::DOUBLE ELSE list_avg(s.v) END AS mean_intensity,
        CASE WHEN s.has_nan THEN 'nan'::DOUBLE ELSE list_aggregate(s.v, 'stddev_pop') END AS std_intensity,
        CASE WHEN s.has_nan THEN NULL ELSE trunc(list_min(s.v))::BIGINT END AS min_intensity,
        CASE WHEN s.has_nan THEN NULL ELSE trunc(list_max(s.v))::BIGINT END AS max_intensity,
        CASE WHEN s.has_nan THEN 'nan'::DOUBLE ELSE list_aggregate(s.v, 'median') END AS median_intensity,
        len(list_filter(s.v, lambda x: x = 0)) / s.n AS frac_black,
        CASE r.dtype WHEN 'uint8' THEN len(list_filter(s.v, lambda x: x = 255)) / s.n
                     WHEN 'uint16' THEN len(list_filter(s.v, lambda x: x = 65535)) / s.n END AS frac_white,
        sha1(r.raw) AS pixel_sha1,
        r.source_file,
        r.record_id,
        r.site_code,
        r.patient_ref
    FROM rec r JOIN stats s USING (record_id)
)
