-- Valid deliveries (first copy of each delivery_id) with the mean and population SD of their decoded
-- pixels, NaN when a value is NaN; the decode is the one of image_metadata.sql.
valid_delivery_profile AS (
    WITH bytes AS (
        SELECT delivery_id, dtype, pixels AS raw,
               list_transform(range(octet_length(raw)),
                              lambda i: ('0x' || substr(hex(raw), 2 * i + 1, 2))::BIGINT) AS b
        FROM checked_deliveries WHERE reason IS NULL
    ),
    decoded AS (
        SELECT delivery_id,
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
        SELECT delivery_id, list_bool_or(list_transform(v, lambda x: isnan(x))) AS has_nan,
               list_avg(v) AS m, list_aggregate(v, 'stddev_pop') AS s
        FROM decoded
    )
    SELECT c.*, CASE WHEN st.has_nan THEN 'nan'::DOUBLE ELSE st.m END AS mean_intensity,
           CASE WHEN st.has_nan THEN 'nan'::DOUBLE ELSE st.s END AS std_intensity
    FROM checked_deliveries c JOIN stats st USING (delivery_id)
    WHERE c.reason IS NULL
)
