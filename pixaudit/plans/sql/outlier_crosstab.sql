WITH centre AS (
    SELECT median(mean_intensity) FILTER (WHERE NOT isnan(mean_intensity)) AS mm,
           median(std_intensity) FILTER (WHERE NOT isnan(std_intensity)) AS ms
    FROM image_metadata
),
spread AS (
    SELECT median(abs(mean_intensity - mm)) FILTER (WHERE NOT isnan(mean_intensity)) AS dm,
           median(abs(std_intensity - ms)) FILTER (WHERE NOT isnan(std_intensity)) AS ds
    FROM image_metadata, centre
),
scored AS (
    SELECT m.label_name,
           CASE WHEN NOT isnan(mean_intensity) AND dm <> 0 THEN (mean_intensity - mm) / (1.4826 * dm) END AS z_mean,
           CASE WHEN NOT isnan(std_intensity) AND ds <> 0 THEN (std_intensity - ms) / (1.4826 * ds) END AS z_std
    FROM image_metadata m, centre, spread
),
flags AS (
    SELECT 'very dark' AS reason, label_name FROM scored WHERE z_mean < -3.5
    UNION ALL SELECT 'very bright', label_name FROM scored WHERE z_mean > 3.5
    UNION ALL SELECT 'very low contrast', label_name FROM scored WHERE z_std < -3.5
    UNION ALL SELECT 'very high contrast', label_name FROM scored WHERE z_std > 3.5
)
SELECT reason, count(*) FILTER (WHERE label_name = 'normal') AS normal,
       count(*) FILTER (WHERE label_name = 'pneumonia') AS pneumonia,
       count(*) FILTER (WHERE label_name = 'unknown') AS unknown
FROM flags GROUP BY reason
