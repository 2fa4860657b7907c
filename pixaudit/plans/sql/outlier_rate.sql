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
    SELECT m.image_id,
           CASE WHEN NOT isnan(mean_intensity) AND dm <> 0 THEN (mean_intensity - mm) / (1.4826 * dm) END AS z_mean,
           CASE WHEN NOT isnan(std_intensity) AND ds <> 0 THEN (std_intensity - ms) / (1.4826 * ds) END AS z_std
    FROM image_metadata m, centre, spread
)
SELECT count(DISTINCT image_id) FILTER (WHERE abs(z_mean) > 3.5 OR abs(z_std) > 3.5) AS n_flagged,
       count(*) AS n_images,
       (count(DISTINCT image_id) FILTER (WHERE abs(z_mean) > 3.5 OR abs(z_std) > 3.5))::DOUBLE / count(*) AS share
FROM scored
