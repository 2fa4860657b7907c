WITH fence AS (
    SELECT quantile_cont(std_intensity, 0.25) - 1.5 * (quantile_cont(std_intensity, 0.75)
           - quantile_cont(std_intensity, 0.25)) AS threshold
    FROM image_metadata WHERE std_intensity IS NOT NULL AND NOT isnan(std_intensity)
)
SELECT image_id, split, label, mean_intensity, std_intensity, threshold
FROM image_metadata, fence
WHERE std_intensity < threshold
ORDER BY std_intensity, image_id
