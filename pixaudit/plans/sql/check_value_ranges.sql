WITH flags AS (
    SELECT
        NOT coalesce(isfinite(mean_intensity) AND isfinite(std_intensity) AND min_intensity IS NOT NULL
                     AND max_intensity IS NOT NULL, false) AS non_finite,
        coalesce(min_intensity < 0, false) AS below_zero,
        coalesce(max_intensity > 255, false) AS above_255,
        NOT coalesce(min_intensity <= mean_intensity AND mean_intensity <= max_intensity
                     AND NOT isnan(mean_intensity), false) AS "order",
        coalesce(std_intensity < 0 AND NOT isnan(std_intensity), false) AS negative_sd
    FROM image_metadata
)
SELECT 'non_finite' AS rule, count(*) FILTER (WHERE non_finite) AS n_rows FROM flags
UNION ALL SELECT 'below_zero', count(*) FILTER (WHERE below_zero) FROM flags
UNION ALL SELECT 'above_255', count(*) FILTER (WHERE above_255) FROM flags
UNION ALL SELECT 'order', count(*) FILTER (WHERE "order") FROM flags
UNION ALL SELECT 'negative_sd', count(*) FILTER (WHERE negative_sd) FROM flags
