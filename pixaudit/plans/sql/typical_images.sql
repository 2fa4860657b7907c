WITH centre AS (
    SELECT median(mean_intensity) FILTER (WHERE NOT isnan(mean_intensity)) AS mm,
           median(std_intensity) FILTER (WHERE NOT isnan(std_intensity)) AS ms
    FROM image_metadata
),
dist AS (
    SELECT m.*, abs(mean_intensity - mm) + abs(std_intensity - ms) AS distance
    FROM image_metadata m, centre
    WHERE NOT isnan(mean_intensity) AND NOT isnan(std_intensity)
)
SELECT row_number() OVER (ORDER BY distance, image_id) AS rank, image_id, split, split_index, label_name,
       mean_intensity, std_intensity, distance
FROM dist
WHERE distance IS NOT NULL
ORDER BY distance, image_id
LIMIT 4
