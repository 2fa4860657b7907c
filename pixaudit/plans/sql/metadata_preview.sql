SELECT row_number() OVER (ORDER BY split, split_index) AS row_number, image_id, split, split_index, label_name,
       mean_intensity, std_intensity
FROM image_metadata
ORDER BY split, split_index
LIMIT 10
