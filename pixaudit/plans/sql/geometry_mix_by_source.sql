SELECT source_file, height, width, channels, dtype, count(*) AS n_images,
       coalesce(height = 28 AND width = 28 AND channels = 1 AND dtype = 'uint8', false) AS expected
FROM image_metadata
GROUP BY source_file, height, width, channels, dtype
