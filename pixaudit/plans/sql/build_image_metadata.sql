SELECT image_id, split, split_index, label, label_name, width, height, channels, dtype, mean_intensity,
       std_intensity, min_intensity, max_intensity, median_intensity, frac_black, frac_white, pixel_sha1,
       source_file, record_id
FROM image_metadata
