WITH m AS (
    SELECT im.* FROM image_records r JOIN image_metadata im USING (record_id)
)
SELECT column_name, n_missing FROM (
    SELECT 'image_id' AS column_name, count(*) FILTER (WHERE image_id IS NULL) AS n_missing, 1 AS o FROM m
    UNION ALL SELECT 'split', count(*) FILTER (WHERE split IS NULL), 2 FROM m
    UNION ALL SELECT 'split_index', count(*) FILTER (WHERE split_index IS NULL), 3 FROM m
    UNION ALL SELECT 'label', count(*) FILTER (WHERE label IS NULL), 4 FROM m
    UNION ALL SELECT 'label_name', count(*) FILTER (WHERE label_name IS NULL), 5 FROM m
    UNION ALL SELECT 'width', count(*) FILTER (WHERE width IS NULL), 6 FROM m
    UNION ALL SELECT 'height', count(*) FILTER (WHERE height IS NULL), 7 FROM m
    UNION ALL SELECT 'channels', count(*) FILTER (WHERE channels IS NULL), 8 FROM m
    UNION ALL SELECT 'dtype', count(*) FILTER (WHERE dtype IS NULL), 9 FROM m
    UNION ALL SELECT 'mean_intensity', count(*) FILTER (WHERE mean_intensity IS NULL OR isnan(mean_intensity)), 10 FROM m
    UNION ALL SELECT 'std_intensity', count(*) FILTER (WHERE std_intensity IS NULL OR isnan(std_intensity)), 11 FROM m
    UNION ALL SELECT 'min_intensity', count(*) FILTER (WHERE min_intensity IS NULL), 12 FROM m
    UNION ALL SELECT 'max_intensity', count(*) FILTER (WHERE max_intensity IS NULL), 13 FROM m
    UNION ALL SELECT 'median_intensity', count(*) FILTER (WHERE median_intensity IS NULL OR isnan(median_intensity)), 14 FROM m
    UNION ALL SELECT 'frac_black', count(*) FILTER (WHERE frac_black IS NULL OR isnan(frac_black)), 15 FROM m
    UNION ALL SELECT 'frac_white', count(*) FILTER (WHERE frac_white IS NULL OR isnan(frac_white)), 16 FROM m
    UNION ALL SELECT 'pixel_sha1', count(*) FILTER (WHERE pixel_sha1 IS NULL), 17 FROM m
    UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL), 18 FROM m
    UNION ALL SELECT 'record_id', count(*) FILTER (WHERE record_id IS NULL), 19 FROM m
    UNION ALL SELECT '__repeated_image_id__', count(*) - count(DISTINCT image_id), 20 FROM m
) ORDER BY o
