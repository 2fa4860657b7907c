WITH train AS (SELECT DISTINCT pixel_sha1 FROM image_metadata WHERE split = 'train')
SELECT split,
       count(*) FILTER (WHERE pixel_sha1 NOT IN (SELECT pixel_sha1 FROM train)) AS n_kept,
       count(*) FILTER (WHERE pixel_sha1 IN (SELECT pixel_sha1 FROM train)) AS n_dropped
FROM image_metadata
WHERE split <> 'train'
GROUP BY split
