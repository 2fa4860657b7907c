SELECT image_id, split, label, pixel_sha1, group_size
FROM (SELECT *, count(*) OVER (PARTITION BY pixel_sha1) AS group_size FROM image_metadata)
WHERE group_size > 1
