SELECT pixel_sha1, count(*) AS n_images, list_sort(list(image_id)) AS image_ids,
       list_sort(list(DISTINCT split)) AS splits, count(DISTINCT label) AS n_labels
FROM image_metadata
GROUP BY pixel_sha1
HAVING count(*) > 1
