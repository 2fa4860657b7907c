SELECT pixel_sha1, array_to_string(list_sort(list(image_id)), ',') AS image_ids,
       array_to_string(list_sort(list(DISTINCT split)), ',') AS splits, count(DISTINCT label) AS n_labels
FROM image_metadata
GROUP BY pixel_sha1
HAVING count(*) > 1 AND count(DISTINCT split) >= 2
