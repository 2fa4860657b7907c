SELECT patient_ref, list_sort(list(DISTINCT split)) AS splits, count(*) AS n_images
FROM image_metadata
WHERE patient_ref IS NOT NULL
GROUP BY patient_ref
HAVING count(DISTINCT split) >= 2
