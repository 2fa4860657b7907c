WITH g AS (
    SELECT pixel_sha1, list_sort(list(DISTINCT label)) AS labels
    FROM image_metadata GROUP BY pixel_sha1 HAVING count(*) > 1 AND count(DISTINCT label) >= 2
)
SELECT m.pixel_sha1, m.image_id, m.split, m.label, g.labels
FROM image_metadata m JOIN g USING (pixel_sha1)
