WITH g AS (
    SELECT pixel_sha1, count(*) AS n, array_to_string(list_sort(list(DISTINCT split)), ',') AS splits
    FROM image_metadata GROUP BY pixel_sha1 HAVING count(*) > 1
)
SELECT splits, count(*) AS n_groups, sum(n)::BIGINT AS n_images FROM g GROUP BY splits
