WITH g AS (
    SELECT pixel_sha1, count(*) AS n, count(DISTINCT split) AS k_split, count(DISTINCT label) AS k_label
    FROM image_metadata GROUP BY pixel_sha1 HAVING count(*) > 1
)
SELECT count(*) AS n_groups, coalesce(sum(n), 0)::BIGINT AS n_images,
       count(*) FILTER (WHERE k_split >= 2) AS n_cross_split,
       count(*) FILTER (WHERE k_label >= 2) AS n_label_conflicts
FROM g
