WITH m AS (SELECT *, coalesce(site_code, '(unknown)') AS site FROM image_metadata),
st AS (
    SELECT site, avg(mean_intensity) FILTER (WHERE NOT isnan(mean_intensity)) AS mm,
           stddev_pop(mean_intensity) FILTER (WHERE NOT isnan(mean_intensity)) AS sm,
           avg(std_intensity) FILTER (WHERE NOT isnan(std_intensity)) AS ms,
           stddev_pop(std_intensity) FILTER (WHERE NOT isnan(std_intensity)) AS ss
    FROM m GROUP BY site
)
SELECT image_id, site AS site_code,
       CASE WHEN NOT isnan(mean_intensity) AND sm <> 0 THEN (mean_intensity - mm) / sm END AS z_mean_site,
       CASE WHEN NOT isnan(std_intensity) AND ss <> 0 THEN (std_intensity - ms) / ss END AS z_std_site
FROM m JOIN st USING (site)
