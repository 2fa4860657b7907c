SELECT split, count(*) AS n_images,
       count(*) FILTER (WHERE frac_black > 0) AS n_any_black,
       count(*) FILTER (WHERE frac_white > 0) AS n_any_white,
       avg(frac_black) FILTER (WHERE NOT isnan(frac_black)) AS avg_frac_black,
       avg(frac_white) FILTER (WHERE NOT isnan(frac_white)) AS avg_frac_white
FROM image_metadata
GROUP BY split
