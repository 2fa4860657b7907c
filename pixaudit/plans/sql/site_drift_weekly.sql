SELECT site_code, date_trunc('week', acquired_at AT TIME ZONE 'UTC') AS week_start, count(*) AS n,
       avg(mean_intensity) FILTER (WHERE NOT isnan(mean_intensity)) AS avg_mean_intensity,
       avg(std_intensity) FILTER (WHERE NOT isnan(std_intensity)) AS avg_std_intensity,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / nullif(count(*) FILTER (WHERE label IN (0, 1)), 0) AS pos_rate,
       count(*) FILTER (WHERE NOT (height = 28 AND width = 28 AND channels = 1)) AS n_other_size
FROM valid_delivery_profile
WHERE acquired_at IS NOT NULL
GROUP BY site_code, week_start
