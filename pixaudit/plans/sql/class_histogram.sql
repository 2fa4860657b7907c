WITH v AS (
    SELECT label_name AS class, std_intensity AS x FROM image_metadata
    WHERE std_intensity IS NOT NULL AND NOT isnan(std_intensity)
),
b AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 39 ELSE 1.0 END AS width FROM v),
binned AS (
    SELECT class, CASE WHEN hi > lo THEN least(floor((x - lo) / width) + 1, 39) ELSE 1 END::BIGINT AS bin
    FROM v, b
),
per AS (SELECT class, count(*) AS n, median(x) AS median FROM v GROUP BY class),
grid AS (SELECT class, n, median, bin::BIGINT AS bin FROM per, range(1, 40) r(bin)),
counts AS (SELECT class, bin, count(*) AS k FROM binned GROUP BY class, bin)
SELECT g.class, g.bin, lo + (g.bin - 1) * width AS bin_low, lo + g.bin * width AS bin_high,
       coalesce(c.k, 0) / (g.n * width) AS density, g.n, g.median
FROM grid g CROSS JOIN b LEFT JOIN counts c ON c.class = g.class AND c.bin = g.bin
