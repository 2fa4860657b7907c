WITH s AS (
    SELECT split, label, (100 - least(100, floor(std_intensity))) / 100.0 AS score
    FROM image_metadata WHERE label IN (0, 1) AND NOT isnan(std_intensity)
),
cells AS (
    SELECT split, a.actual, p.predicted
    FROM (SELECT DISTINCT split FROM s), (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
),
counts AS (
    SELECT c.split, c.actual::BIGINT AS actual, c.predicted::BIGINT AS predicted,
           count(s.label) AS n
    FROM cells c LEFT JOIN s ON s.split = c.split AND s.label = c.actual
                             AND (s.score >= 0.5) = (c.predicted = 1)
    GROUP BY c.split, c.actual, c.predicted
)
SELECT split, actual, predicted, n, n / nullif(sum(n) OVER (PARTITION BY split, actual), 0) AS share FROM counts
