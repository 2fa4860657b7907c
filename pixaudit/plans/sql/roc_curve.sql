WITH s AS (
    SELECT split, label, (100 - least(100, floor(std_intensity))) / 100.0 AS score
    FROM image_metadata WHERE label IN (0, 1) AND NOT isnan(std_intensity)
),
c AS (
    SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM s GROUP BY split, score
),
w AS (
    SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY score DESC) AS tp,
           sum(neg) OVER (PARTITION BY split ORDER BY score DESC) AS fp,
           sum(pos) OVER (PARTITION BY split) AS p, sum(neg) OVER (PARTITION BY split) AS n,
           row_number() OVER (PARTITION BY split ORDER BY score DESC) AS i,
           lead(pos) OVER (PARTITION BY split ORDER BY score DESC) AS next_pos,
           lead(neg) OVER (PARTITION BY split ORDER BY score DESC) AS next_neg
    FROM c
),
kept AS (
    SELECT * FROM w
    WHERE p > 0 AND n > 0 AND NOT (i > 1 AND next_pos IS NOT NULL AND pos = next_pos AND neg = next_neg)
)
SELECT split, 0::BIGINT AS point, 'inf'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM kept GROUP BY split
UNION ALL
SELECT split, row_number() OVER (PARTITION BY split ORDER BY score DESC) AS point, score AS threshold,
       fp / n AS fpr, tp / p AS tpr
FROM kept
