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
           sum(pos) OVER (PARTITION BY split) AS p, sum(neg) OVER (PARTITION BY split) AS n
    FROM c
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY tp * n - fp * p DESC, score DESC) AS k
    FROM w WHERE p > 0 AND n > 0
)
SELECT split, score AS threshold, tp / p AS sensitivity, 1.0 - fp / n AS specificity FROM r WHERE k = 1
