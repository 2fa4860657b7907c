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
valid AS (SELECT * FROM w WHERE p > 0 AND n > 0),
chosen AS (
    SELECT coalesce(max(score) FILTER (WHERE k = 1), 0.5) AS t FROM (
        SELECT score, row_number() OVER (ORDER BY tp * n - fp * p DESC, score DESC) AS k
        FROM valid WHERE split = 'val')
),
curve AS (
    SELECT split, score AS threshold, fp / n AS fpr, tp / p AS tpr FROM valid
    WHERE NOT (i > 1 AND next_pos IS NOT NULL AND pos = next_pos AND neg = next_neg)
    UNION ALL
    SELECT DISTINCT split, 'inf'::DOUBLE, 0.0, 0.0 FROM valid
)
SELECT split, threshold, fpr, tpr FROM (
    SELECT curve.*, row_number() OVER (PARTITION BY split ORDER BY abs(threshold - t), threshold DESC) AS k
    FROM curve, chosen
) WHERE k = 1
