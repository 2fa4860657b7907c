WITH s AS (
    SELECT split, label, (100 - least(100, floor(std_intensity))) / 100.0 AS score
    FROM image_metadata WHERE label IN (0, 1) AND NOT isnan(std_intensity)
),
c AS (
    SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM s GROUP BY split, score
),
w AS (
    SELECT *, coalesce(sum(pos) OVER (PARTITION BY split ORDER BY score DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM c
)
SELECT split, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) AS auc
FROM w GROUP BY split HAVING sum(pos) > 0 AND sum(neg) > 0
